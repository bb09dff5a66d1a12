-- Per metric: samples, samples later than one hour, largest delay in whole seconds.
SELECT metric, count(*) AS samples,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS late_samples,
       greatest(floor(max((epoch_us(received_at) - epoch_us(ts)) / 1e6)), 0)::BIGINT AS max_delay_seconds
FROM monitor_metrics GROUP BY metric
