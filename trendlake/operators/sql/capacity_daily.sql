-- Daily peak, mean and samples of used bytes per account, and hours above 4 GiB.
WITH m AS (SELECT DISTINCT resource_id, metric, ts, value, unit, received_at FROM monitor_metrics
           WHERE metric = 'UsedCapacity' AND value IS NOT NULL)
SELECT resource_id, (ts AT TIME ZONE 'UTC')::DATE AS day, max(value) AS max_bytes, avg(value) AS mean_bytes,
       count(*) AS samples,
       count(DISTINCT CASE WHEN value > 4294967296 THEN date_trunc('hour', ts AT TIME ZONE 'UTC') END) AS hours_over
FROM m GROUP BY ALL
