-- Firing windows of the capacity rule: avg of distinct UsedCapacity samples over [s, s+21600 s), s every 3600 s.
WITH m AS (SELECT DISTINCT resource_id, metric, ts, value, unit, received_at FROM monitor_metrics
           WHERE metric = 'UsedCapacity' AND value IS NOT NULL),
w AS (SELECT resource_id, value, (floor(epoch(ts) / 3600) * 3600 - k * 3600)::BIGINT AS s
      FROM m, range(0, 21600 // 3600) AS t(k))
SELECT resource_id, to_timestamp(s) AT TIME ZONE 'UTC' AS window_start, to_timestamp(s + 21600) AT TIME ZONE 'UTC' AS window_end,
       avg(value) AS value, 2 AS severity
FROM w GROUP BY resource_id, s HAVING avg(value) > 4294967296
