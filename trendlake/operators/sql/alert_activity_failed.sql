-- Firing windows of the activity_failed rule: sum of distinct ActivityFailedRuns samples over [s, s+900 s), s every 300 s.
WITH m AS (SELECT DISTINCT resource_id, metric, ts, value, unit, received_at FROM monitor_metrics
           WHERE metric = 'ActivityFailedRuns' AND value IS NOT NULL),
w AS (SELECT resource_id, value, (floor(epoch(ts) / 300) * 300 - k * 300)::BIGINT AS s
      FROM m, range(0, 900 // 300) AS t(k))
SELECT resource_id, to_timestamp(s) AT TIME ZONE 'UTC' AS window_start, to_timestamp(s + 900) AT TIME ZONE 'UTC' AS window_end,
       sum(value) AS value, 1 AS severity
FROM w GROUP BY resource_id, s HAVING sum(value) > 0
