-- Re-delivered rows and conflicting samples per resource and metric.
WITH e AS (SELECT resource_id, metric, ts, value, unit, received_at, count(*) AS n FROM monitor_metrics GROUP BY ALL),
t AS (SELECT resource_id, metric, ts, sum(n) AS rows, count(*) AS distinct_rows,
             count(DISTINCT value) AS vals FROM e GROUP BY ALL)
SELECT resource_id, metric, sum(rows)::BIGINT AS rows, sum(distinct_rows)::BIGINT AS distinct_rows,
       (sum(rows) - sum(distinct_rows))::BIGINT AS repeated_rows, count(*) FILTER (WHERE vals >= 2) AS conflicting_samples
FROM t GROUP BY ALL
