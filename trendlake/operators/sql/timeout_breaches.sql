-- Task runs at or over their limit (or timed out) and job runs spanning at least 3,600 s.
WITH d AS (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS dur,
                  CASE task_key WHEN 'bronze_ingest' THEN 600 WHEN 'silver_transform' THEN 900
                       WHEN 'gold_build' THEN 600 WHEN 'optimize_tables' THEN 600 END AS lim
           FROM job_runs WHERE ended_at IS NOT NULL),
board AS (SELECT parent_run_id,
                 CASE WHEN count(DISTINCT task_key) FILTER (WHERE state = 'SUCCESS' AND task_key IN
                        ('fetch_trending', 'land_raw', 'bronze_ingest', 'silver_transform', 'gold_build', 'optimize_tables')) = 6
                      THEN 'SUCCESS' WHEN bool_or(state = 'RUNNING') THEN 'RUNNING'
                      ELSE arg_min(state, (started_at, run_id)) FILTER (WHERE state <> 'SUCCESS') END AS state
          FROM job_runs GROUP BY parent_run_id),
jobs AS (SELECT parent_run_id, any_value(job_name) AS job_name,
                (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS dur FROM d GROUP BY parent_run_id)
SELECT 'task' AS scope, run_id AS id, job_name, task_key, dur AS duration_s, lim AS limit_s, state
FROM d WHERE dur >= lim OR state = 'TIMEDOUT'
UNION ALL
SELECT 'job', j.parent_run_id, j.job_name, NULL, j.dur, 3600, b.state
FROM jobs j LEFT JOIN board b USING (parent_run_id) WHERE j.dur >= 3600
