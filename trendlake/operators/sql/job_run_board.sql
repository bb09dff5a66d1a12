-- One row per job run with its overall state.
WITH g AS (SELECT parent_run_id, any_value(job_name) AS job_name, any_value(batch_date) AS batch_date,
                  any_value(attempt) AS attempt, count(*) AS tasks,
                  count(DISTINCT task_key) FILTER (WHERE state = 'SUCCESS' AND task_key IN
                    ('fetch_trending', 'land_raw', 'bronze_ingest', 'silver_transform', 'gold_build', 'optimize_tables')) AS ok,
                  bool_or(state = 'RUNNING') AS running,
                  arg_min(state, (started_at, run_id)) FILTER (WHERE state <> 'SUCCESS') AS first_bad,
                  min(started_at) AS started_at,
                  CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0 THEN max(ended_at) END AS ended_at
           FROM job_runs GROUP BY parent_run_id)
SELECT parent_run_id, job_name, batch_date, attempt, tasks,
       CASE WHEN ok = 6 THEN 'SUCCESS' WHEN running THEN 'RUNNING' ELSE first_bad END AS state,
       started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at
FROM g
