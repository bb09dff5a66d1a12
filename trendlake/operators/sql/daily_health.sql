-- Per job and effective date: attempts, success, first success end and latest state.
WITH r AS (SELECT *, CASE WHEN batch_date = '' THEN strftime(min(started_at) OVER (PARTITION BY parent_run_id) AT TIME ZONE 'UTC', '%Y-%m-%d')
                          ELSE batch_date END AS eff FROM job_runs),
runs AS (SELECT job_name, eff, parent_run_id, min(started_at) AS rs, max(ended_at) AS re,
                count(DISTINCT task_key) FILTER (WHERE state = 'SUCCESS' AND task_key IN
                  ('fetch_trending', 'land_raw', 'bronze_ingest', 'silver_transform', 'gold_build', 'optimize_tables')) = 6 AS ok,
                arg_max(state, (started_at, run_id)) AS last_task_state
         FROM r GROUP BY ALL)
SELECT job_name, eff AS batch_date, count(*) AS attempts, bool_or(ok) AS succeeded,
       arg_min(re, (rs, parent_run_id)) FILTER (WHERE ok) AT TIME ZONE 'UTC' AS first_success_at,
       arg_max(last_task_state, (rs, parent_run_id)) AS last_state
FROM runs GROUP BY ALL
