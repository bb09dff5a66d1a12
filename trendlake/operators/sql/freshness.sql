-- When the marts were first ready per job and effective date, against 06:30 UTC.
WITH r AS (SELECT *, CASE WHEN batch_date = '' THEN strftime(min(started_at) OVER (PARTITION BY parent_run_id) AT TIME ZONE 'UTC', '%Y-%m-%d')
                          ELSE batch_date END AS eff FROM job_runs),
g AS (SELECT job_name, eff, min(ended_at) FILTER (WHERE task_key = 'gold_build' AND state = 'SUCCESS') AS ready_at
      FROM r GROUP BY ALL)
SELECT job_name, eff AS batch_date, ready_at AT TIME ZONE 'UTC' AS ready_at,
       coalesce(ready_at <= (eff || ' 06:30:00+00')::TIMESTAMPTZ, false) AS on_time,
       CASE WHEN ready_at IS NULL THEN NULL WHEN ready_at <= (eff || ' 06:30:00+00')::TIMESTAMPTZ THEN 0
            ELSE floor((epoch(ready_at) - epoch((eff || ' 06:30:00+00')::TIMESTAMPTZ)) / 60)::BIGINT END AS minutes_late
FROM g
