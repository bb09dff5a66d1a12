-- Task runs still running past their limit (3,600 s without one) at the run time.
WITH r AS (SELECT run_id, job_name, task_key, started_at,
                  (epoch_us(TIMESTAMPTZ '2025-01-15 06:00:00+00') - epoch_us(started_at)) / 1e6 AS elapsed_s,
                  CASE task_key WHEN 'bronze_ingest' THEN 600 WHEN 'silver_transform' THEN 900
                       WHEN 'gold_build' THEN 600 WHEN 'optimize_tables' THEN 600 ELSE 3600 END AS lim
           FROM job_runs WHERE state = 'RUNNING' AND ended_at IS NULL
           AND started_at <= TIMESTAMPTZ '2025-01-15 06:00:00+00')
SELECT run_id, job_name, task_key, started_at AT TIME ZONE 'UTC' AS started_at, elapsed_s FROM r WHERE elapsed_s > lim
