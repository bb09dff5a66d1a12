-- Exact duration statistics per task; p50 is the lower median.
WITH d AS (SELECT task_key, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS d FROM job_runs
           WHERE state = 'SUCCESS' AND ended_at IS NOT NULL)
SELECT task_key, count(*) AS runs, avg(d) AS mean_s, min(d) AS min_s, max(d) AS max_s,
       quantile_disc(d, 0.5) AS p50_s
FROM d GROUP BY task_key
