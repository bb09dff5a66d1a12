-- Runs of consecutive observation days per video.
WITH d AS (SELECT video_id, _batch_date, max(view_count) AS views,
                  _batch_date::DATE - DATE '1970-01-01' AS n
           FROM video_snapshots WHERE video_id IS NOT NULL GROUP BY video_id, _batch_date),
r AS (SELECT *, n - row_number() OVER (PARTITION BY video_id ORDER BY n) AS g FROM d)
SELECT video_id, min(_batch_date) AS streak_start, max(_batch_date) AS streak_end,
       count(*)::INTEGER AS days, max(views) AS peak_views
FROM r GROUP BY video_id, g
