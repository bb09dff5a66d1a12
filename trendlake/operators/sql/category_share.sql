-- Each category's share of the day's snapshot views.
WITH g AS (SELECT _batch_date, category_id, sum(view_count)::BIGINT AS views, count(video_id) AS videos
           FROM video_snapshots GROUP BY ALL)
SELECT _batch_date, category_id, views, videos,
       CASE WHEN sum(views) OVER (PARTITION BY _batch_date) <> 0
            THEN views / sum(views) OVER (PARTITION BY _batch_date) END AS view_share
FROM g
