-- Category mart: snapshot count, mean views and likes, mean engagement, total views.
SELECT category_id, count(video_id) AS total_videos, avg(view_count) AS avg_views,
       avg(like_count) AS avg_likes, avg(engagement_rate) AS avg_engagement_rate,
       sum(view_count)::BIGINT AS total_views, TIMESTAMP '2025-01-15 06:00:00' AS _gold_updated_at
FROM video_snapshots GROUP BY category_id
