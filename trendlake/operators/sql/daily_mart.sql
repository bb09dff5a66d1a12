-- Daily mart: rows with an id, exact distinct channels, views and mean engagement per day.
SELECT _batch_date, count(video_id) AS videos_processed, count(DISTINCT channel_id) AS unique_channels,
       sum(view_count)::BIGINT AS total_views, avg(engagement_rate) AS avg_engagement_rate,
       TIMESTAMP '2025-01-15 06:00:00' AS _gold_updated_at
FROM video_snapshots GROUP BY _batch_date
