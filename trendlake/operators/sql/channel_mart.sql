-- Channel mart: per channel id and title, snapshot counts and means.
SELECT channel_id, channel_title, count(video_id) AS total_videos,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       trunc(avg(view_count))::BIGINT AS avg_views_per_video,
       avg(engagement_rate) AS avg_engagement_rate,
       TIMESTAMP '2025-01-15 06:00:00' AS _gold_updated_at
FROM video_snapshots GROUP BY channel_id, channel_title
