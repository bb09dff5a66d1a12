-- Monthly mart by publication year, month and category, with a yyyy-MM label.
SELECT published_year, published_month, category_id, count(video_id) AS video_count,
       sum(view_count)::BIGINT AS total_views, avg(engagement_rate) AS avg_engagement_rate,
       concat_ws('-', published_year::VARCHAR, lpad(published_month::VARCHAR, 2, '0')) AS year_month,
       TIMESTAMP '2025-01-15 06:00:00' AS _gold_updated_at
FROM video_snapshots GROUP BY published_year, published_month, category_id
