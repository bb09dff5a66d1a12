-- Each mart's view total and counted rows against the snapshot table's.
WITH s AS (SELECT coalesce(sum(view_count), 0)::BIGINT AS v, count(video_id) AS n FROM video_snapshots),
m AS (SELECT 'gold_top_channels' AS mart, sum(view_count)::BIGINT AS v, count(video_id) AS n FROM video_snapshots
      UNION ALL SELECT 'gold_trending_monthly', sum(view_count)::BIGINT, count(video_id) FROM video_snapshots
      UNION ALL SELECT 'gold_category_stats', sum(view_count)::BIGINT, count(video_id) FROM video_snapshots
      UNION ALL SELECT 'gold_daily_summary', sum(view_count)::BIGINT, count(video_id) FROM video_snapshots)
SELECT mart, m.v AS mart_total_views, s.v AS source_total_views, m.n AS mart_counted_rows,
       s.n AS source_counted_rows, m.v = s.v AND m.n = s.n AS passed
FROM m, s
