-- End-of-day live and held bytes per store for every day of the inventory's range.
WITH f AS (SELECT *, (table_name = 'silver_videos' OR starts_with(table_name, 'gold_')) AS cleaned FROM table_files),
days AS (SELECT unnest(generate_series(min((added_at AT TIME ZONE 'UTC')::DATE), max((added_at AT TIME ZONE 'UTC')::DATE), INTERVAL 1 DAY))::DATE AS day FROM f),
grid AS (SELECT DISTINCT store, day, (day + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS t FROM f, days)
SELECT g.store, strftime(g.day, '%Y-%m-%d') AS day,
       coalesce(sum(size_bytes) FILTER (WHERE tracked AND added_at < g.t AND (removed_at IS NULL OR removed_at >= g.t)), 0)::BIGINT AS live_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE added_at < g.t AND NOT coalesce(cleaned AND
           CASE WHEN tracked THEN removed_at + INTERVAL 168 HOUR ELSE added_at + INTERVAL 168 HOUR END < g.t, false)), 0)::BIGINT AS held_bytes
FROM grid g JOIN f ON f.store = g.store GROUP BY g.store, g.day
