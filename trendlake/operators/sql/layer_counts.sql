-- Rows per layer: bronze (landed files with a body), snapshots, channel mart groups.
SELECT 'bronze' AS layer, count(*) AS rows FROM landing_files WHERE body <> ''
UNION ALL SELECT 'silver', count(*) FROM video_snapshots
UNION ALL SELECT 'gold_channels', count(*) FROM (SELECT DISTINCT channel_id, channel_title FROM video_snapshots)
