-- Files of the snapshot table and marts that a 168-hour retention would delete.
WITH f AS (SELECT *, CASE WHEN tracked AND removed_at IS NOT NULL
                               AND removed_at < TIMESTAMPTZ '2025-01-15 06:00:00+00' - INTERVAL 168 HOUR THEN 'removed'
                          WHEN NOT tracked AND added_at < TIMESTAMPTZ '2025-01-15 06:00:00+00' - INTERVAL 168 HOUR
                          THEN 'untracked' END AS reason
           FROM table_files WHERE table_name = 'silver_videos' OR starts_with(table_name, 'gold_'))
SELECT path, store, table_name, size_bytes, reason,
       floor((epoch(TIMESTAMPTZ '2025-01-15 06:00:00+00') - epoch(CASE WHEN tracked THEN removed_at ELSE added_at END)) / 3600)::BIGINT AS age_hours
FROM f WHERE reason IS NOT NULL
