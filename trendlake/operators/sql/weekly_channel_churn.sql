-- Channels trending per week (Monday start), new, returning and dropped versus the calendar week before.
WITH p AS (SELECT DISTINCT channel_id, date_trunc('week', _batch_date::DATE)::DATE AS week
           FROM video_snapshots WHERE channel_id IS NOT NULL),
w AS (SELECT DISTINCT week FROM p)
SELECT strftime(w.week, '%Y-%m-%d') AS week_start,
       (SELECT count(*) FROM p WHERE p.week = w.week) AS channels,
       (SELECT count(*) FROM p a WHERE a.week = w.week
          AND NOT EXISTS (SELECT 1 FROM p b WHERE b.channel_id = a.channel_id AND b.week = w.week - 7)) AS new_channels,
       (SELECT count(*) FROM p a WHERE a.week = w.week
          AND EXISTS (SELECT 1 FROM p b WHERE b.channel_id = a.channel_id AND b.week = w.week - 7)) AS returning_channels,
       (SELECT count(*) FROM p b WHERE b.week = w.week - 7
          AND NOT EXISTS (SELECT 1 FROM p a WHERE a.channel_id = b.channel_id AND a.week = w.week)) AS dropped_channels
FROM w
