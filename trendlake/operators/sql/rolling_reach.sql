-- Distinct videos and rows of a channel over the 7 days ending on each day it trended.
WITH b AS (SELECT channel_id, video_id, _batch_date, view_count, _batch_date::DATE AS d FROM video_snapshots
           WHERE video_id IS NOT NULL AND channel_id IS NOT NULL),
cd AS (SELECT channel_id, _batch_date, d, sum(view_count)::BIGINT AS views_today FROM b GROUP BY ALL)
SELECT cd.channel_id, cd._batch_date, count(DISTINCT b.video_id) AS videos_7d, count(*) AS rows_7d,
       cd.views_today
FROM cd JOIN b ON b.channel_id = cd.channel_id AND b.d BETWEEN cd.d - 6 AND cd.d
GROUP BY cd.channel_id, cd._batch_date, cd.views_today
