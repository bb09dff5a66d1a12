-- Every (channel, title) pair with its first and last day and the channel's title count.
WITH p AS (SELECT channel_id, channel_title, min(_batch_date) AS first_batch_date,
                  max(_batch_date) AS last_batch_date, count(*) AS rows
           FROM video_snapshots WHERE channel_id IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY channel_id) AS titles_for_channel FROM p
