-- Latest observation day and its row count; (NULL, 0) on an empty table.
SELECT (SELECT max(_batch_date) FROM video_snapshots) AS latest_batch,
       (SELECT count(*) FROM video_snapshots
        WHERE _batch_date = (SELECT max(_batch_date) FROM video_snapshots)) AS videos_in_latest_batch
