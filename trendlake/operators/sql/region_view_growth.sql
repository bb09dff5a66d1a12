-- Per region and landed day: listed videos and their daily view gain from the snapshot history.
WITH docs AS (SELECT file_path, batch_date,
                     CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
              FROM landing_files),
items AS (SELECT file_path, batch_date, unnest(json_extract(doc, '$.items[*]')) AS item
          FROM docs WHERE json_type(doc, '$.items') = 'ARRAY'),
listed AS (SELECT DISTINCT json_extract_string(item, '$.id') AS video_id, batch_date,
                  regexp_extract(file_path, 'trending_[^_/]*_([^/]*)_p[0-9]+_[^_/]*$', 1) AS region
           FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL),
best AS (SELECT video_id, _batch_date, max(view_count) AS v FROM video_snapshots
         WHERE video_id IS NOT NULL GROUP BY ALL),
g AS (SELECT video_id, _batch_date,
             (v - lag(v) OVER w) / (_batch_date::DATE - lag(_batch_date) OVER w::DATE) AS daily_gain
      FROM best WINDOW w AS (PARTITION BY video_id ORDER BY _batch_date))
SELECT l.region, l.batch_date, count(*) AS videos, count(g.daily_gain) AS videos_with_gain,
       avg(g.daily_gain) AS mean_daily_view_gain, sum(g.daily_gain) AS total_daily_view_gain
FROM listed l LEFT JOIN g ON g.video_id = l.video_id AND g._batch_date = l.batch_date
GROUP BY l.region, l.batch_date
