-- Regions and files listing each video per landed day.
WITH docs AS (SELECT file_path, batch_date,
                     CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
              FROM landing_files),
items AS (SELECT file_path, batch_date, unnest(json_extract(doc, '$.items[*]')) AS item
          FROM docs WHERE json_type(doc, '$.items') = 'ARRAY'),
ids AS (SELECT json_extract_string(item, '$.id') AS video_id, batch_date, file_path,
               regexp_extract(file_path, 'trending_[^_/]*_([^/]*)_p[0-9]+_[^_/]*$', 1) AS region
        FROM items)
SELECT video_id, batch_date, count(DISTINCT region) AS regions, count(DISTINCT file_path) AS files,
       min(region) AS first_region
FROM ids WHERE video_id IS NOT NULL GROUP BY video_id, batch_date
