-- Videos listed more than once on a landed day, with the spread of view counters.
WITH docs AS (SELECT file_path, batch_date,
                     CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
              FROM landing_files),
items AS (SELECT file_path, batch_date, unnest(json_extract(doc, '$.items[*]')) AS item
          FROM docs WHERE json_type(doc, '$.items') = 'ARRAY'),
v AS (SELECT json_extract_string(item, '$.id') AS video_id, batch_date, file_path,
             json_extract_string(item, '$.statistics.viewCount') AS raw FROM items)
SELECT video_id, batch_date, count(*) AS listings, count(DISTINCT file_path) AS files,
       min(views) AS min_views, max(views) AS max_views, max(views) AS kept_views
FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END, 0) AS views FROM v)
WHERE video_id IS NOT NULL GROUP BY video_id, batch_date HAVING count(*) >= 2
