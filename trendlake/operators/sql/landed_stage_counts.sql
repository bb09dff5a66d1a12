-- Rows after each ingest step per landed day.
WITH docs AS (SELECT file_path, batch_date, body,
                     CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
              FROM landing_files),
items AS (SELECT batch_date, unnest(json_extract(doc, '$.items[*]')) AS item
          FROM docs WHERE json_type(doc, '$.items') = 'ARRAY'),
per_item AS (SELECT batch_date, count(*) AS n,
                    count(DISTINCT json_extract_string(item, '$.id'))
                    + max(CASE WHEN json_extract_string(item, '$.id') IS NULL THEN 1 ELSE 0 END) AS d
             FROM items GROUP BY batch_date),
per_file AS (SELECT batch_date, count(*) AS raw_files, count(*) FILTER (WHERE body <> '') AS bronze_rows
             FROM docs GROUP BY batch_date)
SELECT f.batch_date, f.raw_files, f.bronze_rows, coalesce(i.n, 0) AS exploded_items,
       coalesce(i.n, 0) AS typed_rows, coalesce(i.d, 0)::BIGINT AS deduplicated_rows
FROM per_file f LEFT JOIN per_item i USING (batch_date)
