-- Counter values present but not 64-bit decimal integers, by day, field and raw text.
WITH docs AS (SELECT batch_date,
                     CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
              FROM landing_files),
items AS (SELECT batch_date, unnest(json_extract(doc, '$.items[*]')) AS item
          FROM docs WHERE json_type(doc, '$.items') = 'ARRAY'),
vals AS (SELECT batch_date, f.field,
                CASE WHEN json_type(item, '$.statistics.' || f.field) = 'VARCHAR'
                     THEN json_extract_string(item, '$.statistics.' || f.field)
                     ELSE json_extract(item, '$.statistics.' || f.field)::VARCHAR END AS raw_value,
                json_type(item, '$.statistics.' || f.field) AS t
         FROM items, (VALUES ('viewCount'), ('likeCount'), ('commentCount')) AS f(field))
SELECT batch_date, field, raw_value, count(*) AS occurrences FROM vals
WHERE t IS NOT NULL AND t <> 'NULL'
  AND NOT (regexp_full_match(raw_value, '[+-]?[0-9]+') AND TRY_CAST(raw_value AS BIGINT) IS NOT NULL)
GROUP BY ALL
