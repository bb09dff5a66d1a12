-- Bronze rows and items each landed day contributes, and whether it passed.
WITH docs AS (SELECT batch_date, body,
                     CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc
              FROM landing_files)
SELECT batch_date, count(*) FILTER (WHERE body <> '') AS rows,
       coalesce(sum(CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_array_length(doc, '$.items') END), 0)::BIGINT AS items,
       count(*) FILTER (WHERE body <> '') > 0 AS passed
FROM docs GROUP BY batch_date
