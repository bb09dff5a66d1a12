-- Landed files whose document yields no item, with the first reason that applies.
WITH d AS (SELECT file_path, batch_date, landed_at, body, json_valid(body) AS valid,
                  CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t FROM landing_files),
r AS (SELECT *, CASE
        WHEN t = 'OBJECT' AND json_type(body::JSON, '$.items') = 'ARRAY'
             AND json_array_length(body::JSON, '$.items') > 0 THEN NULL
        WHEN regexp_full_match(body, '\s*') THEN 'empty'
        WHEN NOT valid THEN 'malformed'
        WHEN t <> 'OBJECT' THEN 'not_object'
        WHEN list_contains(json_keys(body::JSON), 'error') THEN 'api_error'
        ELSE 'no_items' END AS reason FROM d)
SELECT file_path, batch_date, landed_at AT TIME ZONE 'UTC' AS landed_at, reason, length(body)::BIGINT AS body_chars FROM r WHERE reason IS NOT NULL
