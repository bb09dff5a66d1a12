-- Partitions with at least two small (< 32 MiB) live files.
WITH f AS (SELECT * FROM table_files WHERE tracked AND added_at <= TIMESTAMPTZ '2025-01-15 06:00:00+00'
           AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2025-01-15 06:00:00+00'))
SELECT store, table_name, "partition", count(*) FILTER (WHERE size_bytes < 33554432) AS small_files,
       coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 33554432), 0)::BIGINT AS small_bytes,
       count(*) AS live_files, sum(size_bytes)::BIGINT AS live_bytes
FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE size_bytes < 33554432) >= 2
