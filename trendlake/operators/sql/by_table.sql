-- Live, retired and untracked bytes per store and table as of the run time.
WITH f AS (SELECT *, tracked AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2025-01-15 06:00:00+00') AS live
           FROM table_files WHERE added_at <= TIMESTAMPTZ '2025-01-15 06:00:00+00')
SELECT store, table_name, count(*) FILTER (WHERE live) AS live_files,
       coalesce(sum(size_bytes) FILTER (WHERE live), 0)::BIGINT AS live_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE tracked AND NOT live), 0)::BIGINT AS retired_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE NOT tracked), 0)::BIGINT AS untracked_bytes,
       (coalesce(sum(size_bytes) FILTER (WHERE live), 0) + coalesce(sum(size_bytes) FILTER (WHERE tracked AND NOT live), 0)
        + coalesce(sum(size_bytes) FILTER (WHERE NOT tracked), 0))::BIGINT AS total_bytes
FROM f GROUP BY ALL
