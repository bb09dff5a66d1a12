-- Videos entering, staying in and departing the trending set per day.
WITH s AS (SELECT DISTINCT video_id, _batch_date FROM video_snapshots WHERE video_id IS NOT NULL),
days AS (SELECT _batch_date, count(*) AS n, lag(_batch_date) OVER (ORDER BY _batch_date) AS prev
         FROM s GROUP BY _batch_date),
st AS (SELECT d._batch_date, count(*) AS stayed FROM days d
       JOIN s a ON a._batch_date = d._batch_date JOIN s b ON b._batch_date = d.prev AND b.video_id = a.video_id
       GROUP BY d._batch_date)
SELECT d._batch_date, d.prev AS previous_batch_date, d.n - coalesce(st.stayed, 0) AS entered,
       coalesce(st.stayed, 0) AS stayed, coalesce(p.n, 0) - coalesce(st.stayed, 0) AS departed
FROM days d LEFT JOIN st ON st._batch_date = d._batch_date LEFT JOIN days p ON p._batch_date = d.prev
