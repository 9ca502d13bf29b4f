-- track_index: reference SQL (DuckDB) over the input tables registered as views.
SELECT track_id, plays, CAST(row_number() OVER (ORDER BY plays DESC, track_id) - 1 AS INTEGER) AS track_index
FROM (SELECT track_id, count(*) AS plays FROM play_log GROUP BY track_id)
