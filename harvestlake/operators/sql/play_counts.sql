-- play_counts: reference SQL (DuckDB) over the input tables registered as views.
SELECT user_id, track_id, count(*) AS plays FROM play_log GROUP BY user_id, track_id
