-- page_snapshot_store: reference SQL (DuckDB) over the input tables registered as views.
SELECT page_id, feed, timezone('UTC', captured_at) AS captured_at,
       CAST(timezone('UTC', captured_at) AS DATE) AS capture_date, html
FROM price_pages
