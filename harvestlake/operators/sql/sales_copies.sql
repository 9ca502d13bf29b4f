-- sales_copies: reference SQL (DuckDB) over the input tables registered as views.
SELECT sale_id, count(*) AS copies, list(DISTINCT source_file ORDER BY source_file) AS source_files
FROM sales_export GROUP BY sale_id HAVING count(*) >= 2
