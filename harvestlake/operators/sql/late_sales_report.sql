-- late_sales_report: reference SQL (DuckDB) over the input tables registered as views.
SELECT CAST(floor((epoch_us(received_at) - epoch_us(order_date)) / 86400000000) AS BIGINT) AS lag_days,
       count(*) AS sale_rows, count(DISTINCT source_file) AS source_files
FROM sales_export
WHERE order_date IS NOT NULL AND received_at IS NOT NULL
GROUP BY 1
