-- table_preview: reference SQL (DuckDB) over the input tables registered as views.
SELECT sale_id, first_name, customer_id, timezone('UTC', order_date) AS order_date, order_subtotal,
       unit_price, quantity, source_file, timezone('UTC', received_at) AS received_at
FROM sales_export ORDER BY sale_id LIMIT 20
