-- daily_spend: reference SQL (DuckDB) over the input tables registered as views.
SELECT first_name,
       date_trunc('day', timezone('UTC', order_date)) AS window_start,
       date_trunc('day', timezone('UTC', order_date)) + INTERVAL 1 DAY AS window_end,
       sum(order_subtotal) AS spend
FROM sales_export GROUP BY ALL
