-- weekday_index: reference SQL (DuckDB) over the input tables registered as views.
SELECT weekday, sale_rows,
       CAST(row_number() OVER (ORDER BY sale_rows DESC, weekday) - 1 AS INTEGER) AS weekday_index
FROM (SELECT strftime(timezone('UTC', order_date), '%A') AS weekday, count(*) AS sale_rows
      FROM sales_export WHERE order_date IS NOT NULL GROUP BY 1)
