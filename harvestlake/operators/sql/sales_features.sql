-- sales_features: reference SQL (DuckDB) over the input tables registered as views.
WITH w AS (
    SELECT weekday, CAST(row_number() OVER (ORDER BY sale_rows DESC, weekday) - 1 AS INTEGER) AS weekday_index,
           count(*) OVER () AS n_days
    FROM (SELECT strftime(timezone('UTC', order_date), '%A') AS weekday, count(*) AS sale_rows
          FROM sales_export WHERE order_date IS NOT NULL GROUP BY 1)
),
s AS (
    SELECT sale_id, strftime(timezone('UTC', order_date), '%A') AS weekday,
           CASE WHEN unit_price IS NULL OR isnan(unit_price) THEN 0.0 ELSE unit_price END AS up,
           CAST(coalesce(quantity, 0) AS DOUBLE) AS qty
    FROM sales_export WHERE order_date IS NOT NULL
)
SELECT s.sale_id, s.weekday, w.weekday_index,
       list_concat([s.up, s.qty],
                   list_transform(range(w.n_days - 1), lambda i: CASE WHEN i = w.weekday_index THEN 1.0 ELSE 0.0 END)) AS features
FROM s JOIN w ON s.weekday = w.weekday
