-- order_lines: reference SQL (DuckDB) over the input tables registered as views.
SELECT order_number, line_no, category, label,
       CAST(coalesce(items, 0) AS INTEGER) AS items,
       CAST(coalesce(item_cost, 0) AS DOUBLE) AS item_cost,
       CAST(coalesce(current_price, 0) AS DOUBLE) AS current_price
FROM order_export
