-- line_amounts: reference SQL (DuckDB) over the input tables registered as views.
WITH parsed_raw AS (
    SELECT order_number, line_no, items, current_price,
           label AS _label,
           regexp_matches(label, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b') AS _m,
           regexp_extract(label, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b', 1) AS _g1,
           regexp_extract(label, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b', 2) AS _g2,
           lower(regexp_extract(label, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b', 3)) AS _g3
    FROM order_export
),
parsed AS (
    SELECT *,
           CASE WHEN _m THEN regexp_replace(_g1, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') ELSE regexp_replace(_label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') END AS product,
           CASE WHEN _m THEN CASE WHEN _g3 LIKE 'g%' THEN CAST(_g2 AS DOUBLE) / 1000 ELSE CAST(_g2 AS DOUBLE) END END AS amount,
           CASE WHEN _m THEN CASE WHEN _g3 LIKE 'k%' OR _g3 LIKE 'g%' THEN 'kg' WHEN _g3 LIKE 'b%' THEN 'bunch' ELSE 'piece' END END AS unit
    FROM parsed_raw
),
q AS (
    SELECT *, amount * coalesce(items, 0) AS quantity, CAST(coalesce(current_price, 0) AS DOUBLE) AS price
    FROM parsed
)
SELECT order_number, line_no, product, unit, quantity, price,
       quantity * price AS total_amount,
       CASE WHEN quantity <> 0 THEN (quantity * price) / quantity END AS unit_cost
FROM q
