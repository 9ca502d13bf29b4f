-- storefront_product_demand: reference SQL (DuckDB) over the input tables registered as views.
WITH parsed_raw AS (
    SELECT quantity AS _qty_text,
           name AS _label,
           regexp_matches(name, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b') AS _m,
           regexp_extract(name, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b', 1) AS _g1,
           regexp_extract(name, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b', 2) AS _g2,
           lower(regexp_extract(name, '(?i)^(.*\S)\s*-\s*(\d*\.?\d+)\s*(kgs?|grams?|gms?|g|bunch(?:es)?|pcs?|pieces?)\b', 3)) AS _g3
    FROM storefront_export
),
parsed AS (
    SELECT *,
           CASE WHEN _m THEN regexp_replace(_g1, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') ELSE regexp_replace(_label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') END AS product,
           CASE WHEN _m THEN CASE WHEN _g3 LIKE 'g%' THEN CAST(_g2 AS DOUBLE) / 1000 ELSE CAST(_g2 AS DOUBLE) END END AS amount,
           CASE WHEN _m THEN CASE WHEN _g3 LIKE 'k%' OR _g3 LIKE 'g%' THEN 'kg' WHEN _g3 LIKE 'b%' THEN 'bunch' ELSE 'piece' END END AS unit
    FROM parsed_raw
),
q AS (
    SELECT product, unit,
           amount * coalesce(CASE WHEN regexp_full_match(regexp_replace(_qty_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
                                  THEN TRY_CAST(regexp_replace(_qty_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) END, 0) AS quantity
    FROM parsed
)
SELECT product, unit, sum(quantity) AS sum_qty, count(*) AS lines FROM q GROUP BY product, unit
