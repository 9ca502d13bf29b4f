-- pack_quantity_legacy: reference SQL (DuckDB) over the input tables registered as views.
WITH legacy_raw AS (
    SELECT *,
           split_part(label, '-', 1) AS product,
           regexp_replace(label, '-+$', '') AS _stripped
    FROM order_export
),
legacy_text AS (
    SELECT *,
           (CASE WHEN contains(lower(label), 'kg') OR contains(label, 'Bunch') OR contains(label, '.') THEN '' ELSE '.' END)
           || regexp_replace(regexp_extract(_stripped, '[^-]*$', 0), '[^0-9.]', '', 'g') AS _txt
    FROM legacy_raw
),
legacy AS (
    SELECT *,
           CASE WHEN regexp_matches(_txt, '[0-9]') AND NOT regexp_matches(_txt, '\..*\.') THEN CAST(_txt AS DOUBLE) END AS pack_size
    FROM legacy_text
)
SELECT order_number, line_no, label, product, pack_size, pack_size * coalesce(items, 0) AS quantity
FROM legacy
