-- catalog_key_conflicts: reference SQL (DuckDB) over the input tables registered as views.
WITH body AS (
    SELECT line_no, line, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS _t
    FROM commodity_lines
    WHERE line_no <> (SELECT min(line_no) FROM commodity_lines)
),
entries AS (
    SELECT line_no,
           regexp_replace(split_part(line, '=', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name,
           CASE WHEN regexp_full_match(regexp_replace(substr(line, instr(line, '=') + 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(substr(line, instr(line, '=') + 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END AS code
    FROM body
    WHERE _t <> '' AND NOT starts_with(_t, '#') AND contains(line, '=')
),
usable AS (
    SELECT *, regexp_extract(name, '[^ \t\n\x0B\f\r]+', 0) AS lookup_key
    FROM entries WHERE name <> '' AND code IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY (name = lookup_key) DESC, line_no DESC) AS _rn
    FROM usable
),
resolved AS (SELECT lookup_key, name AS commodity, code FROM ranked WHERE _rn = 1),
products AS (
    SELECT line_no, regexp_replace(product, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS product,
           regexp_extract(regexp_replace(product, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[^ \t\n\x0B\f\r]+', 0) AS lookup_key
    FROM price_products
),
lookup AS (
    SELECT p.line_no, p.product, r.commodity, r.code
    FROM products p JOIN resolved r ON p.lookup_key = r.lookup_key
)
SELECT u.lookup_key, count(*) AS entries, list(DISTINCT u.code ORDER BY u.code) AS codes,
       any_value(r.code) AS chosen_code
FROM usable u JOIN resolved r ON u.lookup_key = r.lookup_key
GROUP BY u.lookup_key HAVING count(*) >= 2
