-- basket_term_sets: reference SQL (DuckDB) over the input tables registered as views.
WITH items AS (
    SELECT basket, unnest(string_split(terms, ',')) AS item FROM basket_terms
),
cleaned AS (
    SELECT DISTINCT basket, upper(regexp_replace(item, '^[ \t]+|[ \t]+$', '', 'g')) AS term FROM items
),
terms AS (
    SELECT basket, term FROM cleaned WHERE term <> ''
    UNION
    SELECT 'nutrition' AS basket, term FROM cleaned WHERE term <> '' AND basket IN ('diabetes', 'cholesterol')
)
SELECT basket, term FROM terms
