-- basket_member_counts: reference SQL (DuckDB) over the input tables registered as views.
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
),
names AS (SELECT DISTINCT basket FROM basket_terms UNION SELECT 'nutrition'),
raw AS (SELECT * FROM foods WHERE contains(description, 'RAW')),
tokens AS (SELECT food_id, unnest(string_split(description, ',')) AS token FROM raw),
members AS (
    SELECT t.basket, k.food_id FROM tokens k JOIN terms t ON upper(k.token) = t.term
    UNION
    SELECT n.basket, k.food_id FROM tokens k CROSS JOIN names n WHERE contains(k.token, 'CARRO')
),
counts AS (SELECT basket, count(DISTINCT food_id) AS members FROM members GROUP BY basket)
SELECT n.basket, CAST(coalesce(c.members, 0) AS BIGINT) AS members
FROM names n LEFT JOIN counts c ON n.basket = c.basket
