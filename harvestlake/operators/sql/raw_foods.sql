-- raw_foods: reference SQL (DuckDB) over the input tables registered as views.
SELECT * FROM foods WHERE contains(description, 'RAW')
