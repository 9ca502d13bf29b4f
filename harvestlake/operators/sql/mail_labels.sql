-- mail_labels: reference SQL (DuckDB) over the input tables registered as views.
WITH labelled AS (SELECT unnest(list_distinct(labels)) AS label FROM mail_messages)
SELECT label, count(*) AS messages FROM labelled WHERE label IS NOT NULL GROUP BY label
