-- line_block_records: reference SQL (DuckDB) over the input tables registered as views.
WITH page_lines AS (
    SELECT page_id, feed, string_split(html, chr(10)) AS _lines FROM price_pages
),
numbered AS (
    SELECT page_id, feed, generate_subscripts(_lines, 1) AS line_no,
           regexp_replace(unnest(_lines), '\r$', '') AS line
    FROM page_lines
),
events AS (
    SELECT *,
           last_value(CASE WHEN contains(upper(line), '</TR>') THEN false
                           WHEN contains(upper(line), '<TR>') THEN true END IGNORE NULLS)
               OVER (PARTITION BY page_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _on
    FROM numbered
),
kept AS (
    SELECT page_id, feed, line_no, line,
           CAST(sum(CASE WHEN contains(line, '<tr>') THEN 1 ELSE 0 END)
               OVER (PARTITION BY page_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS block
    FROM events WHERE _on
),
blocks AS (
    SELECT page_id, any_value(feed) AS feed, block, list(line ORDER BY line_no) AS lines
    FROM kept GROUP BY page_id, block
)
SELECT page_id, block, lines FROM blocks
