-- market_prices_line_blocks: reference SQL (DuckDB) over the input tables registered as views.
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
),
block_cells AS (
    SELECT page_id, block, list_transform(list_slice(lines, 2, len(lines)), lambda c: nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '[ \t\n\x0B\f\r]+', ' ', 'g')), '')) AS cells
    FROM blocks
    WHERE feed = 'market_report'
      AND NOT list_bool_or(list_transform(lines, lambda l: regexp_matches(l, '(?i)<th')))
)
SELECT page_id, block, cells[2] AS district, cells[3] AS market, cells[4] AS commodity, cells[5] AS variety, cells[6] AS grade,
       CASE WHEN regexp_full_match(cells[7], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[7] AS DOUBLE) END AS min_price,
       CASE WHEN regexp_full_match(cells[8], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[8] AS DOUBLE) END AS max_price,
       CASE WHEN regexp_full_match(cells[9], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[9] AS DOUBLE) END AS modal_price,
       CASE WHEN regexp_full_match(cells[10], '[0-9]{2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(cells[10], '%d %b %Y') AS DATE) END AS price_date
FROM block_cells WHERE len(cells) >= 10
