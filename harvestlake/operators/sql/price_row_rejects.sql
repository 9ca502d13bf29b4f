-- price_row_rejects: reference SQL (DuckDB) over the input tables registered as views.
WITH page_rows AS (
    SELECT page_id, feed, regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS _rows FROM price_pages
),
table_rows AS (
    SELECT page_id, feed,
           CAST(generate_subscripts(_rows, 1) AS INTEGER) AS row_no,
           unnest(_rows) AS _row_html
    FROM page_rows
),
html_rows AS (
    SELECT page_id, feed, row_no,
           regexp_matches(_row_html, '(?i)<th\b') AS header,
           list_transform(regexp_extract_all(_row_html, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1),
                          lambda c: nullif(trim(regexp_replace(replace(replace(replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'), '[ \t\n\x0B\f\r]+', ' ', 'g')), '')) AS cells
    FROM table_rows
),
reasons AS (
    SELECT page_id, row_no, cells,
           CASE WHEN len(cells) < 10 THEN 'short_row'
                WHEN CASE WHEN regexp_full_match(cells[7], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[7] AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(cells[8], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[8] AS DOUBLE) END IS NULL OR CASE WHEN regexp_full_match(cells[9], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[9] AS DOUBLE) END IS NULL THEN 'bad_price'
                WHEN CASE WHEN regexp_full_match(cells[10], '[0-9]{2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(cells[10], '%d %b %Y') AS DATE) END IS NULL THEN 'bad_date'
           END AS reason
    FROM html_rows WHERE feed = 'market_report' AND NOT header
)
SELECT page_id, row_no, reason, cells FROM reasons WHERE reason IS NOT NULL
