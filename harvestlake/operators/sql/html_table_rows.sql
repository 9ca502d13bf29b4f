-- html_table_rows: reference SQL (DuckDB) over the input tables registered as views.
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
)
SELECT page_id, row_no, header, cells FROM html_rows
