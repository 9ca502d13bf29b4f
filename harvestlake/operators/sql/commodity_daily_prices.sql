-- commodity_daily_prices: reference SQL (DuckDB) over the input tables registered as views.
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
market_prices AS (
    SELECT page_id, row_no, cells[2] AS district, cells[3] AS market, cells[4] AS commodity, cells[5] AS variety, cells[6] AS grade,
       CASE WHEN regexp_full_match(cells[7], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[7] AS DOUBLE) END AS min_price,
       CASE WHEN regexp_full_match(cells[8], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[8] AS DOUBLE) END AS max_price,
       CASE WHEN regexp_full_match(cells[9], '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(cells[9] AS DOUBLE) END AS modal_price,
       CASE WHEN regexp_full_match(cells[10], '[0-9]{2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(cells[10], '%d %b %Y') AS DATE) END AS price_date
    FROM html_rows
    WHERE feed = 'market_report' AND NOT header AND len(cells) >= 10
),
dated AS (
    SELECT m.*, p.captured_at FROM market_prices m JOIN price_pages p ON m.page_id = p.page_id
    WHERE m.price_date IS NOT NULL
),
ranked_prices AS (
    SELECT *, row_number() OVER (
        PARTITION BY district, market, commodity, variety, grade, price_date
        ORDER BY captured_at DESC, page_id DESC, row_no DESC) AS _rn
    FROM dated
),
merged AS (
    SELECT district, market, commodity, variety, grade, price_date, min_price, max_price, modal_price,
           page_id, timezone('UTC', captured_at) AS captured_at
    FROM ranked_prices WHERE _rn = 1
),
daily AS (
    SELECT commodity, price_date, count(DISTINCT market) AS markets, count(*) AS records,
           min(min_price) AS min_price, max(max_price) AS max_price, avg(modal_price) AS avg_modal
    FROM merged WHERE commodity IS NOT NULL GROUP BY commodity, price_date
)
SELECT commodity, price_date, markets, records, min_price, max_price, avg_modal FROM daily
