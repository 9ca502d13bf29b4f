-- price_unit_errors: reference SQL (DuckDB) over the input tables registered as views.
WITH current_records AS (
    SELECT * FROM price_store_export WHERE price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district, market, commodity, variety, grade, price_date
                               ORDER BY captured_at DESC, record_id DESC) = 1
),
priced AS (
    SELECT * FROM current_records WHERE modal_price IS NOT NULL AND NOT isnan(modal_price)
),
usual AS (
    SELECT r.record_id, median(o.modal_price) AS usual_price
    FROM priced r JOIN priced o
      ON r.district IS NOT DISTINCT FROM o.district AND r.market IS NOT DISTINCT FROM o.market
     AND r.commodity IS NOT DISTINCT FROM o.commodity AND r.variety IS NOT DISTINCT FROM o.variety
     AND r.grade IS NOT DISTINCT FROM o.grade
     AND r.record_id <> o.record_id AND abs(r.price_date - o.price_date) <= 30
    GROUP BY r.record_id
)
SELECT record_id, district, market, commodity, variety, grade, price_date, modal_price, usual_price,
       modal_price * 100 AS corrected_price
FROM priced JOIN usual USING (record_id)
WHERE modal_price * 100 BETWEEN usual_price / 2 AND usual_price * 2
