-- mail_batch_summary: reference SQL (DuckDB) over the input tables registered as views.
WITH numbered AS (
    SELECT *, max(seq) OVER (PARTITION BY mailbox) AS _max_seq FROM mail_messages
),
batched AS (
    SELECT *, CAST(floor((_max_seq - seq) / 500) AS BIGINT) AS batch_id,
           (subject IS NOT NULL AND subject <> '' AND contains(subject, 'greencrate.example')) AS is_order
    FROM numbered
),
ends AS (
    SELECT *,
           row_number() OVER (PARTITION BY mailbox, batch_id ORDER BY seq ASC) AS _first,
           row_number() OVER (PARTITION BY mailbox, batch_id ORDER BY seq DESC) AS _last
    FROM batched
),
summary AS (
    SELECT mailbox, batch_id,
           timezone('UTC', any_value(sent_at) FILTER (WHERE _first = 1)) AS first_sent,
           timezone('UTC', any_value(sent_at) FILTER (WHERE _last = 1)) AS last_sent,
           count(*) AS messages,
           count(*) FILTER (WHERE is_order) AS orders
    FROM ends GROUP BY mailbox, batch_id
)
SELECT *, CAST(sum(orders) OVER (PARTITION BY mailbox ORDER BY batch_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_orders
FROM summary
