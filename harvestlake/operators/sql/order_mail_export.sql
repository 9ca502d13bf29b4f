-- order_mail_export: reference SQL (DuckDB) over the input tables registered as views.
WITH numbered AS (
    SELECT *, max(seq) OVER (PARTITION BY mailbox) AS _max_seq FROM mail_messages
),
batched AS (
    SELECT *, CAST(floor((_max_seq - seq) / 500) AS BIGINT) AS batch_id,
           (subject IS NOT NULL AND subject <> '' AND contains(subject, 'greencrate.example')) AS is_order
    FROM numbered
)
SELECT mailbox, seq, subject, timezone('UTC', sent_at) AS sent_at, body FROM batched WHERE is_order
