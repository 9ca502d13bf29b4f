-- order_batch_records: reference SQL (DuckDB) over the input tables registered as views.
WITH numbered AS (
    SELECT *, max(seq) OVER (PARTITION BY mailbox) AS _max_seq FROM mail_messages
),
batched AS (
    SELECT *, CAST(floor((_max_seq - seq) / 500) AS BIGINT) AS batch_id,
           (subject IS NOT NULL AND subject <> '' AND contains(subject, 'greencrate.example')) AS is_order
    FROM numbered
),
records AS (
    SELECT mailbox, batch_id,
           coalesce(subject, 'null') || '!#'
           || coalesce(strftime(timezone('UTC', sent_at), '%a %b %d %H:%M:%S UTC %Y'), 'null') || '!#'
           || coalesce(body, 'null') AS record
    FROM batched WHERE is_order
),
parts AS (
    SELECT *, split_part(record, '!#', 1) AS subject, split_part(record, '!#', 2) AS sent_text FROM records
)
SELECT mailbox, batch_id, record, subject, sent_text,
       substr(record, length(subject) + length(sent_text) + 5) AS body
FROM parts
