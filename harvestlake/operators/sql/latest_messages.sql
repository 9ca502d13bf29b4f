-- latest_messages: reference SQL (DuckDB) over the input tables registered as views.
SELECT mailbox, seq, subject, timezone('UTC', sent_at) AS sent_at
FROM (SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY seq DESC) AS _rn FROM mail_messages)
WHERE _rn <= 1000
