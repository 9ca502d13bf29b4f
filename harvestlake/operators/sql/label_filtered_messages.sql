-- label_filtered_messages: reference SQL (DuckDB) over the input tables registered as views.
SELECT mailbox, seq, subject, sender, timezone('UTC', sent_at) AS sent_at
FROM mail_messages WHERE list_has_all(labels, ['Orders'])
