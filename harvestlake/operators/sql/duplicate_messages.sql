-- duplicate_messages: reference SQL (DuckDB) over the input tables registered as views.
SELECT message_id, count(*) AS copies, list(DISTINCT mailbox ORDER BY mailbox) AS mailboxes,
       count(*) - count(DISTINCT (mailbox, seq, message_id, subject, sender, sent_at, body, labels)) AS exact_repeats
FROM mail_messages GROUP BY message_id HAVING count(*) >= 2
