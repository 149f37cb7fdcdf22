SELECT msg_id, mailbox, thread_id, received_at, exported_at, labels, snippet, raw FROM (
    SELECT *, row_number() OVER (PARTITION BY mailbox, msg_id ORDER BY exported_at DESC) AS rn
    FROM mail_messages
) WHERE rn = 1
