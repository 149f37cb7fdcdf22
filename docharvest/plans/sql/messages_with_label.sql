WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mailbox, msg_id ORDER BY exported_at DESC) AS rn
        FROM mail_messages
    ) WHERE rn = 1
)
SELECT mailbox, msg_id, received_at FROM latest WHERE list_contains(labels, 'UNREAD')
