WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mailbox, msg_id ORDER BY exported_at DESC) AS rn
        FROM mail_messages
    ) WHERE rn = 1
)
SELECT mailbox, msg_id,
       CAST(row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, msg_id ASC) - 1 AS INTEGER) AS msg_no
FROM latest
