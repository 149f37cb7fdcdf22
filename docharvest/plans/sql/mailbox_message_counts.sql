SELECT mailbox, count(DISTINCT msg_id) AS message_count FROM mail_messages GROUP BY mailbox
