SELECT DISTINCT mailbox, msg_id, exported_at,
       CASE WHEN raw IS NULL THEN 'null_raw' ELSE 'bad_base64' END AS reason
FROM mail_messages
WHERE raw IS NULL
   OR NOT (regexp_full_match(raw, '[A-Za-z0-9_-]*={0,2}') AND length(rtrim(raw, '=')) % 4 <> 1)
