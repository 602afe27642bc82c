-- Log messages whose payload is not one JSON object, with the reason.
WITH messages AS (SELECT DISTINCT * FROM syslog_raw)
SELECT src_partition, src_offset, payload,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN regexp_full_match(payload, '\s*') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM messages
WHERE payload IS NULL OR NOT json_valid(payload)
   OR (CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END) <> 'OBJECT'
