-- Decoded logs joined (host rows loaded by one query) to every IP host row with the same address text.
WITH messages AS (SELECT DISTINCT * FROM syslog_raw),
objects AS (
    SELECT src_partition, src_offset, msg_ts, payload::JSON AS j
    FROM messages
    WHERE json_valid(payload) AND (CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END) = 'OBJECT'
),
logs AS (
    SELECT src_partition, src_offset, msg_ts,
           j->>'message_timestamp' AS message_timestamp, j->>'hostname' AS hostname, j->>'app' AS app,
           CASE WHEN regexp_full_match(coalesce(j->>'id', j->>'ID'), '-?[0-9]{1,19}')
                 AND TRY_CAST(coalesce(j->>'id', j->>'ID') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(coalesce(j->>'id', j->>'ID') AS INTEGER) END AS id,
           j->>'ip_address' AS ip_address, j->>'description' AS description,
           json_keys(j) AS keys, j->>'id' AS raw_id
    FROM objects
)
SELECT l.src_partition, l.src_offset, l.message_timestamp, l.hostname, l.app,
       l.ip_address AS ip_address_k, h.ip_address AS ip_address_m, h.hostname AS hostname_m
FROM logs l JOIN ip_hosts h ON l.ip_address = h.ip_address
