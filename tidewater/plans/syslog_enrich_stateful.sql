-- Each typed log with the last host upsert of its address at or before its time (host rows first on
-- equal times, higher lsn later); logs with no such row are dropped.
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
),
changes AS (SELECT DISTINCT * FROM ip_changes),
normalized AS (
    SELECT lsn, change_ts, 'u' AS op, after.ip_address AS ip_address, after.hostname AS hostname,
           after.spi AS spi, after.network AS network, after.region AS region
    FROM changes WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL AND after.ip_address IS NOT NULL
    UNION ALL
    SELECT lsn, change_ts, 'd', before.ip_address, NULL, NULL, NULL, NULL
    FROM changes
    WHERE before IS NOT NULL AND before.ip_address IS NOT NULL
      AND (op = 'd' OR (op = 'u' AND before.ip_address IS DISTINCT FROM after.ip_address))
),
typed AS (SELECT * FROM logs WHERE list_has_all(['message_timestamp', 'hostname', 'app', 'id', 'ip_address', 'description'], keys)
      AND (raw_id IS NULL OR id IS NOT NULL)),
candidates AS (
    SELECT l.src_partition, l.src_offset, l.message_timestamp, l.hostname, l.app, l.ip_address,
           h.ip_address AS ip_address0, h.hostname AS hostname0,
           row_number() OVER (PARTITION BY l.src_partition, l.src_offset ORDER BY h.change_ts DESC, h.lsn DESC) AS rn
    FROM typed l JOIN normalized h ON h.op = 'u' AND l.ip_address = h.ip_address AND h.change_ts <= l.msg_ts
)
SELECT src_partition, src_offset, message_timestamp, hostname, app, ip_address, ip_address0, hostname0
FROM candidates WHERE rn = 1
