-- Per address its latest log paired with its current host row.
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY lsn DESC) AS rn FROM normalized),
current_hosts AS (SELECT ip_address, hostname, spi, network, region, lsn FROM ranked WHERE rn = 1 AND op <> 'd'),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY ip_address
                                 ORDER BY msg_ts DESC, src_partition DESC, src_offset DESC) AS log_rank
    FROM logs WHERE ip_address IS NOT NULL
)
SELECT l.message_timestamp, l.hostname, l.app,
       l.ip_address AS ip_address_k, c.ip_address AS ip_address_m, c.hostname AS hostname_m
FROM latest l JOIN current_hosts c ON l.ip_address = c.ip_address
WHERE l.log_rank = 1
