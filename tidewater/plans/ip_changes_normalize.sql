-- IP change events as upsert and delete rows keyed by address.
WITH changes AS (SELECT DISTINCT * FROM ip_changes),
normalized AS (
    SELECT lsn, change_ts, 'u' AS op, after.ip_address AS ip_address, after.hostname AS hostname,
           after.spi AS spi, after.network AS network, after.region AS region
    FROM changes WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL AND after.ip_address IS NOT NULL
    UNION ALL
    SELECT lsn, change_ts, 'd', before.ip_address, NULL, NULL, NULL, NULL
    FROM changes
    WHERE before IS NOT NULL AND before.ip_address IS NOT NULL
      AND (op = 'd' OR (op = 'u' AND before.ip_address IS DISTINCT FROM after.ip_address))
)
SELECT lsn, change_ts, op, ip_address, hostname, spi, network, region FROM normalized
