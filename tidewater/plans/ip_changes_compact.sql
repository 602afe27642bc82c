-- The change log with everything older than the last hour reduced to one row per address that has a host row.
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
),
cut AS (
    SELECT coalesce(max(lsn), -9223372036854775808) AS last_lsn FROM normalized
    WHERE change_ts <= (SELECT max(change_ts) FROM normalized) - INTERVAL 1 HOUR
),
ranked AS (
    SELECT normalized.*, row_number() OVER (PARTITION BY ip_address ORDER BY lsn DESC) AS rn
    FROM normalized, cut WHERE lsn <= last_lsn
)
SELECT lsn, change_ts, op, ip_address, hostname, spi, network, region, 'base' AS part FROM ranked WHERE rn = 1 AND op <> 'd'
UNION ALL
SELECT normalized.*, 'recent' FROM normalized, cut WHERE lsn > last_lsn
