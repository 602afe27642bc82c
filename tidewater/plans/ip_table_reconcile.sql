-- Addresses on which the stored table and the one rebuilt from the change log disagree.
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY lsn DESC) AS rn FROM normalized),
current_hosts AS (SELECT ip_address, hostname, spi, network, region, lsn FROM ranked WHERE rn = 1 AND op <> 'd'),
stored AS (SELECT DISTINCT * FROM ip_hosts WHERE ip_address IS NOT NULL),
counted AS (SELECT ip_address, count(*) AS stored_rows FROM stored GROUP BY ip_address),
equal AS (
    SELECT s.ip_address
    FROM stored s JOIN current_hosts c
      ON s.ip_address = c.ip_address AND s.hostname IS NOT DISTINCT FROM c.hostname AND s.spi IS NOT DISTINCT FROM c.spi
     AND s.network IS NOT DISTINCT FROM c.network AND s.region IS NOT DISTINCT FROM c.region
    JOIN counted n ON n.ip_address = s.ip_address AND n.stored_rows = 1
)
SELECT coalesce(n.ip_address, c.ip_address) AS ip_address, coalesce(n.stored_rows, 0) AS stored_rows,
       CASE WHEN c.ip_address IS NULL THEN 'only_stored' WHEN n.ip_address IS NULL THEN 'only_rebuilt' ELSE 'different' END AS status
FROM counted n FULL JOIN current_hosts c ON n.ip_address = c.ip_address
WHERE coalesce(n.ip_address, c.ip_address) NOT IN (SELECT ip_address FROM equal)
