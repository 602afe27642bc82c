-- Volatility of each instrument's returns between the last mid prices of its quoted minutes.
WITH priced AS (
    SELECT * FROM (SELECT DISTINCT * FROM quotes_raw) q
    WHERE bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0
      AND recordId IN (SELECT key FROM symbols)
      AND bid0Price > 0 AND ask0Price > 0 AND isfinite(bid0Price) AND isfinite(ask0Price)
),
closes AS (
    SELECT recordId, date_trunc('minute', msg_ts) AS minute,
           last((bid0Price + ask0Price) / 2 ORDER BY msg_ts, src_partition, src_offset) AS mid
    FROM priced GROUP BY ALL
),
moves AS (SELECT recordId, ln(mid / lag(mid) OVER (PARTITION BY recordId ORDER BY minute)) AS move FROM closes)
SELECT recordId, count(*) AS minutes, stddev_samp(move) AS volatility, max(abs(move)) AS max_move
FROM moves GROUP BY recordId
