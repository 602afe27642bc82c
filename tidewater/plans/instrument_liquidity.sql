-- Spread of each instrument, weighted by how long each quote stood until the next one.
WITH priced AS (
    SELECT * FROM (SELECT DISTINCT * FROM quotes_raw) q
    WHERE bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0
      AND recordId IN (SELECT key FROM symbols)
      AND bid0Price > 0 AND ask0Price > 0 AND isfinite(bid0Price) AND isfinite(ask0Price)
),
standing AS (
    SELECT recordId, msg_ts, ask0Price - bid0Price AS spread,
           coalesce(epoch_us(lead(msg_ts) OVER (PARTITION BY recordId ORDER BY msg_ts, src_partition, src_offset)) - epoch_us(msg_ts), 0) / 1e6 AS stands
    FROM priced
)
SELECT recordId, count(*) AS quotes, (epoch_us(max(msg_ts)) - epoch_us(min(msg_ts))) / 1e6 AS quoted_seconds,
       CASE WHEN max(msg_ts) > min(msg_ts) THEN sum(spread * stands) / sum(stands) END AS avg_spread,
       coalesce(sum(stands) FILTER (spread < 0), 0) AS crossed_seconds
FROM standing GROUP BY recordId
