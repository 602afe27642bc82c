-- Clean quote messages joined to their symbol row, in enriched column order.
SELECT q.* EXCLUDE (src_partition, src_offset, msg_ts, msg_key),
       s.symbol AS recordSymbol, s.name AS recordName, q.src_partition, q.src_offset, q.msg_ts
FROM (SELECT DISTINCT * FROM quotes_raw) q
JOIN symbols s ON q.recordId = s.key
WHERE bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0
