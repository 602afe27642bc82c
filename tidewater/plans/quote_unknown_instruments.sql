-- Clean quote messages whose instrument id has no symbol row, per id.
SELECT recordId, count(*) AS messages, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM (SELECT DISTINCT src_partition, src_offset, recordId, msg_ts FROM quotes_raw
      WHERE bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0 AND recordId NOT IN (SELECT key FROM symbols)) u
GROUP BY recordId
