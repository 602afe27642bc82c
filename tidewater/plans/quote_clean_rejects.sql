-- Quote messages that cleaning drops, with the first rule they break.
SELECT DISTINCT src_partition, src_offset, recordId, bid0Price, ask0Price,
       CASE WHEN bid0Price IS NULL THEN 'bid_null' WHEN bid0Price = 0 THEN 'bid_zero'
            WHEN ask0Price IS NULL THEN 'ask_null' WHEN ask0Price = 0 THEN 'ask_zero' END AS reason
FROM quotes_raw
WHERE NOT (bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0)
   OR bid0Price IS NULL OR ask0Price IS NULL
