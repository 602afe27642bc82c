-- Each message's key next to its instrument id and whether the key spells that id.
SELECT DISTINCT src_partition, src_offset, msg_key, recordId,
       CASE WHEN msg_key IS NULL THEN NULL ELSE msg_key = CAST(recordId AS VARCHAR) END AS key_matches
FROM quotes_raw
