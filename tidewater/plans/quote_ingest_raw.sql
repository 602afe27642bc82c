-- Every delivered quote message once: copies of one (src_partition, src_offset) are identical rows.
SELECT DISTINCT * FROM quotes_raw
