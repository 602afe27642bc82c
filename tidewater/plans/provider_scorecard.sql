-- What each provider quotes, counted level by level and message by message.
WITH enriched AS (
    SELECT * FROM (SELECT DISTINCT * FROM quotes_raw) q
    WHERE bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0
      AND recordId IN (SELECT key FROM symbols)
),
levels AS (
    SELECT recordId, src_partition, src_offset, bid0DataSource AS dataSource, bid0Size AS size, true AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, ask0DataSource AS dataSource, ask0Size AS size, true AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, bid1DataSource AS dataSource, bid1Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, ask1DataSource AS dataSource, ask1Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, bid2DataSource AS dataSource, bid2Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, ask2DataSource AS dataSource, ask2Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, bid3DataSource AS dataSource, bid3Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, ask3DataSource AS dataSource, ask3Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, bid4DataSource AS dataSource, bid4Size AS size, false AS top FROM enriched
    UNION ALL SELECT recordId, src_partition, src_offset, ask4DataSource AS dataSource, ask4Size AS size, false AS top FROM enriched
),
per_message AS (
    SELECT dataSource, recordId, src_partition, src_offset, count(*) AS level_quotes, sum(size) AS size, bool_or(top) AS top
    FROM levels WHERE dataSource IS NOT NULL GROUP BY ALL
)
SELECT dataSource, sum(level_quotes)::BIGINT AS level_quotes, sum(size)::BIGINT AS total_size, count(DISTINCT recordId) AS instruments,
       count(*) AS messages, count(*) FILTER (top) AS top_messages, count(*) FILTER (top) / count(*) AS top_share
FROM per_message GROUP BY dataSource
