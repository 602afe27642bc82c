-- Top of book, provider lists and depth totals of every enriched quote message.
WITH summary AS (
    SELECT recordId, bid0Price AS tobBid, ask0Price AS tobAsk,
           [bid0DataSource, bid1DataSource, bid2DataSource, bid3DataSource, bid4DataSource] AS uniqueBidProviders,
           [ask0DataSource, ask1DataSource, ask2DataSource, ask3DataSource, ask4DataSource] AS uniqueAskProviders,
           bid0Size + bid1Size + bid2Size + bid3Size + bid4Size AS sumAllBidSizes,
           ask0Size + ask1Size + ask2Size + ask3Size + ask4Size AS sumAllAskSizes,
           src_partition, src_offset, msg_ts, epoch_us(msg_ts) // 1000 AS t
    FROM (SELECT DISTINCT * FROM quotes_raw) q
    WHERE bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0
      AND recordId IN (SELECT key FROM symbols)
)
SELECT recordId, tobBid, tobAsk, uniqueBidProviders, uniqueAskProviders, sumAllBidSizes, sumAllAskSizes,
       src_partition, src_offset, msg_ts
FROM summary
