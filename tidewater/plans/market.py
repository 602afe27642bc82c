"""Market quality reports: spreads over time, volatility and how much each liquidity provider quotes.

All start from the clean quotes of known instruments. An instrument can carry a large share of all quotes, so nothing
here brings an instrument's quotes together: rows meet in (instrument, time bucket) groups, and only one summary
row for each bucket goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import quotes
from tidewater.sources import tables

ARRIVAL = ["msg_ts", "src_partition", "src_offset"]


def _known_quotes(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Clean quotes of known instruments with these columns; copies of a message are still there."""
    raw = tables.read_quotes_raw(spark, tables_dir).select("src_partition", "src_offset", "recordId", "bid0Price", "ask0Price", *columns)
    keys = tables.read_symbols(spark, tables_dir).select(F.col("key").alias("_k"))
    return quotes.clean_quotes(raw).join(keys, F.col("recordId") == F.col("_k"), "left_semi")


def _priced(rows: DataFrame) -> DataFrame:
    """Rows whose best prices are positive and finite (NaN sorts above infinity, so it drops out too)."""
    infinity = F.lit(float("inf"))
    return rows.where(" and ".join(f"{c} > 0" for c in ("bid0Price", "ask0Price"))).where(
        (F.col("bid0Price") < infinity) & (F.col("ask0Price") < infinity)
    )


def _bucket(seconds: int) -> Column:
    return F.floor(F.unix_micros("msg_ts") / F.lit(seconds * 1_000_000))


def spread_over_time(rows: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per instrument: quotes, quoted time, time-weighted mean spread and the time its book was crossed.

    A quote stands until the instrument's next one. Inside a time bucket a window finds the next quote; the last quote
    of a bucket stands until the first one of the instrument's next bucket.
    """
    spread = F.col("ask0Price") - F.col("bid0Price")
    timed = rows.select("recordId", *ARRIVAL, spread.alias("spread"), F.unix_micros("msg_ts").alias("t"), _bucket(bucket_seconds).alias("bucket"))
    inside = Window.partitionBy("recordId", "bucket").orderBy(*ARRIVAL)
    stands = timed.withColumn("stands", F.coalesce(F.lead("t").over(inside) - F.col("t"), F.lit(0)))
    buckets = stands.groupBy("recordId", "bucket").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.max_by("spread", F.struct(*ARRIVAL)).alias("last_spread"),
        F.sum(F.col("spread") * F.col("stands")).alias("weighted"),
        F.sum(F.when(F.col("spread") < 0, F.col("stands")).otherwise(0)).alias("crossed"),
    )
    following = F.lead("first_t").over(Window.partitionBy("recordId").orderBy("bucket"))
    buckets = buckets.withColumn("rest", F.coalesce(following - F.col("last_t"), F.lit(0)))
    total = F.max("last_t") - F.min("first_t")
    return buckets.groupBy("recordId").agg(
        F.sum("quotes").alias("quotes"),
        (total / F.lit(1e6)).alias("quoted_seconds"),
        F.when(total > 0, F.sum(F.col("weighted") + F.col("last_spread") * F.col("rest")) / total).alias("avg_spread"),
        (F.sum(F.col("crossed") + F.when(F.col("last_spread") < 0, F.col("rest")).otherwise(0)) / F.lit(1e6)).alias("crossed_seconds"),
    )


def instrument_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wide each instrument's market was: its bid-ask spread weighted by how long each quote stood, and for how
    long its book was crossed."""
    rows = _priced(_known_quotes(spark, tables_dir, ["msg_ts"]))
    return spread_over_time(tables.dedupe_messages(rows))


def instrument_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each instrument's mid price moves from one quoted minute to the next.

    A minute's close is its last mid price, a partial aggregate that copies of a message don't change, so quotes are
    shuffled once and as one row for each task and minute.
    """
    mid = (F.col("bid0Price") + F.col("ask0Price")) / 2
    closes = (
        _priced(_known_quotes(spark, tables_dir, ["msg_ts"]))
        .groupBy("recordId", _bucket(60).alias("minute"))
        .agg(F.max_by(mid, F.struct(*ARRIVAL)).alias("close"))
    )
    previous = F.lag("close").over(Window.partitionBy("recordId").orderBy("minute"))
    return closes.withColumn("move", F.log(F.col("close") / previous)).groupBy("recordId").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.stddev_samp("move").alias("volatility"),
        F.max(F.abs("move")).alias("max_move"),
    )


def provider_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each liquidity provider contributes: level quotes, size, instruments, and its share at the top of the book.

    The two best levels come first in the list of a message's levels. A provider's first place in that list therefore
    counts the message once and tells whether the provider is at the top, without grouping by message.
    """
    levels = [f"{side}{i}" for i in range(schemas.DEPTH) for side in schemas.SIDES]
    columns = [f"{level}{field}" for level in levels for field in ("DataSource", "Size")]
    rows = tables.dedupe_messages(_known_quotes(spark, tables_dir, columns)).select(
        "recordId",
        F.array(*[F.col(f"{level}DataSource") for level in levels]).alias("providers"),
        F.array(*[F.col(f"{level}Size") for level in levels]).alias("sizes"),
    )
    quoted = rows.select("recordId", "providers", "sizes", F.posexplode("providers").alias("place", "dataSource")).where("dataSource is not null")
    first = F.array_position("providers", F.col("dataSource")) == F.col("place") + 1
    by_instrument = quoted.groupBy("dataSource", "recordId").agg(
        F.count(F.lit(1)).alias("level_quotes"),
        F.sum(F.get("sizes", F.col("place")).cast("bigint")).alias("total_size"),
        F.count_if(first).alias("messages"),
        F.count_if(first & (F.col("place") < len(schemas.SIDES))).alias("top_messages"),
    )
    return by_instrument.groupBy("dataSource").agg(
        F.sum("level_quotes").alias("level_quotes"),
        F.sum("total_size").alias("total_size"),
        F.count(F.lit(1)).alias("instruments"),
        F.sum("messages").alias("messages"),
        F.sum("top_messages").alias("top_messages"),
        (F.sum("top_messages") / F.sum("messages")).alias("top_share"),
    )
