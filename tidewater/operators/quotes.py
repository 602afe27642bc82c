"""Quote operators: cleaning, the symbol join, the enriched projection and the top-of-book summary.

Every operator is a plain DataFrame transform, so batch jobs and streaming jobs share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import book


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Keep snapshots whose best bid and best ask are both present (not null, not zero)."""
    return quotes.where(book.is_clean())


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """The snapshots cleaning drops, with the first reason that applies."""
    return quotes.withColumn("reason", book.reject_reason()).where(F.col("reason").isNotNull())


def join_symbols(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Inner join to the symbol table on recordId = key; unknown instruments drop out.

    Adds ``recordSymbol`` and ``recordName`` exactly as stored. The planner broadcasts the symbol table while
    it is small, so the quote side is not shuffled for this join.
    """
    dim = symbols.select(
        F.col("key").alias("_symbol_key"),
        F.col("symbol").alias("recordSymbol"),
        F.col("name").alias("recordName"),
    )
    return quotes.join(dim, quotes["recordId"] == dim["_symbol_key"], "inner").drop("_symbol_key")


def unknown_instruments(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Quotes whose recordId has no symbol row: the rows the inner symbol join drops."""
    dim = symbols.select(F.col("key").alias("_symbol_key"))
    return quotes.join(dim, quotes["recordId"] == dim["_symbol_key"], "left_anti")


def project_enriched(joined: DataFrame) -> DataFrame:
    """The enriched quote columns in sink order: record, symbol fields, message coordinates."""
    return joined.select(*schemas.ENRICHED_COLUMNS)


def summarize(enriched: DataFrame, distinct_providers: bool = False, depth: int = schemas.DEPTH) -> DataFrame:
    """Top of book per snapshot.

    ``tobBid``/``tobAsk`` are the level-0 prices as given, the provider lists run in level order (duplicates
    kept unless ``distinct_providers``), and the size totals are INT and null when any level size is null.
    """
    return enriched.select(
        "recordId",
        F.col("bid0Price").alias("tobBid"),
        F.col("ask0Price").alias("tobAsk"),
        book.provider_array("bid", depth, distinct_providers).alias("uniqueBidProviders"),
        book.provider_array("ask", depth, distinct_providers).alias("uniqueAskProviders"),
        book.depth_total("bid", depth).alias("sumAllBidSizes"),
        book.depth_total("ask", depth).alias("sumAllAskSizes"),
        "src_partition",
        "src_offset",
        "msg_ts",
    )


def summary_columns_needed(depth: int = schemas.DEPTH) -> list[str]:
    """The raw columns the summary reads, so scans feeding only the summary prune the rest."""
    cols = ["recordId", "bid0Price", "ask0Price"]
    for side in schemas.SIDES:
        for i in range(depth):
            cols += [f"{side}{i}DataSource", f"{side}{i}Size"]
    return cols + ["src_partition", "src_offset", "msg_ts"]
