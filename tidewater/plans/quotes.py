"""Batch quote jobs: landing, cleaning, enrichment, summary, window assignment and statistics.

Each public job takes ``(spark, tables_dir)`` — a folder holding the ``quotes_raw`` and ``symbols`` tables — and
returns its result as a DataFrame. Jobs whose product is a stored table write it (to ``out``, or to a new run
folder under the session's shared checkpoint folder) and return the stored table.

Plan shape shared by the jobs: the scan reads only the columns a job needs, cleaning is applied right after
the scan, the symbol table is broadcast behind a size check, and the one exact de-duplication of redelivered
messages (a shuffle on the near-unique message id) runs on the narrowest rows the job allows. Statistics then
aggregate partially before their shuffle on ``recordId``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import aggregates, quotes, windows
from tidewater.sinks import upserts
from tidewater.sinks.tables import output_path, write_table
from tidewater.sources import tables


# ---- building blocks ---------------------------------------------------------------------------------
def landed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered quote message, every value as delivered; a message lacking recordId, time or
    arrivalTime fails the job."""
    raw = tables.read_quotes_raw(spark, tables_dir)
    checked = tables.require_not_null(raw, schemas.QUOTE_REQUIRED, "quote message")
    return tables.dedupe_messages(checked).select(*schemas.QUOTE_RAW.fieldNames())


def enriched_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean quotes joined to their symbol, one row per message, in enriched column order."""
    raw = tables.read_quotes_raw(spark, tables_dir)
    symbols = tables.read_symbols(spark, tables_dir)
    kept = quotes.join_symbols(quotes.clean_quotes(raw), symbols)
    return quotes.project_enriched(tables.dedupe_messages(kept))


def summary_rows(spark: SparkSession, tables_dir: str, distinct_providers: bool = False) -> DataFrame:
    """The top-of-book summary of every enriched message.

    Equal to summarizing ``enriched_quotes``, but computed before the de-duplication (copies of a message
    summarize identically), so the shuffle carries ten columns instead of fifty-eight. The symbol join only
    filters here, so it is a broadcast semi join.
    """
    raw = tables.read_quotes_raw(spark, tables_dir).select(*quotes.summary_columns_needed())
    keys = tables.read_symbols(spark, tables_dir).select(F.col("key").alias("_k"))
    known = quotes.clean_quotes(raw).join(keys, F.col("recordId") == F.col("_k"), "left_semi")
    summary = quotes.summarize(known, distinct_providers=distinct_providers)
    return tables.dedupe_messages(summary).select(*schemas.SUMMARY_COLUMNS)


# ---- landing and cleaning ----------------------------------------------------------------------------
def quote_ingest_raw(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land the raw quote topic under its declared schema, one row per message, and store it."""
    df = landed_quotes(spark, tables_dir)
    return write_table(df, output_path(df, "quotes_landed", out))


def quote_clean_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine of the messages cleaning drops, with the reason (bid_null, bid_zero, ask_null, ask_zero)."""
    raw = tables.read_quotes_raw(spark, tables_dir).select(
        "src_partition", "src_offset", "recordId", "bid0Price", "ask0Price"
    )
    rejected = tables.dedupe_messages(quotes.rejected_quotes(raw))
    return write_table(rejected, output_path(rejected, "quotes_quarantine", out))


def quote_enrichment(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean raw quotes, join them to the symbol table and store the enriched quotes."""
    df = enriched_quotes(spark, tables_dir)
    return write_table(df, output_path(df, "quotes_enriched", out))


def quote_unknown_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unknown instrument id: how many clean messages the symbol join drops, and their time span."""
    raw = tables.read_quotes_raw(spark, tables_dir).select(
        "src_partition", "src_offset", "recordId", "msg_ts", "bid0Price", "ask0Price"
    )
    unknown = quotes.unknown_instruments(quotes.clean_quotes(raw), tables.read_symbols(spark, tables_dir))
    return (
        tables.dedupe_messages(unknown.select("src_partition", "src_offset", "recordId", "msg_ts"))
        .groupBy("recordId")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("msg_ts").alias("first_msg_ts"),
            F.max("msg_ts").alias("last_msg_ts"),
        )
    )


def quote_keyed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's key next to its instrument id, and whether the key names that instrument."""
    raw = tables.read_quotes_raw(spark, tables_dir).select("src_partition", "src_offset", "msg_key", "recordId")
    matches = F.when(F.col("msg_key").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("msg_key") == F.col("recordId").cast("string")
    )
    return tables.dedupe_messages(raw).select(
        "src_partition", "src_offset", "msg_key", "recordId", matches.alias("key_matches")
    )


# ---- summary -----------------------------------------------------------------------------------------
def quote_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Top-of-book prices, provider lists and depth totals per enriched quote, stored as the summary table."""
    df = summary_rows(spark, tables_dir)
    return write_table(df, output_path(df, "quotes_summary", out))


def quote_summary_distinct_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with provider lists that really are distinct (first appearance order, one null at most)."""
    return summary_rows(spark, tables_dir, distinct_providers=True)


# ---- window assignment -------------------------------------------------------------------------------
def _assign(spark: SparkSession, tables_dir: str, spec: windows.WindowSpec) -> DataFrame:
    summary = summary_rows(spark, tables_dir).select("src_partition", "src_offset", "recordId", "msg_ts")
    return spec.assign(summary, "msg_ts").select(
        "src_partition", "src_offset", "recordId", "window_start", "window_end"
    )


def window_assign_tumble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summarized quote with its 10-second tumbling window."""
    return _assign(spark, tables_dir, windows.TUMBLE_10S)


def window_assign_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summarized quote with its two hop windows (size 10 s, slide 5 s)."""
    return _assign(spark, tables_dir, windows.HOP_10S_EVERY_5S)


def window_assign_gapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarized quotes with their 5-second window starting every 10 s; rows in the gaps get none."""
    return _assign(spark, tables_dir, windows.GAPPED_5S_EVERY_10S)


def window_assign_cumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summarized quote with its cumulating windows (step 5 s, up to 10 s)."""
    return _assign(spark, tables_dir, windows.CUMULATE_5S_TO_10S)


# ---- running statistics ------------------------------------------------------------------------------
def _running(spark: SparkSession, tables_dir: str, spec: windows.WindowSpec) -> DataFrame:
    summary = summary_rows(spark, tables_dir)
    return aggregates.running_statistics(summary, spec, "msg_ts").select(*schemas.STATISTICS.fieldNames())


def quote_statistics_tumble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running statistics per instrument over 10-second tumbling windows (a plain aggregate)."""
    return _running(spark, tables_dir, windows.TUMBLE_10S)


def quote_statistics_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running statistics per instrument over hop windows of size 10 s sliding every 5 s."""
    return _running(spark, tables_dir, windows.HOP_10S_EVERY_5S)


def quote_statistics_cumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running statistics per instrument over cumulating windows, step 5 s up to 10 s (weighted means)."""
    return _running(spark, tables_dir, windows.CUMULATE_5S_TO_10S)


def quote_statistics(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The statistics job: running statistics over the job's gapped hop (5 s windows every 10 s), published
    as upserts keyed by recordId; the result is the upsert topic read back as its current table."""
    stats = _running(spark, tables_dir, windows.GAPPED_5S_EVERY_10S)
    topic = output_path(stats, "quote_statistics_topic", out)
    upserts.publish_upserts(stats, topic, key_columns=["recordId"], batch_id=0)
    return upserts.read_upsert_table(spark, topic, key_columns=["recordId"], value_columns=schemas.STATISTICS_MEASURES)


def quote_statistics_proctime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics job as literally written: gapped hop windows on the wall-clock time each row is read.

    A row counts when it is read in the first five seconds of a ten-second window, so the result depends on when the
    job runs; it is not reproducible by design.
    """
    summary = windows.with_processing_time(summary_rows(spark, tables_dir), "proc_ts")
    return aggregates.running_statistics(summary, windows.GAPPED_5S_EVERY_10S, "proc_ts").select(
        *schemas.STATISTICS.fieldNames()
    )


def instrument_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One job from raw quotes to each instrument's average and best prices and depth range:
    clean, enrich, summarize, hop window (10 s every 5 s) and aggregate."""
    return quote_statistics_hop(spark, tables_dir)


# ---- per-window statistics ---------------------------------------------------------------------------
def _per_window(spark: SparkSession, tables_dir: str, spec: windows.WindowSpec) -> DataFrame:
    summary = summary_rows(spark, tables_dir)
    return aggregates.window_statistics(summary, spec, "msg_ts").select(
        "recordId", "window_start", "window_end", *schemas.STATISTICS_MEASURES
    )


def quote_window_stats_tumble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per instrument and 10-second tumbling window."""
    return _per_window(spark, tables_dir, windows.TUMBLE_10S)


def quote_window_stats_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per instrument and hop window (size 10 s, slide 5 s)."""
    return _per_window(spark, tables_dir, windows.HOP_10S_EVERY_5S)


def quote_window_stats_cumulate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per instrument and cumulating window (step 5 s, up to 10 s)."""
    return _per_window(spark, tables_dir, windows.CUMULATE_5S_TO_10S)


def quote_window_stats_gapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per instrument and 5-second window starting every 10 s."""
    return _per_window(spark, tables_dir, windows.GAPPED_5S_EVERY_10S)


# ---- latency ----------------------------------------------------------------------------------------
def quote_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile per instrument of the lag between quote and arrival time."""
    raw = tables.read_quotes_raw(spark, tables_dir).select(
        "src_partition", "src_offset", "recordId", "time", "arrivalTime", "bid0Price", "ask0Price"
    )
    keys = tables.read_symbols(spark, tables_dir).select(F.col("key").alias("_k"))
    known = quotes.clean_quotes(raw).join(keys, F.col("recordId") == F.col("_k"), "left_semi")
    rows = tables.dedupe_messages(known.select("src_partition", "src_offset", "recordId", "time", "arrivalTime"))
    return aggregates.lag_quantiles(rows)
