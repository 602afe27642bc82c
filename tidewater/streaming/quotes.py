"""Continuous quote jobs: enrichment, summary, running statistics and per-window statistics.

The same operators as the batch jobs run on streams. Each job checkpoints its progress under its output
folder; the registered forms run over everything available, then restart once from the checkpoint.

Staged, as separate jobs connected by tables: raw quote topic -> enriched table (appended) -> summary table
(appended) -> statistics upsert topic. Fused, as one query: raw quote topic -> statistics upsert topic, with the
summary computed inline on ten columns and one de-duplication state; the registered statistics streams use
the fused form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import aggregates, quotes, windows
from tidewater.session import run_dir
from tidewater.sinks import compaction, upserts
from tidewater.sources import tables
from tidewater.streaming import runner


def enrich_stream(raw: DataFrame, symbols: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """Enriched quotes from a stream of landed quote rows and a pinned symbol snapshot.

    A message delivered again (same partition and offset) is dropped by keyed de-duplication state; with
    ``dedupe_delay`` that state is bounded by a watermark on msg_ts, otherwise it keeps every message id
    (exact for any lateness).
    """
    kept = quotes.join_symbols(quotes.clean_quotes(raw), symbols)
    if dedupe_delay:
        kept = kept.withWatermark("msg_ts", dedupe_delay).dropDuplicatesWithinWatermark(schemas.MESSAGE_ID)
    else:
        kept = kept.dropDuplicates(schemas.MESSAGE_ID)
    return quotes.project_enriched(kept)


def enrichment_stream(spark: SparkSession, topic_dir: str, tables_dir: str, job_dir: str,
                       max_files_per_trigger: int | None = None,
                      dedupe_delay: str | None = None) -> DataFrame:
    """Enriched quotes from a landed quote topic folder; the symbol table is read at the job's first
    start and kept in ``job_dir``."""
    raw = runner.file_topic(spark, topic_dir, "quotes_raw", schemas.QUOTE_RAW, max_files_per_trigger)
    symbols = runner.static_snapshot(tables.read_symbols(spark, tables_dir), f"{job_dir}/_snapshots/symbols")
    return enrich_stream(raw, symbols, dedupe_delay)


def kafka_enrichment_stream(spark: SparkSession, bootstrap_servers: str, topic: str, tables_dir: str, job_dir: str,
                            dedupe_delay: str | None = None) -> DataFrame:
    """Enriched quotes from a Kafka topic of framed Avro keys and values (needs the Kafka connector)."""
    from tidewater.plans.quote_topics import landed_from_envelopes

    envelopes = runner.kafka_topic(spark, bootstrap_servers, topic, raw_key=True)
    symbols = runner.static_snapshot(tables.read_symbols(spark, tables_dir), f"{job_dir}/_snapshots/symbols")
    return enrich_stream(landed_from_envelopes(envelopes), symbols, dedupe_delay)


def run_enrichment(spark: SparkSession, topic_dir: str, tables_dir: str, out: str,
                   max_files_per_trigger: int | None = None, restarts: int = 1) -> str:
    """Append enriched quotes to ``out/enriched``; returns that folder."""
    stream = enrichment_stream(spark, topic_dir, tables_dir, out, max_files_per_trigger)
    runner.run_with_restart(runner.append_files(stream, f"{out}/enriched", f"{out}/_checkpoints/enriched"), restarts)
    runner.ensure_table(stream, f"{out}/enriched")
    return f"{out}/enriched"


def _table_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A table another job appends to, read as a stream (all new files per micro-batch unless limited)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def summary_stream(spark: SparkSession, enriched_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The top-of-book summary of the enriched quote table, read as a stream."""
    return quotes.summarize(_table_stream(spark, enriched_dir, schemas.ENRICHED, max_files_per_trigger))


def run_summary(spark: SparkSession, enriched_dir: str, out: str, restarts: int = 1,
                max_files_per_trigger: int | None = None) -> str:
    """Append summary rows to ``out/summary``; returns that folder."""
    stream = summary_stream(spark, enriched_dir, max_files_per_trigger)
    runner.run_with_restart(runner.append_files(stream, f"{out}/summary", f"{out}/_checkpoints/summary"), restarts)
    runner.ensure_table(stream, f"{out}/summary")
    return f"{out}/summary"


def _summary_source(spark: SparkSession, summary_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _table_stream(spark, summary_dir, schemas.SUMMARY, max_files_per_trigger)


def summary_from_topic(spark: SparkSession, topic_dir: str, tables_dir: str, job_dir: str,
                       max_files_per_trigger: int | None = None,
                       dedupe_delay: str | None = None) -> DataFrame:
    """Summary rows computed straight from the raw quote topic as one stream: the scan reads only the summary
    columns, cleaning and the symbol check come first, and de-duplication state runs on the ten summary
    columns. This fuses the enrichment and summary jobs for consumers that only need the summary."""
    raw = runner.file_topic(spark, topic_dir, "quotes_raw", schemas.QUOTE_RAW, max_files_per_trigger)
    keys = runner.static_snapshot(tables.read_symbols(spark, tables_dir), f"{job_dir}/_snapshots/symbols").select(F.col("key").alias("_k"))
    known = quotes.clean_quotes(raw.select(*quotes.summary_columns_needed())).join(
        keys, F.col("recordId") == F.col("_k"), "left_semi"
    )
    summary = quotes.summarize(known)
    if dedupe_delay:
        return summary.withWatermark("msg_ts", dedupe_delay).dropDuplicatesWithinWatermark(schemas.MESSAGE_ID)
    return summary.dropDuplicates(schemas.MESSAGE_ID)


def running_statistics_stream(summary: DataFrame, spec: windows.WindowSpec) -> DataFrame:
    """Running statistics per instrument over a summary stream (update mode: changed instruments only)."""
    weighted = summary.withColumn("_w", spec.weight("msg_ts")).where(F.col("_w") > 0)
    return weighted.groupBy("recordId").agg(*aggregates.statistics_measures(F.col("_w")))


def _publish_statistics(stats: DataFrame, out: str, restarts: int) -> str:
    topic = f"{out}/statistics_topic"
    merges = compaction.Compaction(topic)

    def publish(batch: DataFrame, batch_id: int) -> None:
        upserts.publish_upserts(batch, topic, ["recordId"], batch_id, value_columns=schemas.STATISTICS_MEASURES)
        merges.after_batch(batch.sparkSession, batch_id)

    start = runner.for_each_batch(stats, publish, f"{out}/_checkpoints/statistics", output_mode="update")
    runner.run_with_restart(start, restarts)
    upserts.ensure_topic(stats.sparkSession, topic, stats.schema, ["recordId"], schemas.STATISTICS_MEASURES)
    return topic


def run_statistics_from_topic(spark: SparkSession, topic_dir: str, tables_dir: str, out: str,
                              spec: windows.WindowSpec = windows.GAPPED_5S_EVERY_10S, restarts: int = 1,
                              max_files_per_trigger: int | None = None) -> str:
    """The statistics job fused with enrichment and summary: raw quote topic in, upserts keyed by recordId
    out to ``out/statistics_topic``; returns the topic folder."""
    summary = summary_from_topic(spark, topic_dir, tables_dir, out, max_files_per_trigger)
    return _publish_statistics(running_statistics_stream(summary, spec), out, restarts)


def run_statistics(spark: SparkSession, summary_dir: str, out: str, spec: windows.WindowSpec = windows.GAPPED_5S_EVERY_10S,
                   restarts: int = 1, max_files_per_trigger: int | None = None) -> str:
    """Maintain running statistics per instrument from a summary table another job appends to, and publish
    each micro-batch's changed instruments as upserts keyed by recordId to ``out/statistics_topic``; returns
    the topic folder."""
    summary = _summary_source(spark, summary_dir, max_files_per_trigger)
    return _publish_statistics(running_statistics_stream(summary, spec), out, restarts)


def run_window_statistics_from_topic(spark: SparkSession, topic_dir: str, tables_dir: str, out: str,
                                     spec: windows.WindowSpec = windows.HOP_10S_EVERY_5S, restarts: int = 1,
                                     max_files_per_trigger: int | None = None) -> str:
    """Per-window statistics fused with enrichment and summary: raw quote topic in, upserts keyed by
    (recordId, window) out to ``out/window_topic``; returns the topic folder."""
    summary = summary_from_topic(spark, topic_dir, tables_dir, out, max_files_per_trigger)
    return _publish_window_statistics(aggregates.window_statistics(summary, spec, "msg_ts"), out, restarts)


def run_window_statistics(spark: SparkSession, summary_dir: str, out: str,
                          spec: windows.WindowSpec = windows.HOP_10S_EVERY_5S, restarts: int = 1,
                          max_files_per_trigger: int | None = None) -> str:
    """Keep per-window statistics up to date with no watermark (no row is ever late) and publish changed
    (recordId, window) groups as upserts to ``out/window_topic``; returns the topic folder."""
    summary = _summary_source(spark, summary_dir, max_files_per_trigger)
    return _publish_window_statistics(aggregates.window_statistics(summary, spec, "msg_ts"), out, restarts)


def _publish_window_statistics(stats: DataFrame, out: str, restarts: int) -> str:
    topic = f"{out}/window_topic"
    merges = compaction.Compaction(topic)

    def publish(batch: DataFrame, batch_id: int) -> None:
        upserts.publish_upserts(batch, topic, ["recordId", "window_start", "window_end"], batch_id,
                                value_columns=schemas.STATISTICS_MEASURES)
        merges.after_batch(batch.sparkSession, batch_id)

    start = runner.for_each_batch(stats, publish, f"{out}/_checkpoints/window_stats", output_mode="update")
    runner.run_with_restart(start, restarts)
    upserts.ensure_topic(stats.sparkSession, topic, stats.schema, ["recordId", "window_start", "window_end"],
                         schemas.STATISTICS_MEASURES)
    return topic


def closed_window_statistics(summary: DataFrame) -> DataFrame:
    """Hop-window statistics (size 10 s, slide 5 s) of a watermarked summary stream, one row per closed
    window in append mode."""
    grouped = summary.groupBy(F.window("msg_ts", "10 seconds", "5 seconds").alias("w"), "recordId").agg(
        *aggregates.statistics_measures()
    )
    return grouped.select(
        "recordId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *schemas.STATISTICS_MEASURES,
    )


def run_window_statistics_watermarked(spark: SparkSession, summary_dir: str, out: str, delay: str = "30 seconds",
                                      restarts: int = 1) -> str:
    """Per-window hop statistics in append mode from a summary table: a watermark on msg_ts closes windows,
    each closed window is written once, and rows behind the watermark are dropped. Window state stays bounded
    by the delay."""
    stats = closed_window_statistics(_summary_source(spark, summary_dir).withWatermark("msg_ts", delay))
    sink = f"{out}/window_stats_closed"
    runner.run_with_restart(runner.append_files(stats, sink, f"{out}/_checkpoints/window_closed"), restarts)
    runner.ensure_table(stats, sink)
    return sink


def run_window_statistics_watermarked_from_topic(spark: SparkSession, topic_dir: str, tables_dir: str, out: str,
                                                 delay: str = "30 seconds", restarts: int = 1) -> str:
    """The watermarked per-window job fused with enrichment and summary: the same watermark bounds both the
    de-duplication state and the window state."""
    stats = closed_window_statistics(summary_from_topic(spark, topic_dir, tables_dir, out, dedupe_delay=delay))
    sink = f"{out}/window_stats_closed"
    runner.run_with_restart(runner.append_files(stats, sink, f"{out}/_checkpoints/window_closed"), restarts)
    runner.ensure_table(stats, sink)
    return sink


# ---- registered forms: run over the whole input, restart once, return the final output ---------------
def quote_enrichment_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous enrichment of the quote topic, restarted once from its checkpoint; the appended output."""
    out = out or run_dir(spark, "quote_enrichment_stream")
    return spark.read.schema(schemas.ENRICHED).parquet(run_enrichment(spark, tables_dir, tables_dir, out))


def quote_summary_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous summary of the enriched quote stream, restarted once from its checkpoint."""
    out = out or run_dir(spark, "quote_summary_stream")
    enriched = run_enrichment(spark, tables_dir, tables_dir, out)
    return spark.read.schema(schemas.SUMMARY).parquet(run_summary(spark, enriched, out))


def quote_statistics_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Gapped-hop running statistics maintained continuously as an upsert topic keyed by recordId; the
    topic's final table."""
    out = out or run_dir(spark, "quote_statistics_stream")
    topic = run_statistics_from_topic(spark, tables_dir, tables_dir, out)
    return upserts.read_upsert_table(spark, topic, ["recordId"], schemas.STATISTICS_MEASURES)


def statistics_upsert_read(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Read the statistics upsert topic back as its current table (latest value per key, null values
    deleting keys). Without a ``topic``, the continuous statistics job first produces one."""
    if topic is None:
        out = run_dir(spark, "statistics_upsert_topic")
        topic = run_statistics_from_topic(spark, tables_dir, tables_dir, out)
    return upserts.read_upsert_table(spark, topic, ["recordId"], schemas.STATISTICS_MEASURES)


def quote_window_stats_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-window hop statistics kept up to date continuously; the upsert topic's final table."""
    out = out or run_dir(spark, "quote_window_stats_stream")
    topic = run_window_statistics_from_topic(spark, tables_dir, tables_dir, out)
    return upserts.read_upsert_table(spark, topic, ["recordId", "window_start", "window_end"], schemas.STATISTICS_MEASURES)


def quote_window_stats_watermarked(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-window hop statistics of the windows the watermark has closed, in append mode."""
    out = out or run_dir(spark, "quote_window_stats_watermarked")
    sink = run_window_statistics_watermarked_from_topic(spark, tables_dir, tables_dir, out)
    return spark.read.schema(schemas.WINDOW_STATISTICS).parquet(sink)
