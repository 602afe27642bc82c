"""Batch log jobs: decoding with quarantine, strict typed decoding, the five enrichment variants, JSON
encoding and the topic relay.

Each public job takes ``(spark, tables_dir)`` — a folder holding ``syslog_raw`` and the IP tables — and returns
its result as a DataFrame. Decoding is done by Spark's JSON reader inside the plan; no payload leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.functions import json_codec
from tidewater.operators import enrich
from tidewater.operators.state import latest_by_key
from tidewater.plans import iptable
from tidewater.session import run_dir
from tidewater.sinks import topics
from tidewater.sinks.tables import output_path, write_table
from tidewater.sources import tables


# ---- decoding ----------------------------------------------------------------------------------------
def classify(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each message's payload once and attach the reject reason (null when it decodes).

    The parse stands behind a generator of one row, through which later filters can't copy it.
    """
    parsed = raw.select("*", F.explode(F.array(json_codec.parse_log_object(F.col("payload")))).alias("_p"))
    reason = (json_codec.strict_reason if strict else json_codec.payload_reason)(F.col("payload"), F.col("_p"))
    return parsed.withColumn("reason", reason)


def decoded(classified: DataFrame) -> DataFrame:
    """The decodable messages as log records: message coordinates, msg_ts and the six fields."""
    return classified.where(F.col("reason").isNull()).select(
        "src_partition", "src_offset", "msg_ts", *json_codec.decoded_fields(F.col("_p"))
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """The messages that do not decode, with the payload as given and the reason."""
    return classified.where(F.col("reason").isNotNull()).select("src_partition", "src_offset", "payload", "reason")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered log message."""
    return tables.dedupe_messages(tables.read_syslog_raw(spark, tables_dir))


def decoded_logs(spark: SparkSession, tables_dir: str, strict: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """The decoded log records, leniently (both id spellings) or strictly (typed record only), optionally
    narrowed to ``columns``.

    Copies of a message decode alike, so payloads are decoded first and only the wanted columns are shuffled
    for the de-duplication; descriptions stay out of it.
    """
    logs = decoded(classify(tables.read_syslog_raw(spark, tables_dir), strict))
    return tables.dedupe_messages(logs.select(*columns) if columns else logs)


def failing_messages(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The messages whose payload is rejected, once each, with the reason. Copies of a message classify
    alike, so payloads are classified before the de-duplication and only failing messages are shuffled."""
    return tables.dedupe_messages(quarantined(classify(tables.read_syslog_raw(spark, tables_dir), strict)))


def sorted_messages(spark: SparkSession, tables_dir: str, path: str, accepted: list[Column], strict: bool = False) -> DataFrame:
    """Read and parse the log topic once and store its messages under ``path``: those that decode as ``accepted``
    columns, the others with their payload and reason. Returns the accepted ones; ``quarantine`` reads the rest."""
    classified = classify(messages(spark, tables_dir), strict)
    failed = F.col("reason").isNotNull()
    stored = classified.select(
        *schemas.MESSAGE_ID, F.struct(*accepted).alias("record"), F.when(failed, F.col("payload")).alias("payload"), "reason", failed.cast("int").alias("rejected")
    )
    stored.write.partitionBy("rejected").parquet(path)
    # With its schema, as an empty topic leaves no file that has one.
    return spark.read.schema(stored.schema).parquet(path).where("rejected = 0").select(*schemas.MESSAGE_ID, "record.*")


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected messages of a topic stored by ``sorted_messages``."""
    stored = spark.read.schema("src_partition int, src_offset long, payload string, reason string, rejected int").parquet(path)
    return stored.where("rejected = 1").drop("rejected")


def _record_columns() -> list[Column]:
    return [F.col("msg_ts"), *json_codec.decoded_fields(F.col("_p"))]


def syslog_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode the JSON log topic into the declared log columns; undecodable payloads are stored beside them with
    their reason."""
    return sorted_messages(spark, tables_dir, out or run_dir(spark, "syslog_ingest"), _record_columns())


def syslog_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The dead-letter table: log messages whose payload is not one JSON object, with the reason."""
    df = failing_messages(spark, tables_dir)
    return write_table(df, output_path(df, "syslog_dead_letter", out))


def syslog_ingest_typed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Strictly decode the log topic into the typed record; rejected payloads are stored beside it
    instead of failing the job."""
    return sorted_messages(spark, tables_dir, out or run_dir(spark, "syslog_ingest_typed"), _record_columns(), strict=True)


# ---- snapshot enrichment -----------------------------------------------------------------------------
LOG_FIELDS = ["src_partition", "src_offset", "msg_ts", "message_timestamp", "hostname", "app", "ip_address"]


def _log_fields(logs: DataFrame) -> DataFrame:
    return logs.select(*LOG_FIELDS)


def enriched_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded logs joined to every host row of their address, in the SQL jobs' spelling."""
    logs = decoded_logs(spark, tables_dir, columns=LOG_FIELDS)
    return enrich.join_snapshot(logs, tables.read_ip_hosts(spark, tables_dir), enrich.SQL_NAMES)


def _publish_enriched(enriched: DataFrame, name: str, out: str | None, names: list[str]) -> DataFrame:
    """Store the enriched rows, then publish them from the stored table as JSON messages."""
    base = output_path(enriched, name, out)
    stored = write_table(enriched, f"{base}/rows")
    topics.write_json_messages(stored, f"{base}/topic", names)
    return stored


def syslog_enrich_sql(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Enrich decoded logs from a snapshot of the IP table (read once, never de-duplicated) and write them
    as JSON messages; every matching host row gives one enriched log."""
    return _publish_enriched(enriched_sql(spark, tables_dir), "syslog_enrich_sql", out, schemas.ENRICHED_LOG_SQL)


def syslog_enrich_typed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Enrich strictly decoded log records from the IP table snapshot, in the typed record's spelling, and
    write them as JSON under their field names."""
    logs = decoded_logs(spark, tables_dir, strict=True, columns=LOG_FIELDS)
    enriched = enrich.join_snapshot(logs, tables.read_ip_hosts(spark, tables_dir), enrich.TYPED_NAMES)
    return _publish_enriched(enriched, "syslog_enrich_typed", out, schemas.ENRICHED_LOG_TYPED)


def preloaded_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host rows as the result of one finite query over the stored IP table (all five columns)."""
    tables.read_ip_hosts(spark, tables_dir).createOrReplaceTempView("ip_hosts_source")
    return spark.sql("SELECT ip_address, hostname, spi, network, region FROM ip_hosts_source")


def syslog_enrich_preloaded(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Enrich logs from host rows loaded by one query. Storing the rows by address passes every row on,
    so the join sees exactly the rows of the snapshot join."""
    logs = decoded_logs(spark, tables_dir, columns=LOG_FIELDS)
    enriched = enrich.join_snapshot(logs, preloaded_hosts(spark, tables_dir), enrich.SQL_NAMES)
    return _publish_enriched(enriched, "syslog_enrich_preloaded", out, schemas.ENRICHED_LOG_SQL)


def syslog_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded logs no host row enriches, because their address is null or unknown."""
    logs = decoded_logs(spark, tables_dir, columns=["src_partition", "src_offset", "ip_address"])
    return enrich.unmatched_logs(logs, tables.read_ip_hosts(spark, tables_dir))


def syslog_encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-enriched logs encoded as JSON message values, null fields written as null."""
    return enriched_sql(spark, tables_dir).select(
        "src_partition", "src_offset", json_codec.encode_json(schemas.ENRICHED_LOG_SQL).alias("value")
    )


# ---- change-aware enrichment -------------------------------------------------------------------------
def current_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current IP table, built from the snapshot and change log."""
    return iptable.current_table(iptable.ip_changes_normalize(spark, tables_dir))


def syslog_enrich_cdc_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded log paired with the current host row of its address (the retracting join's result)."""
    logs = decoded_logs(spark, tables_dir, columns=LOG_FIELDS)
    return enrich.join_current(logs, current_hosts(spark, tables_dir), enrich.SQL_NAMES)


def syslog_enrich_cdc(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The change-aware enrichment's final table: per address its latest log with its current host row,
    published as upserts keyed by ip_address_k; addresses whose host row is gone publish a tombstone.

    Both sides are reduced to one row per address first (latest log; latest change, delete or upsert), so
    the join is one-to-one and a hot address costs one partial row per task before its shuffle.
    """
    logs = enrich.latest_log_per_address(decoded_logs(spark, tables_dir, columns=LOG_FIELDS))
    latest_change = latest_by_key(iptable.ip_changes_normalize(spark, tables_dir), ["ip_address"], "lsn")
    hosts = latest_change.select(
        F.col("ip_address").alias("_h_ip"), F.col("hostname").alias("_h_hostname"), F.col("op").alias("_h_op")
    )
    joined = logs.join(hosts, logs["ip_address"] == hosts["_h_ip"], "inner")
    deleted = F.col("_h_op") == "d"
    updates = joined.select(
        *[F.when(~deleted, F.col(c)).alias(c) for c in ("message_timestamp", "hostname", "app")],
        F.col("ip_address").alias("ip_address_k"),
        F.when(~deleted, F.col("_h_ip")).alias("ip_address_m"),
        F.when(~deleted, F.col("_h_hostname")).alias("hostname_m"),
        deleted.alias("_deleted"),
    )
    topic = output_path(updates, "syslog_enriched_topic", out)
    topics.publish_json_upserts(updates, topic, key_columns=["ip_address_k"], value_columns=schemas.ENRICHED_LOG_SQL,
                                tombstone="_deleted", batch_id=0)
    return topics.read_json_upsert_table(spark, topic, schemas.ENRICHED_LOG_SQL)


def syslog_network_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly log volume by region, network and application, with the current host table's regions and networks.

    Logs are counted per hour, application and address before they meet the hosts, so a busy gateway joins as a few
    rows, and each address stands once in a group, which makes counting addresses a plain count.
    """
    second = F.unix_seconds("msg_ts")
    hour = F.timestamp_seconds(second - F.pmod(second, F.lit(3600)))
    logs = decoded_logs(spark, tables_dir, columns=["src_partition", "src_offset", "msg_ts", "app", "ip_address"])
    counts = logs.groupBy(hour.alias("hour"), "app", "ip_address").agg(F.count(F.lit(1)).alias("logs"))
    hosts = current_hosts(spark, tables_dir).select("ip_address", "region", "network")
    return counts.join(hosts, "ip_address", "left").groupBy("hour", "region", "network", "app").agg(
        F.sum("logs").alias("logs"), F.count("ip_address").alias("addresses")
    )


# ---- keyed-state enrichment --------------------------------------------------------------------------
def syslog_enrich_stateful(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each strictly decoded log enriched with the last host row seen for its address before it, in
    arrival order; logs that come before any host row of their address are dropped. Deletes are ignored."""
    logs = decoded_logs(spark, tables_dir, strict=True, columns=LOG_FIELDS)
    host_rows = iptable.ip_changes_normalize(spark, tables_dir).where(F.col("op") == "u")
    enriched = enrich.join_last_seen(logs, host_rows, names=enrich.TYPED_NAMES)
    return _publish_enriched(enriched, "syslog_enrich_stateful", out, schemas.ENRICHED_LOG_TYPED)


# ---- relay -------------------------------------------------------------------------------------------
def relay_messages(classified: DataFrame) -> DataFrame:
    """Accepted typed records re-encoded as JSON values with no key."""
    records = decoded(classified)
    return records.select(
        "src_partition",
        "src_offset",
        F.lit(None).cast("string").alias("key"),
        json_codec.encode_json(schemas.SYSLOG_FIELDS).alias("value"),
    )


def topic_relay(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Copy the log topic to a sink topic: decode each message strictly as a typed record and re-encode it
    as JSON, dropping keys; rejected messages are stored beside it with their reason."""
    fields = F.struct(*json_codec.decoded_fields(F.col("_p")))
    accepted = [F.lit(None).cast("string").alias("key"), F.to_json(fields, {"ignoreNullFields": "false"}).alias("value")]
    return sorted_messages(spark, tables_dir, out or run_dir(spark, "topic_relay"), accepted, strict=True)
