"""Continuous log jobs: snapshot enrichment (SQL and typed), preloaded-table enrichment, the topic relay,
the change-aware enrichment with upserts and tombstones, and the keyed-state enrichment.

Every job checkpoints its progress and state under its output folder. The registered forms run over the
whole input, restart once from the checkpoint and return the final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import enrich
from tidewater.plans import records
from tidewater.plans import iptable
from tidewater.plans import syslog as batch
from tidewater.session import exists, run_dir
from tidewater.sinks import compaction, topics, upserts
from tidewater.sources import tables
from tidewater.streaming import runner, seen, sql


def log_messages(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None,
                 dedupe_delay: str | None = None) -> DataFrame:
    """The raw log topic as a stream; a message delivered again is dropped by keyed de-duplication state.

    Without ``dedupe_delay`` the state keeps every message id (exact for any lateness); with it, a watermark
    on msg_ts bounds the state to that delay.
    """
    raw = runner.file_topic(spark, topic_dir, "syslog_raw", schemas.SYSLOG_RAW, max_files_per_trigger)
    if dedupe_delay:
        return raw.withWatermark("msg_ts", dedupe_delay).dropDuplicatesWithinWatermark(schemas.MESSAGE_ID)
    return raw.dropDuplicates(schemas.MESSAGE_ID)


def _publish_rows_and_json(out: str, names: list[str]):
    """A batch handler that stores enriched rows and their JSON messages, both keyed by batch id."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        stored = batch_df.sparkSession.read.parquet(f"{out}/rows/batch_id={batch_id}")
        topics.write_json_messages(stored, f"{out}/topic/batch_id={batch_id}", names, replay=True)

    return handle


def _topic(spark: SparkSession, topic_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log topic as delivered, for jobs that tell repeated messages by ``SeenMessages``."""
    return runner.file_topic(spark, topic_dir, "syslog_raw", schemas.SYSLOG_RAW, max_files_per_trigger)


def _run_snapshot_enrichment(spark: SparkSession, tables_dir: str, out: str, strict: bool,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    names = enrich.TYPED_NAMES if strict else enrich.SQL_NAMES
    out_names = schemas.ENRICHED_LOG_TYPED if strict else schemas.ENRICHED_LOG_SQL
    topic = _topic(spark, tables_dir, max_files_per_trigger)
    hosts = runner.static_snapshot(tables.read_ip_hosts(spark, tables_dir), f"{out}/_snapshots/hosts")
    handled, publish = seen.SeenMessages(f"{out}/handled"), _publish_rows_and_json(out, out_names)

    def enriched(messages: DataFrame) -> DataFrame:
        return enrich.join_snapshot(batch.decoded(batch.classify(messages, strict=strict)), hosts, names)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        publish(enriched(handled.new_messages(batch_df, batch_id)), batch_id)

    runner.run_with_restart(runner.for_each_batch(topic, handle, f"{out}/_checkpoints/enrich"))
    runner.ensure_table(enriched(topic), f"{out}/rows", "batch_id=-1")
    return runner.read_batches(spark, f"{out}/rows", ["src_partition", "src_offset", *out_names])


def syslog_enrich_sql_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous snapshot enrichment of the log topic (IP table read once at start), written as rows and
    JSON messages, restarted once from its checkpoint."""
    return _run_snapshot_enrichment(spark, tables_dir, out or run_dir(spark, "syslog_enrich_sql_stream"), strict=False)


def syslog_enrich_typed_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous typed enrichment: strict decoding, IP table snapshot, typed enriched records."""
    return _run_snapshot_enrichment(spark, tables_dir, out or run_dir(spark, "syslog_enrich_typed_stream"), strict=True)


# A host row is copied this many times, and the logs of one address are dealt over as many tasks.
HOST_COPIES = 8


def join_spread(logs: DataFrame, hosts: DataFrame, copies: int = HOST_COPIES) -> DataFrame:
    """Two streams joined on the address, each log with every host row of it, whichever comes first.

    Each log is dealt to one of ``copies`` groups of its address by its message id and meets the copy of the host rows
    made for that group. So a busy address spreads over tasks and state partitions, and no pair is lost or repeated.
    """
    group = F.pmod(F.xxhash64(*schemas.MESSAGE_ID), F.lit(copies)).cast("int")
    host_rows = enrich.host_side(hosts.where("ip_address is not null")).withColumn("_h_group", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = logs.where("ip_address is not null").withColumn("_group", group)
    return dealt.join(host_rows, (F.col("ip_address") == F.col("_h_ip")) & (F.col("_group") == F.col("_h_group"))).drop("_group", "_h_group")


def syslog_enrich_preloaded_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Logs joined to host rows that arrive as a finite stream of their own, so a log may come before its
    host row and still match it later. Both sides stay in state: the host stream is finite and logs
    are kept for host rows still to come."""
    out = out or run_dir(spark, "syslog_enrich_preloaded_stream")
    logs = batch.decoded(batch.classify(log_messages(spark, tables_dir))).select(
        "src_partition", "src_offset", "message_timestamp", "hostname", "app", "ip_address"
    )
    joined = join_spread(logs, runner.file_topic(spark, tables_dir, "ip_hosts", schemas.IP_ROW))
    enriched = enrich.project_enriched(joined, enrich.SQL_NAMES)
    start = runner.for_each_batch(enriched, _publish_rows_and_json(out, schemas.ENRICHED_LOG_SQL),
                                  f"{out}/_checkpoints/preloaded")
    runner.run_with_restart(start)
    runner.ensure_table(enriched, f"{out}/rows", "batch_id=-1")
    return runner.read_batches(spark, f"{out}/rows", ["src_partition", "src_offset", *schemas.ENRICHED_LOG_SQL])


def topic_relay_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Continuous relay of the log topic: strict decoding, JSON re-encoding, no keys; rejected messages go
    to a quarantine folder. Restarted once from its checkpoint."""
    out = out or run_dir(spark, "topic_relay_stream")
    topic, handled = _topic(spark, tables_dir), seen.SeenMessages(f"{out}/handled")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        classified = batch.classify(handled.new_messages(batch_df, batch_id), strict=True).persist()
        batch.relay_messages(classified).write.mode("overwrite").parquet(f"{out}/sink/batch_id={batch_id}")
        batch.quarantined(classified).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        classified.unpersist()

    runner.run_with_restart(runner.for_each_batch(topic, handle, f"{out}/_checkpoints/relay"))
    runner.ensure_table(batch.relay_messages(batch.classify(topic, strict=True)), f"{out}/sink", "batch_id=-1")
    return runner.read_batches(spark, f"{out}/sink", ["src_partition", "src_offset", "key", "value"])


# ---- jobs over changing hosts ---------------------------------------------------------------------------
def _change_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    changes = runner.file_topic(spark, tables_dir, "ip_changes", schemas.IP_CHANGES, max_files_per_trigger)
    return iptable.normalize_changes_stream(changes)


def latest_pairs(logs: DataFrame, changes: DataFrame, known: DataFrame) -> DataFrame:
    """What an address's latest log and latest host change are after a micro-batch, and before it.

    Returns ``ip_address``, ``log``, ``host``, and ``known`` (the ``log`` and ``host`` from before; null if new) for the
    addresses that the micro-batch brings. The log with the greatest time, partition and offset wins, and the host change
    with the highest log position, so what arrives late or again changes nothing. Each task reduces a busy address to one
    row before the shuffle.
    """
    log = F.struct("msg_ts", "src_partition", "src_offset", "message_timestamp", "hostname", "app")
    new_logs = logs.where("ip_address is not null").groupBy("ip_address").agg(F.max(log).alias("new_log"))
    new_hosts = changes.groupBy("ip_address").agg(F.max(F.struct("lsn", "op", "hostname")).alias("new_host"))
    before = known.select("ip_address", F.struct("log", "host").alias("known"))
    both = new_logs.join(new_hosts, "ip_address", "full").join(before, "ip_address", "left")
    return both.select(
        "ip_address", F.greatest("known.log", "new_log").alias("log"), F.greatest("known.host", "new_host").alias("host"), "known"
    )


def run_cdc_enrichment(spark: SparkSession, tables_dir: str, out: str, restarts: int = 1,
                       merge_every: int = compaction.MERGE_EVERY) -> str:
    """Run the change-aware enrichment: each micro-batch publishes the addresses whose latest log or host is another
    than before as JSON upserts keyed by ip_address_k, and those whose host is gone as tombstones.
    Returns the topic folder.

    The latest log and host of every address are a compacted upsert log of their own.
    """
    logs = batch.decoded(batch.classify(_topic(spark, tables_dir))).select(*batch.LOG_FIELDS)
    changes = _change_stream(spark, tables_dir).select("ip_address", "lsn", "op", "hostname")
    both = logs.select(F.struct("*").alias("new_log")).unionByName(changes.select(F.struct("*").alias("new_host")), allowMissingColumns=True)
    topic, pair_log = f"{out}/enriched_topic", f"{out}/latest_pairs"
    merges = [compaction.Compaction(topic, merge_every), compaction.Compaction(pair_log, merge_every)]
    log_type, host_type = "struct<msg_ts: timestamp, src_partition: int, src_offset: bigint, message_timestamp: string, hostname: string, app: string>", "struct<lsn: bigint, op: string, hostname: string>"

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        known = session.createDataFrame([], f"ip_address string, log {log_type}, host {host_type}")
        if batch_id > 0:
            known = upserts.current_values(upserts.recent_messages(session, pair_log, before=batch_id)).select("key.*", "value.*")
        new = latest_pairs(batch_df.where("new_log is not null").select("new_log.*"), batch_df.where("new_host is not null").select("new_host.*"), known)
        upserts.publish_upserts(new.select("ip_address", "log", "host"), pair_log, ["ip_address"], batch_id)

        shown = lambda log, host: F.when(log.isNotNull() & (host["op"] == "u"), F.struct(log["message_timestamp"], log["hostname"], log["app"], host["hostname"]))
        now, before = shown(F.col("log"), F.col("host")), shown(F.col("known.log"), F.col("known.host"))
        changed = new.where(~now.eqNullSafe(before)).withColumn("deleted", now.isNull())
        rows = changed.select(
            "log.message_timestamp", "log.hostname", "log.app", F.col("ip_address").alias("ip_address_k"),
            F.col("ip_address").alias("ip_address_m"), F.col("host.hostname").alias("hostname_m"), "deleted",
        )
        topics.publish_json_upserts(rows, topic, ["ip_address_k"], schemas.ENRICHED_LOG_SQL, "deleted", batch_id)
        for merge in merges:
            merge.after_batch(session, batch_id)

    runner.run_with_restart(runner.for_each_batch(both, publish, f"{out}/_checkpoints/cdc"), restarts)
    topics.ensure_json_topic(spark, topic)
    return topic


def syslog_enrich_cdc_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The change-aware enrichment as a continuous job; the final table of its upsert topic."""
    topic = run_cdc_enrichment(spark, tables_dir, out or run_dir(spark, "syslog_enrich_cdc_stream"))
    return topics.read_json_upsert_table(spark, topic, schemas.ENRICHED_LOG_SQL)


def syslog_enriched_upsert_read(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Read the enriched-log upsert topic back as its current table (latest value per address key,
    tombstones deleting). Without a ``topic``, the continuous change-aware job first produces one."""
    if topic is None:
        topic = run_cdc_enrichment(spark, tables_dir, run_dir(spark, "syslog_enriched_topic"))
    return topics.read_json_upsert_table(spark, topic, schemas.ENRICHED_LOG_SQL)


# Logs by security tag of their host and by application.
LOGS_BY_TAG = """
    SELECT m.spi, k.app, COUNT(*) AS logs
    FROM syslog_raw AS k JOIN iptable AS m ON k.ip_address = m.ip_address
    GROUP BY m.spi, k.app
"""


def syslog_sql_live(spark: SparkSession, tables_dir: str, statement: str = LOGS_BY_TAG, out: str | None = None,
                    output_mode: str = "complete", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the caller's SQL statement over the live log topic and the IP table, as ``syslog_raw`` and ``iptable``.

    ``syslog_raw`` has the fields of strictly decoded logs, each message once; ``iptable`` has all host rows as they
    were at the job's first start. See ``streaming.sql`` for ``output_mode``.
    """
    out, session = out or run_dir(spark, "syslog_sql_live"), spark.newSession()
    logs = batch.decoded(batch.classify(log_messages(session, tables_dir, max_files_per_trigger), strict=True))
    hosts = runner.static_snapshot(tables.read_ip_hosts(session, tables_dir), f"{out}/_snapshots/hosts")
    return sql.run_statement(statement, {"syslog_raw": logs.select(*schemas.SYSLOG_FIELDS), "iptable": hosts}, out, output_mode)


# ---- delta join ----------------------------------------------------------------------------------------
def run_delta_join(spark: SparkSession, tables_dir: str, out: str, restarts: int = 1, merge_every: int = compaction.MERGE_EVERY,
                   max_files_per_trigger: int | None = None) -> str:
    """Keep the join of all logs with the current host of their address up to date, as a log of row changes.

    Each micro-batch writes retractions (``change`` -1) and inserts (+1) to a folder named by its id: its new logs meet
    the hosts as they now stand, and where an address got another host, all earlier logs of the address give up the old
    pairing for the new one. Returns the folder of changes; ``applied_changes`` turns it into the joined table.

    The hosts are a compacted upsert log that keeps deletes, so a change that arrives late never undoes a newer one.
    """
    strict_fields = ["src_partition", "src_offset", "message_timestamp", "hostname", "app", "ip_address"]
    changes = _change_stream(spark, tables_dir, max_files_per_trigger).select("ip_address", "lsn", "op", F.col("hostname").alias("host"))
    topic = _topic(spark, tables_dir, max_files_per_trigger)
    both = topic.select(F.struct("*").alias("log")).unionByName(changes.select(F.struct("*").alias("host")), allowMissingColumns=True)
    handled, host_log = seen.SeenMessages(f"{out}/handled", merge_every), f"{out}/hosts"
    merges = compaction.Compaction(host_log, merge_every)
    log_schema = "src_partition int, src_offset long, message_timestamp string, hostname string, app string, ip_address string, batch_id int"

    def rows(logs: DataFrame, hosts: DataFrame, host: str, change: int) -> DataFrame:
        """The logs with a host of their address, as rows to insert or to take back."""
        paired = hosts.where(F.col(f"{host}.op") == "u").select(F.col("ip_address").alias("_h_ip"), F.col(f"{host}.host").alias("_h_hostname"))
        joined = logs.join(paired, F.col("ip_address") == F.col("_h_ip"))
        return enrich.project_enriched(joined, enrich.SQL_NAMES).withColumn("change", F.lit(change))

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        messages = handled.new_messages(batch_df.where("log is not null").select("log.*"), batch_id)
        logs = batch.decoded(batch.classify(messages)).select(*strict_fields).where("ip_address is not null")
        # In address order within its files, so that later batches skip what lies between the changed addresses.
        logs.sortWithinPartitions("ip_address").write.mode("overwrite").parquet(f"{out}/logs/batch_id={batch_id}")
        stored = session.read.schema(log_schema).parquet(f"{out}/logs")
        logs, earlier = stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)

        state = F.struct("lsn", "op", "host")
        new = batch_df.where("host is not null").select("host.*").groupBy("ip_address").agg(F.max_by(state, "lsn").alias("new"))
        old = new.select("ip_address", F.lit(None).cast("struct<lsn: bigint, op: string, host: string>").alias("old")).limit(0)
        if batch_id > 0:
            known = upserts.current_values(upserts.recent_messages(session, host_log, before=batch_id))
            old = known.select("key.ip_address", F.struct("value.lsn", "value.op", "value.host").alias("old"))
        newer = F.col("old").isNull() | (F.col("new.lsn") > F.col("old.lsn"))
        changed = new.join(old, "ip_address", "left").where(newer)
        upserts.publish_upserts(changed.select("ip_address", "new.*"), host_log, ["ip_address"], batch_id)
        merges.after_batch(session, batch_id)
        now = old.join(new, "ip_address", "full").select("ip_address", F.when(newer & F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old")).alias("now"))

        other = ~F.struct("old.op", "old.host").eqNullSafe(F.struct("new.op", "new.host"))
        changed = changed.where(other)
        delta = rows(logs, now, "now", 1).unionByName(rows(earlier, changed, "old", -1)).unionByName(rows(earlier, changed, "new", 1))
        delta.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    runner.run_with_restart(runner.for_each_batch(both, handle, f"{out}/_checkpoints/delta"), restarts)
    if not exists(spark, f"{out}/changes"):
        empty = spark.createDataFrame([], "src_partition int, src_offset long, " + ", ".join(f"{c} string" for c in schemas.ENRICHED_LOG_SQL) + ", change int")
        empty.write.parquet(f"{out}/changes/batch_id=-1")
    return f"{out}/changes"


def applied_changes(changes: DataFrame) -> DataFrame:
    """The table that a log of row changes leads to: what the latest micro-batch that touched a message inserted for it.

    ``changes`` has ``batch_id`` beside the columns of the log; a message has at most one row in the table.
    """
    rest = [c for c in changes.columns if c not in (*schemas.MESSAGE_ID, "change", "batch_id")]
    last = F.max_by(F.struct("change", *rest), F.struct("batch_id", "change")).alias("last")
    latest = changes.groupBy(*schemas.MESSAGE_ID).agg(last).where("last.change = 1")
    return latest.select(*schemas.MESSAGE_ID, *[f"last.{c}" for c in rest])


def syslog_enrich_cdc_join_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every log with the current host row of its address, kept up to date by a live job, restarted once."""
    changes = run_delta_join(spark, tables_dir, out or run_dir(spark, "syslog_enrich_cdc_join_stream"))
    return applied_changes(spark.read.parquet(changes))


def join_micro_batch(logs: DataFrame, host_rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The logs of a micro-batch with the last host row seen before each, in the micro-batch or, from ``seen``, before
    it. ``seen`` has ``ip_address``, ``hostname`` and ``batch_id``; the latest batch counts."""
    carried = seen.groupBy("ip_address").agg(F.max_by("hostname", "batch_id").alias("hostname")).select(
        "ip_address", "hostname", F.lit("0001-01-01").cast("timestamp").alias("change_ts"), F.lit(0).cast("long").alias("lsn")
    )
    return enrich.join_last_seen(logs, host_rows.select(*carried.columns).unionByName(carried))


def run_stateful_enrichment(spark: SparkSession, tables_dir: str, out: str, restarts: int = 1,
                            merge_every: int = compaction.MERGE_EVERY, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the keyed-state enrichment: host upserts and strictly decoded logs meet per address in arrival order; a log
    takes the last host row seen before it, or is dropped for good. Returns the enriched rows.

    Each micro-batch is joined in time buckets, so a busy address spreads over tasks. The last host row of its addresses
    goes to a compacted upsert log, from which later micro-batches read one row for each address and the latest changes.
    """
    logs = batch.decoded(batch.classify(log_messages(spark, tables_dir, max_files_per_trigger), strict=True)).select(
        "src_partition", "src_offset", "msg_ts", "message_timestamp", "hostname", "app", "ip_address"
    )
    changes = _change_stream(spark, tables_dir, max_files_per_trigger)
    host_rows = changes.where(F.col("op") == "u").select("ip_address", "hostname", "change_ts", "lsn")
    both = logs.select(F.struct("*").alias("log")).unionByName(host_rows.select(F.struct("*").alias("host")), allowMissingColumns=True)
    publish, seen_log = _publish_rows_and_json(out, schemas.ENRICHED_LOG_TYPED), f"{out}/last_seen"
    merges = compaction.Compaction(seen_log, merge_every)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        batch_df.persist()
        hosts = batch_df.where("host is not null").select("host.*")
        last = hosts.groupBy("ip_address").agg(F.max_by("hostname", F.struct("change_ts", "lsn")).alias("hostname"))
        upserts.publish_upserts(last, seen_log, ["ip_address"], batch_id)
        earlier = upserts.recent_messages(session, seen_log, before=batch_id).select("key.*", "value.*", F.col("offset").alias("batch_id"))
        publish(join_micro_batch(batch_df.where("log is not null").select("log.*"), hosts, earlier), batch_id)
        merges.after_batch(session, batch_id)
        batch_df.unpersist()

    runner.run_with_restart(runner.for_each_batch(both, handle, f"{out}/_checkpoints/stateful"), restarts)
    runner.ensure_table(enrich.join_last_seen(logs, host_rows), f"{out}/rows", "batch_id=-1")
    return runner.read_batches(spark, f"{out}/rows", ["src_partition", "src_offset", *schemas.ENRICHED_LOG_TYPED])


def syslog_enrich_stateful_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The keyed-state enrichment as a live job, restarted once from its checkpoint."""
    return run_stateful_enrichment(spark, tables_dir, out or run_dir(spark, "syslog_enrich_stateful_stream"))


def syslog_for_each_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run user code once for every decoded log and quote message on the executors; see
    ``tidewater.plans.records``."""
    return records.describe_messages(spark, tables_dir)
