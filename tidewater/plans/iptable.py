"""Batch jobs over the IP host table and its change log: snapshot reads, change normalization, the current
table, its history, and checks of the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.state import latest_by_key
from tidewater.sinks.tables import output_path, write_table
from tidewater.sources import jdbc, tables


def normalize_changes(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Turn change events into upsert ('u') and delete ('d') rows keyed by address, ready to apply by lsn.

    Redelivered changes (one lsn delivered twice) count once. Snapshot reads, inserts and updates upsert the
    row after the change; an update that moves a row to a new address also deletes the old address; a delete
    carries only the address. Rows whose address would be null are dropped. Each change is handled on its
    own, so this is a map over the change log after one narrow de-duplication on lsn.
    """
    once = tables.dedupe_messages(changes, ["lsn"]) if dedupe else changes
    upsert = F.when(
        F.col("op").isin("r", "c", "u") & F.col("after").isNotNull(),
        F.struct(
            F.lit("u").alias("op"),
            *[F.col(f"after.{c}").alias(c) for c in schemas.IP_FIELDS],
        ),
    )
    null_fields = [F.lit(None).cast("string").alias(c) for c in schemas.IP_FIELDS[1:]]
    moved = (
        (F.col("op") == "u")
        & F.col("before").isNotNull()
        & ~F.col("before.ip_address").eqNullSafe(F.col("after.ip_address"))
    )
    delete = F.when(
        (F.col("op") == "d") | moved,
        F.struct(F.lit("d").alias("op"), F.col("before.ip_address").alias("ip_address"), *null_fields),
    )
    rows = once.select("lsn", "change_ts", F.explode(F.array(upsert, delete)).alias("_r"))
    return rows.where(F.col("_r").isNotNull() & F.col("_r.ip_address").isNotNull()).select(
        "lsn", "change_ts", "_r.op", *[F.col(f"_r.{c}").alias(c) for c in schemas.IP_FIELDS]
    )


def normalize_changes_stream(changes: DataFrame) -> DataFrame:
    """The per-change mapping on a change stream, without the de-duplication: keyed state that keeps the
    highest lsn per address absorbs redelivered changes by itself."""
    return normalize_changes(changes, dedupe=False)


def current_table(normalized: DataFrame) -> DataFrame:
    """The current IP table: per address the row with the highest lsn, absent when that row is a delete.

    Delivery order does not matter: a late change with a lower lsn never overrides a higher one.
    """
    latest = latest_by_key(normalized, ["ip_address"], "lsn")
    return latest.where(F.col("op") != "d").select(*schemas.IP_FIELDS, "lsn")


def ip_changes_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert and delete rows of the IP change log, keyed by address, with their lsn and change time."""
    return normalize_changes(tables.read_ip_changes(spark, tables_dir))


def ip_table_current(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Materialize and store the current IP table from its snapshot and change log."""
    df = current_table(ip_changes_normalize(spark, tables_dir))
    return write_table(df, output_path(df, "ip_table_current", out))


def compact_changes(normalized: DataFrame, keep: str = "1 hour") -> DataFrame:
    """The change log with all but its recent part reduced to one row for each address that still has a host row.

    ``part`` is ``base`` up to the last change that is older than the newest one by ``keep``, and ``recent`` after it.
    The current table built from the result equals the one built from the whole log.
    """
    newest = normalized.agg(F.max("change_ts") - F.expr(f"INTERVAL {keep}")).first()[0]
    last = normalized.where(F.col("change_ts") <= F.lit(newest)).agg(F.max("lsn")).first()[0]
    old = F.lit(False) if last is None else F.col("lsn") <= last
    base = latest_by_key(normalized.where(old), ["ip_address"], "lsn").where("op != 'd'")
    return base.withColumn("part", F.lit("base")).unionByName(normalized.where(~old).withColumn("part", F.lit("recent")))


def ip_changes_compact(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the IP change log in compacted form, so that the current table costs one row per address plus the changes
    of the last hour to read, however long the log grows."""
    changes = ip_changes_normalize(spark, tables_dir)
    path = output_path(changes, "ip_changes_compact", out)
    # Stored once, as the log is looked through for the cut as well.
    changes = write_table(changes, f"{path}/normalized")
    return write_table(compact_changes(changes), f"{path}/compacted")


def merge_snapshot(snapshot: DataFrame, normalized: DataFrame) -> DataFrame:
    """The current table from a snapshot of a moving table, read in chunks at different times, and its change log.

    ``snapshot`` has the host fields and ``position``, the last log position before the row's chunk was read. A change
    up to there is in the row already; a later one replaces or deletes it, also if the row, read a little later, shows
    it too. An address without a row was deleted or not yet there, so its latest change decides alone.

    Returns the host fields and ``origin``: ``snapshot`` if the row read still stands, ``change`` if a later change gave
    it. Each address has at most one row in the snapshot. Only the latest change of an address is shuffled to its row.
    """
    latest = latest_by_key(normalized, ["ip_address"], "lsn").select("ip_address", F.struct("*").alias("change"))
    read = snapshot.select("ip_address", F.struct(*schemas.IP_FIELDS, "position").alias("row"))
    both = read.join(latest, "ip_address", "full")
    stands = F.col("row").isNotNull() & (F.col("change").isNull() | (F.col("change.lsn") <= F.col("row.position")))
    fields = [F.when(stands, F.col(f"row.{c}")).otherwise(F.col(f"change.{c}")).alias(c) for c in schemas.IP_FIELDS]
    return both.where(stands | (F.col("change.op") == "u")).select(
        *fields, F.when(stands, "snapshot").otherwise("change").alias("origin")
    )


def ip_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses held by more than one host row, which multiply enriched logs: row count, distinct whole
    rows and distinct non-null host names per address."""
    hosts = tables.read_ip_hosts(spark, tables_dir).where(F.col("ip_address").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in schemas.IP_FIELDS])
    return (
        hosts.groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("host_rows"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.count_distinct("hostname").alias("hostnames"),
        )
        .where(F.col("host_rows") > 1)
    )


def ip_hosts_snapshot_read(spark: SparkSession, tables_dir: str, chunks: int | None = None, out: str | None = None) -> DataFrame:
    """Read the IP host table once as a snapshot in parallel chunks split by address, and store it.

    Every stored row comes back exactly once: exact repeats stay repeats and rows with a null address are
    included. The snapshot is materialized at start, so later readers never re-read a changing source.
    """
    hosts = tables.read_ip_hosts(spark, tables_dir)
    snapshot = jdbc.chunk_by_key(hosts, "ip_address", chunks)
    return write_table(snapshot, output_path(snapshot, "ip_hosts_snapshot", out))


def versions(normalized: DataFrame, bucket_lsns: int = 1_000_000) -> DataFrame:
    """Every version of every address with the log positions and times between which it held.

    A version ends at the address's next change. The log is cut into buckets of positions, so a group holds at most a
    bucket's changes however often one address changes; the last change of a bucket ends at the address's next bucket.
    """
    changes = normalized.withColumn("bucket", F.floor(F.col("lsn") / F.lit(bucket_lsns)))
    change = F.struct("lsn", "change_ts")
    inside = Window.partitionBy("ip_address", "bucket").orderBy("lsn", "op")
    starts = changes.groupBy("ip_address", "bucket").agg(F.min(change).alias("first"))
    following = F.lead("first").over(Window.partitionBy("ip_address").orderBy("bucket"))
    starts = starts.select("ip_address", "bucket", following.alias("later"))
    ended = changes.withColumn("next", F.lead(change).over(inside)).where("op = 'u'").join(starts, ["ip_address", "bucket"])
    end = F.coalesce("next", "later")
    return ended.select(
        *schemas.IP_FIELDS,
        F.col("lsn").alias("from_lsn"),
        end["lsn"].alias("to_lsn"),
        F.col("change_ts").alias("valid_from"),
        end["change_ts"].alias("valid_to"),
    )


def ip_table_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build and store the full history of the IP table, to look up which host held an address at a given time."""
    df = versions(ip_changes_normalize(spark, tables_dir))
    return write_table(df, output_path(df, "ip_table_history", out))


def ip_table_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses on which the stored host table and the one rebuilt from the change log disagree, and how."""
    fields = F.struct(*schemas.IP_FIELDS[1:])
    stored = (
        tables.read_ip_hosts(spark, tables_dir)
        .where("ip_address is not null")
        .distinct()
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("stored_rows"), F.min(fields).alias("stored"))
    )
    rebuilt = current_table(ip_changes_normalize(spark, tables_dir)).select("ip_address", fields.alias("rebuilt"))
    status = (
        F.when(F.col("rebuilt").isNull(), "only_stored")
        .when(F.col("stored").isNull(), "only_rebuilt")
        .when((F.col("stored_rows") > 1) | ~F.col("stored").eqNullSafe(F.col("rebuilt")), "different")
    )
    both = stored.join(rebuilt, "ip_address", "full")
    return both.select("ip_address", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), status.alias("status")).where("status is not null")
