"""Log enrichment joins against the IP host table, in its snapshot, changing and keyed-state forms.

* ``join_snapshot``: inner equi-join on the address as exact text; every host row of an address matches,
  so duplicated host rows multiply logs, and null addresses never match.
* ``latest_log_per_address`` / ``join_current``: the change-aware form, pairing logs with the current host
  row of their address.
* ``join_last_seen``: the keyed-state form, an as-of join in arrival order that pairs each log with the last
  host row seen for its address before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


# Output spellings of the enriched log: the SQL jobs and the typed jobs name three columns differently.
SQL_NAMES = ("ip_address_k", "ip_address_m", "hostname_m")
TYPED_NAMES = ("ip_address", "ip_address0", "hostname0")


def host_side(hosts: DataFrame) -> DataFrame:
    """The two host columns the enriched log keeps, under join-safe names."""
    return hosts.select(F.col("ip_address").alias("_h_ip"), F.col("hostname").alias("_h_hostname"))


def project_enriched(joined: DataFrame, names: tuple[str, str, str] = SQL_NAMES,
                     keep: tuple[str, ...] = ("src_partition", "src_offset")) -> DataFrame:
    """Keep the log's message coordinates and three log fields, then the log address and the host's address
    and name under the chosen spelling."""
    k, m, h = names
    return joined.select(
        *keep,
        "message_timestamp",
        "hostname",
        "app",
        F.col("ip_address").alias(k),
        F.col("_h_ip").alias(m),
        F.col("_h_hostname").alias(h),
    )


def join_snapshot(logs: DataFrame, hosts: DataFrame, names: tuple[str, str, str] = SQL_NAMES) -> DataFrame:
    """Logs joined to every host row of their address (exact text); unmatched and null addresses drop out.

    The planner broadcasts the host side while it is small. Beyond that the join shuffles on the address, and adaptive
    execution splits the partition of a hot address (a gateway can carry a large share of all logs).
    """
    dim = host_side(hosts)
    joined = logs.join(dim, logs["ip_address"] == dim["_h_ip"], "inner")
    return project_enriched(joined, names)


def unmatched_logs(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Logs no host row enriches: a null address, or one no host row holds as exact text."""
    addresses = hosts.select(F.col("ip_address").alias("_h_ip")).where(F.col("_h_ip").isNotNull()).distinct()
    return logs.join(addresses, logs["ip_address"] == addresses["_h_ip"], "left_anti")


def latest_log_per_address(logs: DataFrame) -> DataFrame:
    """Per non-null address, its latest log: greatest msg_ts, then greatest src_partition, then src_offset.

    ``max_by`` aggregates partially, so a hot address costs one row per task before the shuffle.
    """
    order = F.struct("msg_ts", "src_partition", "src_offset")
    fields = F.struct("src_partition", "src_offset", "msg_ts", "message_timestamp", "hostname", "app")
    latest = (
        logs.where(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(F.max_by(fields, order).alias("_log"))
    )
    return latest.select("_log.*", "ip_address")


def join_current(logs: DataFrame, current: DataFrame, names: tuple[str, str, str] = SQL_NAMES,
                 keep: tuple[str, ...] = ("src_partition", "src_offset")) -> DataFrame:
    """Logs paired with the current host row of their address (the current table has one row per address)."""
    dim = host_side(current)
    joined = logs.join(dim, logs["ip_address"] == dim["_h_ip"], "inner")
    return project_enriched(joined, names, keep)


def _micros(column: str):
    return F.unix_micros(F.col(column))


def join_last_seen(logs: DataFrame, host_rows: DataFrame, bucket_seconds: int = 60,
                   names: tuple[str, str, str] = TYPED_NAMES) -> DataFrame:
    """As-of join in arrival order: each log takes the last host row of its address seen before it.

    Logs are ordered by ``msg_ts``, host rows by ``change_ts`` then ``lsn``; on equal times host rows come
    first. A log with no earlier host row, or with a null address, is dropped.

    Both sides are cut into time buckets, which spread a hot address over many tasks. Inside a bucket a window
    carries the last host row forward. What was last before the bucket comes from one summary row for each
    address and bucket, so a host row is never copied, however long it stays current.
    """
    width = F.lit(bucket_seconds * 1_000_000)
    host = F.struct(F.col("ip_address").alias("ip"), F.col("hostname").alias("hostname"))
    log = F.struct(*[F.col(c) for c in logs.columns])
    hosts = host_rows.select("ip_address", _micros("change_ts").alias("t"), F.lit(0).alias("kind"), "lsn", host.alias("host"))
    events = hosts.unionByName(
        logs.select("ip_address", _micros("msg_ts").alias("t"), F.lit(1).alias("kind"), log.alias("log")), allowMissingColumns=True
    ).where(F.col("ip_address").isNotNull()).withColumn("bucket", F.floor(F.col("t") / width))
    order = F.when(F.col("kind") == 0, F.struct("t", "lsn"))
    buckets = events.groupBy("ip_address", "bucket").agg(F.max_by("host", order).alias("latest"))
    earlier = Window.partitionBy("ip_address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("ip_address", "bucket", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("ip_address", "bucket").orderBy("t", "kind", "lsn")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("host", F.last("host", ignorenulls=True).over(inside)).where("kind = 1")
    matched = seen.join(buckets, ["ip_address", "bucket"]).withColumn("host", F.coalesce("host", "carried")).where("host is not null")
    return project_enriched(matched.select("log.*", F.col("host.ip").alias("_h_ip"), F.col("host.hostname").alias("_h_hostname")), names)
