"""Upsert logs: keyed messages where the latest message per key is the current value and a null value
(a tombstone) deletes the key.

A log lives in a folder with one sub-folder per publishing batch (``batch_id=<n>``). Each batch holds at most
one message per key, and its offset is the batch id, so "latest per key" is "highest offset per key". Writing
a batch overwrites exactly its own sub-folder, which makes a replayed micro-batch idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import child_names, exists, is_directory

# Partitions of a keyed topic; a key always maps to the same partition.
DEFAULT_TOPIC_PARTITIONS = 8


def to_envelope(df: DataFrame, key_columns: list[str], value_columns: list[str] | None = None,
                tombstone: str | None = None) -> DataFrame:
    """Shape rows as keyed messages: ``key`` struct, ``value`` struct (null where ``tombstone`` is true)."""
    value_columns = value_columns or [c for c in df.columns if c not in key_columns and c != tombstone]
    value = F.struct(*[F.col(c) for c in value_columns])
    if tombstone:
        value = F.when(F.col(tombstone), F.lit(None)).otherwise(value)
    return df.select(F.struct(*[F.col(c) for c in key_columns]).alias("key"), value.alias("value"))


def publish_batch(envelopes: DataFrame, topic: str, batch_id: int,
                  partitions: int = DEFAULT_TOPIC_PARTITIONS) -> None:
    """Write one batch of keyed messages (``key``, ``value`` columns) to the topic folder, idempotently."""
    out = envelopes.select(
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(batch_id).cast("bigint").alias("offset"),
        "key",
        "value",
    )
    out.write.mode("overwrite").parquet(f"{topic.rstrip('/')}/batch_id={batch_id}")


def publish_upserts(df: DataFrame, topic: str, key_columns: list[str], batch_id: int,
                    value_columns: list[str] | None = None, tombstone: str | None = None) -> None:
    """Publish rows as upserts keyed by ``key_columns`` (tombstones where ``tombstone`` is true)."""
    publish_batch(to_envelope(df, key_columns, value_columns, tombstone), topic, batch_id)


def ensure_topic(spark: SparkSession, topic: str, rows: T.StructType, key_columns: list[str],
                 value_columns: list[str] | None = None, tombstone: str | None = None) -> None:
    """Create an empty topic folder (no messages) when a job published nothing, so that reading it back
    gives an empty table rather than a missing path."""
    if not is_directory(spark, topic):
        empty = spark.createDataFrame([], rows)
        publish_upserts(empty, topic, key_columns, -1, value_columns, tombstone)


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """All messages of a topic folder: partition, offset, key, value."""
    return spark.read.parquet(topic).select("partition", "offset", "key", "value")


def _bases(spark: SparkSession, topic: str) -> list[tuple[int, str]]:
    """The last batch in each complete base and the base's path, oldest first."""
    folder = f"{topic}/_base"
    found = [(int(name.split("_")[0]), f"{folder}/{name}") for name in child_names(spark, folder)]
    return sorted((last, path) for last, path in found if exists(spark, f"{path}/_SUCCESS"))


def recent_messages(spark: SparkSession, topic: str, before: int | None = None) -> DataFrame:
    """Messages that hold the latest one of every key: a base and all batches after it, or up to the batch ``before``.

    Batches must be numbered without gaps, as those of a live job are; they are looked up one by one from the base
    on, so the folders of older batches are not even listed. Without a base, all batches are read.
    """
    topic = topic.rstrip("/")
    bases = [(last, path) for last, path in _bases(spark, topic) if before is None or last < before]
    if not bases and before is None:
        return read_messages(spark, topic)
    last, base = bases[-1] if bases else (-1, None)
    paths, batch_id = [base] if base else [], last + 1
    # A batch that runs again replaces its own folder, so ``before`` itself must not be looked at.
    while (before is None or batch_id < before) and exists(spark, f"{topic}/batch_id={batch_id}/_SUCCESS"):
        paths.append(f"{topic}/batch_id={batch_id}")
        batch_id += 1
    if not paths:
        return read_messages(spark, topic).limit(0)
    return spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths).select("partition", "offset", "key", "value")


def latest_messages(messages: DataFrame) -> DataFrame:
    """The message with the highest offset of each key. Copies of one (key, offset) are one message.

    ``max_by`` is a partial aggregate, so a key updated many times still costs one row per task in the
    shuffle.
    """
    message = F.struct("partition", "offset", "value")
    latest = messages.groupBy("key").agg(F.max_by(message, F.col("offset")).alias("m"))
    return latest.select("m.partition", "m.offset", "key", "m.value")


def current_values(messages: DataFrame) -> DataFrame:
    """Compact keyed messages to the current table: per key the highest offset wins; a winning null value
    removes the key."""
    return latest_messages(messages).where(F.col("value").isNotNull()).select("key", "value")


def read_upsert_table(spark: SparkSession, topic: str, key_columns: list[str], value_columns: list[str]) -> DataFrame:
    """The current table of an upsert log with struct keys and values, flattened to columns."""
    current = current_values(recent_messages(spark, topic))
    return current.select(
        *[F.col(f"key.{c}").alias(c) for c in key_columns],
        *[F.col(f"value.{c}").alias(c) for c in value_columns],
    )
