"""Topic writers. A topic is either a Kafka topic (when the connector is on the class path) or a folder of
Parquet message envelopes with the Kafka record's columns, which is what the jobs write by default.

Envelope columns: ``partition``, ``offset``, ``key`` and ``value`` (text or bytes), plus the message
coordinates of the input message when a job keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json_codec
from tidewater.session import is_directory
from tidewater.sinks import upserts


def write_json_messages(rows: DataFrame, topic: str, columns: list[str], names: list[str] | None = None,
                        replay: bool = False) -> None:
    """Write rows as keyless JSON messages (null fields written as null), keeping their input coordinates.

    A live job that runs a micro-batch again sets ``replay``, which replaces what that batch left behind.
    """
    out = rows.select(
        "src_partition",
        "src_offset",
        F.lit(None).cast("string").alias("key"),
        json_codec.encode_json(columns, names).alias("value"),
    )
    out.write.mode("overwrite" if replay else "error").parquet(topic)


def write_kafka(envelopes: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` envelopes to a Kafka topic with the Spark Kafka sink (batch)."""
    writer = envelopes.select("key", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_json_upserts(df: DataFrame, topic: str, key_columns: list[str], value_columns: list[str],
                         tombstone: str | None, batch_id: int) -> None:
    """Publish rows as JSON-keyed upserts: key = JSON object of the key columns, value = JSON object of the
    value columns with nulls written, or a null value (tombstone) where ``tombstone`` is true."""
    value = json_codec.encode_json(value_columns)
    if tombstone:
        value = F.when(F.col(tombstone), F.lit(None).cast("string")).otherwise(value)
    envelopes = df.select(json_codec.encode_json(key_columns).alias("key"), value.alias("value"))
    upserts.publish_batch(envelopes, topic, batch_id)


def ensure_json_topic(spark: SparkSession, topic: str) -> None:
    """Create an empty JSON-keyed topic folder when a job published nothing."""
    if not is_directory(spark, topic):
        empty = spark.createDataFrame([], "key string, value string")
        upserts.publish_batch(empty, topic, -1)


def read_json_upsert_table(spark: SparkSession, topic: str, value_columns: list[str]) -> DataFrame:
    """The current table of a JSON upsert topic: latest message per key, tombstones deleting keys, with the
    value's fields as text columns."""
    current = upserts.current_values(upserts.recent_messages(spark, topic))
    schema = ", ".join(f"`{c}` STRING" for c in value_columns)
    return current.select(F.from_json("value", schema).alias("v")).select(*[F.col(f"v.{c}") for c in value_columns])
