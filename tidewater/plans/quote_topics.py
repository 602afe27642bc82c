"""Quote topics on the wire: publishing quotes as registry-framed Avro keys and values, and reading them back.

The key is the instrument id as an Avro string; the value is the 53-column quote record, whose fields are
nullable except the three header fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.functions import avro
from tidewater.plans.quotes import landed_quotes
from tidewater.sinks.tables import output_path, write_table
from tidewater.sinks.upserts import DEFAULT_TOPIC_PARTITIONS

# Writer schemas of the quote topic, by registry id.
QUOTE_KEY_SCHEMA_ID = 1
QUOTE_VALUE_SCHEMA_ID = 2
QUOTE_KEY_SCHEMA = "string"
QUOTE_VALUE_SCHEMA = avro.record_schema("QuoteData", schemas.QUOTE, required=tuple(schemas.QUOTE_REQUIRED))
QUOTE_REGISTRY = {QUOTE_KEY_SCHEMA_ID: QUOTE_KEY_SCHEMA, QUOTE_VALUE_SCHEMA_ID: QUOTE_VALUE_SCHEMA}


def encode_quotes(quotes: DataFrame, keep: list[str]) -> DataFrame:
    """Envelopes of quote messages: ``key`` = framed Avro string of recordId, ``value`` = framed Avro record,
    both encoded in one pass."""
    return avro.encode_columns(
        quotes.withColumn("_key_text", F.col("recordId").cast("string")),
        [
            ("key", ["_key_text"], QUOTE_KEY_SCHEMA, QUOTE_KEY_SCHEMA_ID),
            ("value", schemas.QUOTE_COLUMNS, QUOTE_VALUE_SCHEMA, QUOTE_VALUE_SCHEMA_ID),
        ],
        keep=keep,
    )


def decode_quotes(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """Quote records back from their envelopes, plus ``key_text``, the decoded key (one pass)."""
    decoded = avro.decode_columns(
        envelopes,
        [("key", {QUOTE_KEY_SCHEMA_ID: QUOTE_KEY_SCHEMA}, "key_"), ("value", {QUOTE_VALUE_SCHEMA_ID: QUOTE_VALUE_SCHEMA}, "")],
        keep=keep,
    )
    return decoded.withColumnRenamed("key_value", "key_text").select(*keep, "key_text", *schemas.QUOTE_COLUMNS)


# Value schemas of the enriched and summary topics (keyless), by registry id.
ENRICHED_SCHEMA_ID = 5
SUMMARY_SCHEMA_ID = 6
SUMMARY_RECORD_COLUMNS = ["recordId", "tobBid", "tobAsk", "uniqueBidProviders", "uniqueAskProviders",
                          "sumAllBidSizes", "sumAllAskSizes"]


def _record_of(df: DataFrame, name: str, columns: list[str], required: tuple[str, ...] = ()) -> dict:
    return avro.record_schema(name, T.StructType([df.schema[c] for c in columns]), required=required)


def avro_values(df: DataFrame, name: str, columns: list[str], schema_id: int, keep: list[str],
                required: tuple[str, ...] = ()) -> tuple[DataFrame, dict]:
    """Keyless framed Avro values of ``columns`` (plus the ``keep`` columns) and the writer schema used."""
    schema = _record_of(df, name, columns, required)
    return avro.encode_column(df, columns, schema, schema_id, "value", keep=keep), schema


def publish_enriched_avro(enriched: DataFrame, topic: str) -> dict:
    """Append enriched quotes to a topic folder as keyless framed Avro values; returns the writer schema."""
    columns = [c for c in schemas.ENRICHED_COLUMNS if c not in ("src_partition", "src_offset", "msg_ts")]
    values, schema = avro_values(enriched, "QuoteDataEnriched", columns, ENRICHED_SCHEMA_ID,
                                 keep=["src_partition", "src_offset"], required=tuple(schemas.QUOTE_REQUIRED))
    values.write.mode("append").parquet(topic)
    return schema


def publish_summary_avro(summary: DataFrame, topic: str) -> dict:
    """Append summary rows to a topic folder as keyless framed Avro values; returns the writer schema."""
    values, schema = avro_values(summary, "QuoteDataSummary", SUMMARY_RECORD_COLUMNS, SUMMARY_SCHEMA_ID,
                                 keep=["src_partition", "src_offset"])
    values.write.mode("append").parquet(topic)
    return schema


def landed_from_envelopes(envelopes: DataFrame) -> DataFrame:
    """Landed quote rows from topic envelopes (``src_partition, src_offset, msg_ts, key, value``, key and value
    as framed Avro), in the landed schema; works on batch and streaming DataFrames alike."""
    coords = ["src_partition", "src_offset", "msg_ts"]
    decoded = decode_quotes(envelopes, coords)
    return decoded.withColumnRenamed("key_text", "msg_key").select(*schemas.QUOTE_RAW.fieldNames())


def statistics_envelopes(stats: DataFrame, key_schema_id: int = 3, value_schema_id: int = 4,
                         tombstone: str | None = None) -> DataFrame:
    """Statistics upserts as framed Avro messages: key = record of recordId, value = record of the eight
    measures, or a null value (a tombstone) where ``tombstone`` is true."""
    key_schema = avro.record_schema("StatisticsKey", T.StructType([schemas.STATISTICS["recordId"]]), required=("recordId",))
    value_schema = avro.record_schema("Statistics", T.StructType([schemas.STATISTICS[c] for c in schemas.STATISTICS_MEASURES]))
    keep = [tombstone] if tombstone else []
    valued = avro.encode_columns(
        stats,
        [("key", ["recordId"], key_schema, key_schema_id),
         ("value", schemas.STATISTICS_MEASURES, value_schema, value_schema_id)],
        keep=keep,
    )
    value = F.col("value")
    if tombstone:
        value = F.when(F.col(tombstone), F.lit(None).cast("binary")).otherwise(value)
    return valued.select("key", value.alias("value"))


def quote_avro_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every landed quote message as framed Avro key and value, then decode both back."""
    coords = ["src_partition", "src_offset"]
    envelopes = encode_quotes(landed_quotes(spark, tables_dir), coords)
    return decode_quotes(envelopes, coords)


def quote_publish_keyed(spark: SparkSession, tables_dir: str, out: str | None = None,
                        partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Bulk-publish the landed quotes to a topic folder keyed by recordId (framed Avro key and value).

    A key always lands in the same topic partition. Returns the published messages with key and value as
    hex text.
    """
    envelopes = encode_quotes(landed_quotes(spark, tables_dir), ["src_partition", "src_offset"])
    published = envelopes.select(
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        "src_partition", "src_offset", "key", "value",
    )
    stored = write_table(published, output_path(published, "quote_data_raw_topic", out), partition_by=["partition"])
    return stored.select("partition", "src_partition", "src_offset",
                         F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"))
