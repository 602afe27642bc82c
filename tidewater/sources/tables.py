"""Landed topic tables and reference tables, read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read one stored table; with a schema, columns are bound by name and types are declared, not inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def dedupe_messages(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per delivered message.

    A message is named by its (partition, offset); a replayed export repeats such rows exactly, so keeping any
    one of them is exact. A producer retry carries a new offset and stays a separate message. The keys are
    near-unique, so no step here has a hot key however skewed the payload keys are, and copies of one message
    collapse in each task before the shuffle.

    Ranking passes values through untouched, whereas a whole-row distinct would normalize -0.0 and NaN, and an
    aggregate would carry every column through first() buffers. Streams use keyed de-duplication state.
    """
    keys = keys or schemas.MESSAGE_ID
    if df.isStreaming:
        return df.dropDuplicates(keys)
    first = Window.partitionBy(*keys).orderBy(*keys)
    return df.withColumn("_copy", F.row_number().over(first)).where(F.col("_copy") == 1).drop("_copy")


def require_not_null(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fail the job on the first row that lacks a required field, instead of passing a broken record on."""
    missing = F.lit(False)
    for c in columns:
        missing = missing | F.col(c).isNull()
    check = F.when(missing, F.raise_error(F.lit(f"{what}: a required field is missing"))).otherwise(F.lit(True))
    return df.where(check)


def read_quotes_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed quote topic: message metadata plus the 53-column quote record."""
    return read_table(spark, tables_dir, "quotes_raw", schemas.QUOTE_RAW)


def read_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The instrument reference table."""
    return read_table(spark, tables_dir, "symbols", schemas.SYMBOLS)


def read_syslog_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log topic: message metadata plus the JSON payload as text."""
    return read_table(spark, tables_dir, "syslog_raw", schemas.SYSLOG_RAW)


def read_ip_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IP host table as stored (no declared key)."""
    return read_table(spark, tables_dir, "ip_hosts", schemas.IP_ROW)


def read_ip_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log of the IP host table: a snapshot, then inserts, updates and deletes."""
    return read_table(spark, tables_dir, "ip_changes", schemas.IP_CHANGES)
