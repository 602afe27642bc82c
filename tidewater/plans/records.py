"""The console consumer's work as a distributed job: user code run once per decoded log or quote message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators.records import for_each_record
from tidewater.plans import quotes as quote_plans
from tidewater.plans import syslog as log_plans


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded log message and every landed quote message, as (source, coordinates, key, value)."""
    logs = log_plans.decoded_logs(spark, tables_dir).select(
        F.lit("syslog").alias("source"),
        "src_partition",
        "src_offset",
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*schemas.SYSLOG_FIELDS), {"ignoreNullFields": "false"}).alias("value"),
    )
    quotes = quote_plans.landed_quotes(spark, tables_dir).select(
        F.lit("quotes").alias("source"),
        "src_partition",
        "src_offset",
        F.col("msg_key").alias("key"),
        F.to_json(F.struct(*schemas.QUOTE_COLUMNS), {"ignoreNullFields": "false"}).alias("value"),
    )
    return logs.unionByName(quotes)


def describe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console consumer's work as a distributed job: every decoded message rendered by user code."""
    return for_each_record(decoded_messages(spark, tables_dir))
