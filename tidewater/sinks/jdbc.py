"""Relational sinks: bulk loads of dimension tables with declared column types and checked keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail before writing when the key column holds a null or a repeated value.

    The check is one aggregation whose result is tested for emptiness; no rows travel to the Spark driver.
    """
    bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNull() | (F.col("_n") > 1))
    if not bad.isEmpty():
        raise ValueError(f"key column {key!r} holds nulls or repeated values")


def width_violation(columns: dict[str, int]) -> Column:
    """True where any text column is longer than its declared width, counted in characters as stored."""
    over = F.lit(False)
    for name, width in columns.items():
        over = over | (F.char_length(F.col(name)) > F.lit(width))
    return F.coalesce(over, F.lit(False))


def split_by_width(df: DataFrame, widths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Rows that fit their declared column widths, and rows that do not (for a quarantine)."""
    flagged = df.withColumn("_too_long", width_violation(widths))
    return flagged.where(~F.col("_too_long")).drop("_too_long"), flagged.where(F.col("_too_long")).drop("_too_long")


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Bulk-write rows to a database table, creating it with the declared column types when absent."""
    writer = df.write.mode(mode).option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
