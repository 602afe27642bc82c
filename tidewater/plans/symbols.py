"""Loading the instrument symbol table into a relational table with its declared key and column widths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.sinks import jdbc
from tidewater.sinks.tables import output_path, write_table
from tidewater.sources import tables

# Declared layout of the symbol table: key INT primary key, symbol VARCHAR(5), name VARCHAR(255).
SYMBOL_WIDTHS = {"symbol": 5, "name": 255}
SYMBOL_COLUMN_TYPES = "symbol VARCHAR(5), name VARCHAR(255)"
SYMBOL_TABLE_DDL = "key INT NOT NULL, symbol VARCHAR(5), name VARCHAR(255)"


def load_symbols(symbols: DataFrame, url: str | None = None, table: str = "quote_data_symbols",
                 properties: dict[str, str] | None = None, out: str | None = None) -> DataFrame:
    """Check the key, quarantine rows too wide for their columns, and write the rest.

    With a JDBC ``url`` the loaded rows go to that database table (created with the declared column types).
    Without one they go to a Spark table created with the declared types at ``out``/loaded, so Spark itself
    enforces the column widths on insert. The quarantine is stored at ``out``/quarantine.
    """
    jdbc.check_unique_key(symbols, "key")
    loaded, too_long = jdbc.split_by_width(symbols.select("key", "symbol", "name"), SYMBOL_WIDTHS)
    base = output_path(symbols, "symbols_load", out)
    write_table(too_long, f"{base}/quarantine")
    if url:
        stored = write_table(loaded, f"{base}/loaded")
        jdbc.write_jdbc(stored, url, table, SYMBOL_COLUMN_TYPES, properties)
        return stored
    spark = symbols.sparkSession
    name = f"{table}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({SYMBOL_TABLE_DDL}) USING parquet LOCATION '{base}/loaded'")
    loaded.write.insertInto(name)
    return spark.table(name)


def symbols_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bulk-load the stored symbol table: key check, width quarantine, then the loaded rows."""
    return load_symbols(tables.read_symbols(spark, tables_dir), out=out)
