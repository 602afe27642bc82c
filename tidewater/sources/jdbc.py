"""Relational sources: one-time snapshots read in parallel chunks, and single finite queries.

A snapshot is cut into chunks by ranges of one key column; the chunk predicates cover every row exactly once,
rows with a null key included. Snapshots are materialized once (a reliable checkpoint in the shared folder),
so a streaming job that joins them never re-reads a source that may have changed meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import child_names, exists, shared_dir


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def chunk_predicates(key: str, bounds: list[str]) -> list[str]:
    """WHERE clauses that split a table by ranges of ``key``: below the first bound, between consecutive
    bounds, from the last bound up, and the rows where ``key`` is null. Together they hold every row once."""
    cuts = sorted(set(bounds))
    if not cuts:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    preds = [f"{key} < {_quote(cuts[0])}"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{key} >= {_quote(lo)} AND {key} < {_quote(hi)}")
    preds.append(f"{key} >= {_quote(cuts[-1])}")
    preds.append(f"{key} IS NULL")
    return preds


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, key: str, bounds: list[str],
                       properties: dict[str, str] | None = None, pin: bool = True) -> DataFrame:
    """Read a database table once, one partition per key range, and (with ``pin``) materialize it.

    Credentials and the driver class travel in ``properties``; nothing is read from the environment.
    """
    df = spark.read.jdbc(url, table, predicates=chunk_predicates(key, bounds), properties=properties or {})
    return materialize(df) if pin else df


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run one finite SELECT against a database and return its rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_moving_table(spark: SparkSession, read_chunk: Callable[[str], DataFrame], log_position: Callable[[], int],
                      predicates: list[str], out: str) -> DataFrame:
    """Read a table in chunks while it changes, without locking it: its rows and ``position``.

    ``read_chunk`` gets a WHERE clause and returns those rows; ``log_position`` tells how far the table's change log has
    come. It is asked before each chunk, so every change that a chunk may lack comes after its ``position``, and
    ``plans.iptable.merge_snapshot`` can add it. Chunks are stored one by one under ``out``; a job that runs again with
    the same ``out`` goes on with the chunk at which it stopped.
    """
    paths = []
    for number, predicate in enumerate(predicates):
        chunk = f"{out}/chunk={number}"
        attempts = [name for name in child_names(spark, chunk) if exists(spark, f"{chunk}/{name}/_SUCCESS")]
        if not attempts:
            position = log_position()
            attempts = [uuid.uuid4().hex[:12]]
            read_chunk(predicate).withColumn("position", F.lit(position).cast("long")).write.parquet(f"{chunk}/{attempts[0]}")
        paths.append(f"{chunk}/{attempts[0]}")
    return spark.read.parquet(*paths)


def chunk_by_key(df: DataFrame, key: str, chunks: int | None = None) -> DataFrame:
    """Split a stored table into partitions by ranges of ``key``, as many as its size calls for or ``chunks``
    (cut points sampled from the data; null keys come first). The other columns split what one key has too much of. Rows are moved, never dropped or repeated."""
    return df.repartitionByRange(*([chunks] if chunks else []), key, *[c for c in df.columns if c != key])


def materialize(df: DataFrame) -> DataFrame:
    """Pin a snapshot: write it to the shared checkpoint folder once and read it from there afterwards."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
