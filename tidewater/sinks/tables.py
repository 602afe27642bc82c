"""Stored result tables: written as Parquet, then read back as the job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table.

    A path that already holds something is an error: nothing stored is ever replaced.
    """
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def output_path(df: DataFrame, name: str, out: str | None) -> str:
    """The folder a job writes ``name`` to: the caller's ``out``, else a new run folder in the shared folder."""
    return out if out else run_dir(df.sparkSession, name)
