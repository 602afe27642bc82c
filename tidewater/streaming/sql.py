"""A caller's SQL over live topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import child_names
from tidewater.streaming import runner


def run_statement(statement: str, views: dict[str, DataFrame], out: str, output_mode: str = "complete", restarts: int = 1) -> DataFrame:
    """Run an SQL statement over named streams and tables until all input is read; returns its result.

    The names become temporary views of the session that the ``views`` belong to. With ``complete``, for statements that
    aggregate, each micro-batch stores the whole result so far and the last one counts; with ``append``, for all others,
    each stores its new rows and all count. A restart with the same ``out`` goes on from the checkpoint.
    """
    session = next(iter(views.values())).sparkSession
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    result, folder = session.sql(statement), f"{out}/result"

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    runner.run_with_restart(runner.for_each_batch(result, store, f"{out}/_checkpoints/statement", output_mode), restarts)
    runner.ensure_table(result, folder, "batch_id=-1")
    stored = session.read.parquet(folder)
    if output_mode == "complete":
        last = max(int(name.removeprefix("batch_id=")) for name in child_names(session, folder) if name.startswith("batch_id="))
        stored = session.read.parquet(f"{folder}/batch_id={last}")
    return stored.select(*result.columns)
