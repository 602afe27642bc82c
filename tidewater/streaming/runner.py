"""Running continuous jobs: topic sources, checkpointed triggers, idempotent batch sinks and restarts.

A job here is a streaming DataFrame plus a sink. ``run_available`` processes everything available now and
stops; running it again with the same checkpoint resumes where the last run stopped, which is how a stopped
job restarts. Sinks either append through Spark's file sink (exactly-once through its commit log) or write
each micro-batch through ``foreachBatch`` into a folder named by the batch id, overwritten on replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import exists, is_directory


def file_topic(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic read as a stream, all new files in a micro-batch or at most ``max_files_per_trigger``.

    The topic is the table folder ``<folder>/<name>.parquet`` when that is a directory (files appended into
    it arrive as new micro-batches); otherwise it is the segment files named ``<name>*.parquet`` in
    ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table_dir = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, group_prefix: str | None = None,
                starting_offsets: str = "earliest", raw_key: bool = False) -> DataFrame:
    """A Kafka topic read as a stream, shaped like a landed topic: message coordinates, timestamp, the key
    (as text, or as bytes with ``raw_key``) and the raw value bytes. Needs the Spark Kafka connector."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    return reader.load().selectExpr(
        "CAST(partition AS INT) AS src_partition",
        "offset AS src_offset",
        "timestamp AS msg_ts",
        "key" if raw_key else "CAST(key AS STRING) AS msg_key",
        "value",
    )


def static_snapshot(df: DataFrame, path: str) -> DataFrame:
    """A dimension as it was when the job first started, stored at ``path`` beside the job's checkpoint.

    A restarted job reads the stored rows, not the source again, so a change of the source in between does not
    split the output.
    """
    spark = df.sparkSession
    if not is_directory(spark, f"{path}/rows") or not exists(spark, f"{path}/rows/_SUCCESS"):
        df.write.mode("overwrite").parquet(f"{path}/rows")
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


def run_available(start: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes what is available now, wait for it to stop, and surface its error."""
    query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_files(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
                 output_mode: str = "append") -> Callable[[], StreamingQuery]:
    """A starter for an exactly-once Parquet file sink."""

    def start() -> StreamingQuery:
        writer = stream.writeStream.format("parquet").outputMode(output_mode).option("checkpointLocation", checkpoint)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return writer.trigger(availableNow=True).start(sink)

    return start


def for_each_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> Callable[[], StreamingQuery]:
    """A starter that hands every micro-batch and its id to ``handle``; handlers write per batch id."""

    def start() -> StreamingQuery:
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(handle)
            .trigger(availableNow=True)
            .start()
        )

    return start


def run_with_restart(start: Callable[[], StreamingQuery], restarts: int = 1) -> None:
    """Run to the end of the available input, then restart from the checkpoint ``restarts`` times; a correct
    job neither loses nor repeats output across the restarts."""
    for _ in range(1 + restarts):
        run_available(start)


def ensure_table(rows: DataFrame, folder: str, batch: str = "") -> None:
    """Give the table that a job writes to ``folder`` its columns when no input has come yet; ``batch`` names the
    subfolder for tables that are stored by micro-batch."""
    spark = rows.sparkSession
    if not exists(spark, folder):
        spark.createDataFrame([], rows.schema).write.parquet(f"{folder}/{batch}".rstrip("/"))


def read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The rows a ``foreachBatch`` sink wrote, without the batch folder column."""
    return spark.read.parquet(folder).select(*columns)
