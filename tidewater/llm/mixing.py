"""Mixing sources to target weights along a training schedule.

Each source has a weight that changes linearly over the training run. Its integral is the number of words the
source must have delivered by any time. Inverting it gives the time at which a document's first word is due, and
documents sorted by that time follow the schedule. Sources that are too small repeat; of those too large a
random part is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import table_path

WEIGHTS = (5.0, 2.0, 1.0)
# How a source's weight moves: at the start it is 1 - slope times, at the end 1 + slope times its average.
SLOPES = (0.5, 0.0, -0.5)
MAX_REPEATS = 3
# Each source is dealt out over so many groups, in which running totals are computed.
GROUPS = 4096
_SPACE = r"\x20\x09-\x0D"
PLAN = ["size", "source_size", "target", "taken", "position"]
_WORK = ["_source", "_order", "_group", "_before", "_slope", "_pass", "_quota"]


def due_time(share: Column, slope: Column) -> Column:
    """When a source with this slope has delivered ``share`` of its words, as a part of the training run.

    Solves ``share = (1 - slope) * t + slope * t**2``, the integral of the weight ``1 - slope + 2 * slope * t``.
    """
    level = 1 - slope
    return 2 * share / (level + F.sqrt(level * level + 4 * slope * share))


def source_targets(groups: DataFrame, weights: Sequence[float], slopes: Sequence[float], max_repeats: int) -> DataFrame:
    """The words wanted from each source: shares of all words by weight, none above ``max_repeats`` times its size.

    Raising the level evenly, the sources with least room for their weight fill up first. So, in this order, each
    one is full if its part of what the earlier ones leave is more than its room.
    """
    # One row a source from here on; sources are names of collections, not data.
    order = Window.orderBy(F.asc_nulls_last("source"))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.row_number().over(order) - 1) % len(values) + 1)
    sources = groups.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    sources = sources.select("*", pick([float(w) for w in weights]).alias("weight"), pick([float(s) for s in slopes]).alias("_slope"))
    room = F.col("source_size") * F.lit(float(max_repeats))
    fill = Window.orderBy(room / F.col("weight"), "_source")
    earlier, everyone = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = F.coalesce(F.sum(room).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) - filled) / weight_left
    sources = sources.withColumn("full", level * F.col("weight") >= room).withColumn("room", room)
    full = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(everyone)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everyone)
    share = (F.sum("source_size").over(everyone) - full) * F.col("weight") / open_weight
    return sources.withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(share)).select(
        "_source", "source_size", "target", "_slope"
    )


def plan_mixture(documents: DataFrame, weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of each document the mixture takes, and when its first one is due.

    Returns the input's columns with ``size`` (words of the text; null: 0), ``source_size``, ``target`` (words
    wanted from its source), ``taken`` (at most ``max_repeats`` times the size, repeats counted) and ``position``
    (from 0 to 1; null if nothing is taken). Weights and slopes go to the sources by name, null last, repeating.

    A source's documents stand in an order fixed by their ids. Whole passes over them are taken, then a last one
    up to the document at which the target is met, which is taken or left, whichever comes nearer. Equal rows count as documents of their own. Input columns named
    like a result column are replaced.
    """
    return _planned(documents, weights, slopes, max_repeats).drop(*_WORK)


def _planned(documents: DataFrame, weights: Sequence[float], slopes: Sequence[float], max_repeats: int) -> DataFrame:
    carried = [c for c in documents.columns if c not in (*PLAN, *_WORK)]
    sized = documents.select(
        *carried,
        F.coalesce(F.regexp_count("text", F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("none")).alias("_source"),
        F.xxhash64("doc_id").alias("_order"),
    ).withColumn("_group", F.pmod("_order", F.lit(GROUPS)))
    groups = sized.groupBy("_source", "source", "_group").agg(F.sum("size").alias("size"))
    targets = source_targets(groups, weights, slopes, max_repeats)
    earlier = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = groups.select("_source", "_group", (F.sum("size").over(earlier) - F.col("size")).alias("_before"))
    inside = Window.partitionBy("_source", "_group").orderBy("_order", "doc_id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sized.join(groups.join(targets, "_source"), ["_source", "_group"]).withColumn(
        "_before", F.col("_before") + running - F.col("size")
    )
    quota = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(F.lit(0))
    placed = placed.withColumn("_quota", quota).withColumn("_pass", passes)
    rest = F.col("_quota") - F.col("_pass") * F.col("source_size") - F.col("_before")
    taken = F.col("_pass") * F.col("size") + F.when(2 * rest >= F.col("size"), F.col("size")).otherwise(0)
    placed = placed.withColumn("taken", taken.cast("long"))
    return placed.withColumn("position", F.when(F.col("taken") > 0, due_time(F.col("_before") / F.col("_quota"), F.col("_slope"))))


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixture itself, with the columns of the input: a row for each time a document is read, in training order."""
    planned = _planned(documents, weights, slopes, max_repeats).where(F.col("taken") > 0)
    copies = planned.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    due = due_time((F.col("_pass") * F.col("source_size") + F.col("_before")) / F.col("_quota"), F.col("_slope"))
    return copies.withColumn("_before", due).orderBy("_before", "_order").select(*documents.columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's part in the mixture, in training order."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    return plan_mixture(documents).drop("text").orderBy(F.asc_nulls_last("position"), "doc_id")
