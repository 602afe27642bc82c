"""Per-instrument price and depth statistics over windowed quote summaries.

Two forms:

* running statistics pool every window of an instrument into one row per ``recordId``; a row counts once per
  window it falls in, so means are weighted by those counts while maxima and minima are unaffected;
* per-window statistics keep the window bounds in the grouping key.

Both are algebraic (sums, counts, max, min), so Spark aggregates partially before the shuffle and a hot
instrument costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import WindowSpec


def _weighted_mean(value: str, weight: Column) -> Column:
    num = F.sum(F.col(value) * weight)
    den = F.sum(F.when(F.col(value).isNotNull(), weight))
    return (num / den).cast("double")


def _extremes() -> list[Column]:
    return [
        F.max("tobBid").alias("maxTobBid"),
        F.min("tobAsk").alias("minTobAsk"),
        F.max("sumAllBidSizes").alias("maxSumBidAmount"),
        F.max("sumAllAskSizes").alias("maxSumAskAmount"),
        F.min("sumAllBidSizes").alias("minSumBidAmount"),
        F.min("sumAllAskSizes").alias("minSumAskAmount"),
    ]


def statistics_measures(weight: Column | None = None) -> list[Column]:
    """The eight statistics in published order. Nulls are skipped, NaN ranks above every number and a mean
    over a NaN is NaN (Spark's double ordering and arithmetic give exactly this)."""
    if weight is None:
        means = [F.avg("tobBid").alias("avgTobBid"), F.avg("tobAsk").alias("avgTobAsk")]
    else:
        means = [_weighted_mean("tobBid", weight).alias("avgTobBid"), _weighted_mean("tobAsk", weight).alias("avgTobAsk")]
    return means + _extremes()


def running_statistics(summary: DataFrame, spec: WindowSpec, time_col: str = "msg_ts") -> DataFrame:
    """Statistics per ``recordId`` with the window bounds outside the key.

    Equivalent to assigning windows and grouping by ``recordId`` alone, but the row expansion is replaced by a
    per-row window count: rows in no window are dropped and the others are weighted by their count.
    """
    weighted = summary.withColumn("_w", spec.weight(time_col)).where(F.col("_w") > 0)
    return weighted.groupBy("recordId").agg(*statistics_measures(F.col("_w")))


def running_statistics_expanded(summary: DataFrame, spec: WindowSpec, time_col: str = "msg_ts") -> DataFrame:
    """The same result computed literally: expand rows into windows, then group by ``recordId``.

    Kept as the plain form of ``running_statistics`` for checks; it moves up to size/step times more rows.
    """
    return spec.assign(summary, time_col).groupBy("recordId").agg(*statistics_measures())


def window_statistics(summary: DataFrame, spec: WindowSpec, time_col: str = "msg_ts") -> DataFrame:
    """Statistics per ``recordId`` and window, window bounds in the key.

    Where windows overlap, stored tables are aggregated pane by pane and no row is copied into its windows. Streams
    expand their rows.
    """
    if spec.pane_ms is not None and not summary.isStreaming:
        return pane_statistics(summary, spec, time_col)
    return window_statistics_expanded(summary, spec, time_col)


def window_statistics_expanded(summary: DataFrame, spec: WindowSpec, time_col: str = "msg_ts") -> DataFrame:
    """The plain form of ``window_statistics``: each row is copied into every window it falls in."""
    return (
        spec.assign(summary, time_col)
        .groupBy("recordId", "window_start", "window_end")
        .agg(*statistics_measures())
    )


# What is kept of a pane: a name, how it is made of rows, and how several of them are merged.
_PARTS = (
    ("sumBid", F.sum, "tobBid", F.sum),
    ("countBid", F.count, "tobBid", F.sum),
    ("sumAsk", F.sum, "tobAsk", F.sum),
    ("countAsk", F.count, "tobAsk", F.sum),
    ("maxTobBid", F.max, "tobBid", F.max),
    ("minTobAsk", F.min, "tobAsk", F.min),
    ("maxSumBidAmount", F.max, "sumAllBidSizes", F.max),
    ("maxSumAskAmount", F.max, "sumAllAskSizes", F.max),
    ("minSumBidAmount", F.min, "sumAllBidSizes", F.min),
    ("minSumAskAmount", F.min, "sumAllAskSizes", F.min),
)


def pane_statistics(summary: DataFrame, spec: WindowSpec, time_col: str = "msg_ts") -> DataFrame:
    """``window_statistics`` for overlapping windows, in time that grows with rows and windows but not with their overlap.

    Rows are aggregated once into panes, the widest stretches of time that no window cuts. Time is also cut into blocks
    as long as a window, so a window is the end of one block and the start of the next. Running totals from both ends of
    each block hold all such parts: every window takes one from the first pane in it and one from the last.
    """
    time = F.unix_millis(F.col(time_col))
    pane = (time - F.pmod(time, F.lit(spec.pane_ms))).alias("pane")
    panes = summary.groupBy("recordId", pane).agg(*[make(column).alias(name) for name, make, column, _ in _PARTS])
    panes = panes.withColumn("block", F.col("pane") - F.pmod("pane", F.lit(spec.size_ms)))

    def totals(order: Column) -> list[Column]:
        so_far = Window.partitionBy("recordId", "block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return [merge(name).over(so_far).alias(name) for name, _, _, merge in _PARTS]

    def steps(first: Column, last: Column, step: int) -> Column:
        """The multiples of ``step`` after ``first`` and up to ``last``."""
        low, high = first - F.pmod(first, F.lit(step)) + step, last - F.pmod(last, F.lit(step))
        return F.explode(F.when(low <= high, F.sequence(low, high, F.lit(step))))

    names, size = [name for name, *_ in _PARTS], spec.size_ms
    block_end = F.col("block") + size
    if spec.kind == "cumulate":
        following = F.lead("pane").over(Window.partitionBy("recordId", "block").orderBy("pane"))
        ended = panes.select("recordId", "pane", "block", following.alias("next"), *totals(F.col("pane")))
        ends = steps(F.col("pane"), F.coalesce("next", block_end), spec.step_ms).alias("end")
        merged = ended.select("recordId", F.col("block").alias("start"), ends, *names)
    else:
        by_time = Window.partitionBy("recordId").orderBy("pane")
        near = panes.withColumns({"before": F.lag("pane").over(by_time), "next": F.lead("pane").over(by_time)})
        first = near.select("recordId", "pane", "block", "before", *totals(F.desc("pane")))
        last = near.select("recordId", "pane", "block", "next", *totals(F.col("pane")))
        # A window is made where its first pane lies, and once more where its last one does.
        low = F.col("pane") - size
        first = first.select("*", steps(F.greatest("before", low), F.col("pane"), spec.slide_ms).alias("start"))
        last = last.select("*", steps(low, F.least("pane", F.col("next") - size), spec.slide_ms).alias("start"))
        # The end of a block counts if the window starts inside that block, the start of one if the window does not.
        parts = first.where(F.col("start") > F.col("block")).unionByName(last.where(F.col("start") <= F.col("block")), allowMissingColumns=True)
        merged = parts.groupBy("recordId", "start").agg(*[merge(name).alias(name) for name, _, _, merge in _PARTS])
        merged = merged.withColumn("end", F.col("start") + size)
    return merged.select(
        "recordId",
        F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis("end").alias("window_end"),
        F.try_divide("sumBid", "countBid").alias("avgTobBid"),
        F.try_divide("sumAsk", "countAsk").alias("avgTobAsk"),
        *names[4:],
    )


def lag_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-instrument count and approximate median and 99th percentile of ``time - arrivalTime`` (seconds).

    ``percentile_approx`` keeps a mergeable sketch per task, so the shuffle carries sketches rather than rows;
    with the default accuracy the rank error is at most rows / 10,000.
    """
    lag = (F.col("time") - F.col("arrivalTime")).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return (
        quotes.select("recordId", lag)
        .groupBy("recordId")
        .agg(F.count("lag").alias("rows"), q.alias("_q"))
        .select("recordId", "rows", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p99"))
    )
