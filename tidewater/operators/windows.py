"""Time windows: tumbling, hopping (overlapping or gapped) and cumulating.

Windows are half-open ``[start, end)`` and aligned to the epoch. A window spec can either assign windows
(one output row per row and window, for per-window results) or tell how many windows each row falls in (its
weight, for the running results that pool all windows of a key). The weight lets a running aggregate skip
the row expansion while counting each row exactly as often as the expanded form would.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _floor_div(a: Column, b: int) -> Column:
    """Integer floor division by a positive constant, exact for negative values too (the dividend is first
    made a multiple of ``b``, so the quotient is exact)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


@dataclass(frozen=True)
class WindowSpec:
    """A window family over a time column; sizes in milliseconds.

    kind is ``tumble`` (size), ``hop`` (size, slide; slide may exceed size, which leaves gaps) or
    ``cumulate`` (size, step: windows sharing a start and growing by ``step`` up to ``size``).
    """

    kind: str
    size_ms: int
    slide_ms: int | None = None
    step_ms: int | None = None

    def __post_init__(self) -> None:
        if self.size_ms <= 0:
            raise ValueError("window size must be positive")
        if self.kind == "hop" and (self.slide_ms is None or self.slide_ms <= 0):
            raise ValueError("a hop window needs a positive slide")
        if self.kind == "cumulate":
            if self.step_ms is None or self.step_ms <= 0 or self.size_ms % self.step_ms != 0:
                raise ValueError("a cumulate window needs a positive step that divides the size")
        if self.kind not in ("tumble", "hop", "cumulate"):
            raise ValueError(f"unknown window kind {self.kind!r}")

    @property
    def pane_ms(self) -> int | None:
        """The widest stretch of time that no window's start or end cuts; None if no two windows overlap."""
        if self.kind == "cumulate" and self.step_ms < self.size_ms:
            return self.step_ms
        if self.kind == "hop" and self.slide_ms < self.size_ms:
            return math.gcd(self.size_ms, self.slide_ms)
        return None

    # ---- row expansion -------------------------------------------------------------------------------
    def assign(self, df: DataFrame, time_col: str = "msg_ts") -> DataFrame:
        """Add ``window_start`` and ``window_end`` (timestamps), one row per row and window it falls in."""
        t = F.unix_millis(F.col(time_col))
        if self.kind == "tumble" or (self.kind == "hop" and self.slide_ms == self.size_ms):
            w = F.window(F.col(time_col), f"{self.size_ms} milliseconds")
            return df.withColumn("_w", w).select(
                *df.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
            )
        if self.kind == "hop" and self.slide_ms < self.size_ms:
            # Overlapping hops: Spark's own window expansion, size first, then slide.
            w = F.window(F.col(time_col), f"{self.size_ms} milliseconds", f"{self.slide_ms} milliseconds")
            return df.withColumn("_w", w).select(
                *df.columns, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
            )
        if self.kind == "hop":
            # Gapped hops (slide > size): at most one window per row, starting at the slide boundary.
            start = t - F.pmod(t, F.lit(self.slide_ms))
            return (
                df.where(t - start < F.lit(self.size_ms))
                .withColumn("window_start", F.timestamp_millis(start))
                .withColumn("window_end", F.timestamp_millis(start + F.lit(self.size_ms)))
            )
        # Cumulating: every window shares the start of the enclosing size-long window; the ends run from
        # the first step boundary after the row up to the full size.
        start = t - F.pmod(t, F.lit(self.size_ms))
        first_end = t - F.pmod(t, F.lit(self.step_ms)) + F.lit(self.step_ms)
        ends = F.sequence(first_end, start + F.lit(self.size_ms), F.lit(self.step_ms))
        return (
            df.withColumn("_start", start)
            .withColumn("_end", F.explode(ends))
            .withColumn("window_start", F.timestamp_millis(F.col("_start")))
            .withColumn("window_end", F.timestamp_millis(F.col("_end")))
            .drop("_start", "_end")
        )

    # ---- weights -------------------------------------------------------------------------------------
    def weight(self, time_col: str = "msg_ts") -> Column:
        """How many windows of this spec hold the row (0 for a row in a gap)."""
        t = F.unix_millis(F.col(time_col))
        if self.kind == "tumble":
            return F.lit(1).cast("bigint")
        if self.kind == "hop":
            # Windows [k*slide, k*slide + size) with t inside: k*slide in (t - size, t].
            return _floor_div(t, self.slide_ms) - _floor_div(t - F.lit(self.size_ms), self.slide_ms)
        # Cumulate: one window per remaining step boundary in the enclosing window.
        offset = F.pmod(t, F.lit(self.size_ms))
        return F.lit(self.size_ms // self.step_ms).cast("bigint") - _floor_div(offset, self.step_ms)


def tumble(size_ms: int) -> WindowSpec:
    return WindowSpec("tumble", size_ms)


def hop(*, size_ms: int, slide_ms: int) -> WindowSpec:
    """Hop window; keyword-only so size and slide cannot be swapped by position."""
    return WindowSpec("hop", size_ms, slide_ms=slide_ms)


def cumulate(*, size_ms: int, step_ms: int) -> WindowSpec:
    return WindowSpec("cumulate", size_ms, step_ms=step_ms)


# The window families the statistics jobs use.
TUMBLE_10S = tumble(10_000)
HOP_10S_EVERY_5S = hop(size_ms=10_000, slide_ms=5_000)
GAPPED_5S_EVERY_10S = hop(size_ms=5_000, slide_ms=10_000)
CUMULATE_5S_TO_10S = cumulate(size_ms=10_000, step_ms=5_000)


def with_processing_time(df: DataFrame, name: str = "proc_ts") -> DataFrame:
    """Add the wall-clock time at which a task reads the row; rows read later get later times."""
    clock = F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return df.withColumn(name, F.timestamp_millis(clock.cast("bigint")))
