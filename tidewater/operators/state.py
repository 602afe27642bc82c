"""Keyed latest-row state, as a batch aggregate.

Keeping "the last row per key" is the batch form of a keyed state that each new row overwrites. ``max_by``
is a partial aggregate, so even a key updated very often costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: str | list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (a column or a list of tie-breaking columns)."""
    order_cols = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    order_expr = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_expr).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest]).select(*df.columns)
