"""Column expressions over one order-book snapshot: cleaning predicates, provider lists and depth totals.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import DEPTH

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def price_present(column: str) -> Column:
    """A usable level-0 price: not null and not zero. -0.0 equals zero; NaN and negative prices pass."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(0.0))


def is_clean() -> Column:
    """The cleaning rule: both best prices present. Deeper levels are not checked."""
    return price_present("bid0Price") & price_present("ask0Price")


def reject_reason() -> Column:
    """Why a snapshot fails cleaning, the first rule that applies; null for a clean snapshot."""
    return (
        F.when(F.col("bid0Price").isNull(), F.lit("bid_null"))
        .when(F.col("bid0Price") == F.lit(0.0), F.lit("bid_zero"))
        .when(F.col("ask0Price").isNull(), F.lit("ask_null"))
        .when(F.col("ask0Price") == F.lit(0.0), F.lit("ask_zero"))
    )


def provider_array(side: str, depth: int = DEPTH, distinct: bool = False) -> Column:
    """The side's providers in level order. Duplicates and nulls are kept unless ``distinct``, which keeps
    the first appearance of each value and at most one null."""
    arr = F.array(*[F.col(f"{side}{i}DataSource") for i in range(depth)])
    return F.array_distinct(arr) if distinct else arr


def depth_total(side: str, depth: int = DEPTH) -> Column:
    """Sum of the side's level sizes as INT; null when any size is null.

    The sum is taken in 64 bits and a result outside the INT range fails the job, whatever the session's
    ANSI setting: a total never wraps.
    """
    total = F.col(f"{side}0Size").cast("bigint")
    for i in range(1, depth):
        total = total + F.col(f"{side}{i}Size").cast("bigint")
    return (
        F.when(total.isNull(), F.lit(None).cast("int"))
        .when(total.between(INT_MIN, INT_MAX), total.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{side} size total out of INT range: "), total.cast("string"))))
        .cast("int")
    )
