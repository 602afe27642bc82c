"""Keyed state for callers' own functions: one stream mapped with state, or two streams that share it.

A function gets the state of a key (None at first) and one row, and returns the new state and the rows to put out. The
state lives in the state store, survives restarts and can start from a stored table. Needs the RocksDB state store and,
on all machines, the protobuf package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

# Ship this module's code inside the tasks that run it, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Step = Callable[[Any, Row], tuple[Any, Iterable[tuple]]]


class _KeyedSteps(StatefulProcessor):
    """Feeds a key's rows to the function of the side they come from."""

    def __init__(self, steps: dict[str, Step], state: StructType, output: StructType, sort_by: Callable[[Row], Any] | None) -> None:
        self.steps, self.schema, self.output, self.sort_by = steps, state, output, sort_by

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("state", self.schema)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        # Structs inside a row arrive as dictionaries.
        named = Row(*self.schema.names)
        before = state = named(*self.stored.get()) if self.stored.exists() else None
        sides = ((side, Row(**row[side])) for row in rows for side in self.steps if row[side] is not None)
        if self.sort_by is not None:
            sides = sorted(sides, key=lambda item: self.sort_by(item[1]))
        for side, row in sides:
            state, results = self.steps[side](state, row)
            state = None if state is None else named(*state)
            yield from (Row(**dict(zip(self.output.names, result))) for result in results)
        if state is None and before is not None:
            self.stored.clear()
        elif state is not None and state != before:
            self.stored.update(tuple(state))

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        self.stored.update(tuple(initialState["state"][name] for name in self.schema.names))

    def close(self) -> None:
        pass


def co_process(left: DataFrame, right: DataFrame, key: str, on_left: Step, on_right: Step, state: str, output: str,
               initial: DataFrame | None = None, sort_by: Callable[[Row], Any] | None = None) -> DataFrame:
    """Two streams connected by a key they both have: each row goes to its side's function with the key's shared state.

    ``state`` and ``output`` are the columns of the state and of the result, as in ``"lsn long, hostname string"``. The
    functions return the new state as a tuple in that order, or None to drop it. ``initial`` seeds the state of its keys
    when the job first starts; it has ``key`` and the state's columns, each key once. Rows with a null key are left out.

    Rows of one key come in any order within a micro-batch. ``sort_by`` puts them in order, left before right where it
    gives equal values; it holds the key's rows of a micro-batch in memory, so bound the trigger where a key is busy.
    """
    side = lambda rows, name: rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.struct("*").alias(name))
    both = side(left, "left").unionByName(side(right, "right"), allowMissingColumns=True).select("key", "left", "right")
    return _run(both, {"left": on_left, "right": on_right}, key, state, output, initial, sort_by)


def keyed_map(rows: DataFrame, key: str, step: Step, state: str, output: str, initial: DataFrame | None = None,
              sort_by: Callable[[Row], Any] | None = None) -> DataFrame:
    """One stream whose rows go to a function with the state of their key; see ``co_process``."""
    side = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.struct("*").alias("row"))
    return _run(side, {"row": step}, key, state, output, initial, sort_by)


def _run(rows: DataFrame, steps: dict[str, Step], key: str, state: str, output: str, initial: DataFrame | None,
         sort_by: Callable[[Row], Any] | None) -> DataFrame:
    schema = StructType.fromDDL(state)
    seed = None
    if initial is not None:
        seed = initial.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.struct(*schema.names).alias("state")).groupBy("key")
    result = StructType.fromDDL(output)
    return rows.groupBy("key").transformWithState(_KeyedSteps(steps, schema, result, sort_by), result, "append", "none", seed)
