"""Running user code once per message, on the executors.

``for_each_record`` hands Arrow batches of messages to a user function as pandas frames, inside
``mapInPandas``, so the code runs where the data is, in parallel, and never on the Spark driver. The default
function renders each message as one ``key: value`` line, the way a console consumer prints it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code inside the tasks that run it, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = "source string, src_partition int, src_offset bigint, key string, value string"
RESULT_SCHEMA = "source string, src_partition int, src_offset bigint, line string"


def render_line(messages: pd.DataFrame) -> pd.DataFrame:
    """Default per-record code: one printable line per message."""
    keys = messages["key"].fillna("null")
    return pd.DataFrame(
        {
            "source": messages["source"],
            "src_partition": messages["src_partition"],
            "src_offset": messages["src_offset"],
            "line": keys + ": " + messages["value"].fillna("null"),
        }
    )


def for_each_record(messages: DataFrame, process: Callable[[pd.DataFrame], pd.DataFrame] = render_line,
                    schema: str = RESULT_SCHEMA) -> DataFrame:
    """Apply ``process`` to every message, batch by batch, on the executors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield process(batch)

    return messages.mapInPandas(run, schema)


def for_each_record_stream(stream: DataFrame, handle: Callable, checkpoint: str):
    """The streaming form: ``handle(row)`` runs for every row of every micro-batch on the executors."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreach(handle)
