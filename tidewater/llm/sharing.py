"""Values that every task needs, sent to each executor once."""

from __future__ import annotations

from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast value that brings the code of its class along, so executors need not have it installed."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self.sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(self) -> Any:
        return cloudpickle.loads(self.sent.value)
