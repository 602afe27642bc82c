"""Compaction of upsert logs, so that reading the current table costs its keys and the latest changes.

A live job adds a folder of changes with every micro-batch. From time to time all of them are merged into a base
table: the latest message of each key, without deleted keys. A reader takes the newest base and the batches after it.

Bases lie in ``<topic>/_base``, which plain readers of the topic skip. Each attempt to write one has a name of its own
and counts only once it is complete, so a job that stops in the middle of a merge loses nothing: until a later merge
succeeds, readers use the base before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater.session import remove
from tidewater.sinks import upserts

MERGE_EVERY = 20


class Compaction:
    """Merges one topic's batches while a live job runs. Call ``after_batch`` when a micro-batch has been published."""

    def __init__(self, topic: str, merge_every: int = MERGE_EVERY) -> None:
        self.topic, self.merge_every = topic.rstrip("/"), merge_every
        self.made: dict[int, str] = {}

    def after_batch(self, spark: SparkSession, batch_id: int) -> None:
        """Merge if it is time to. Bases that this run made are removed once three newer ones stand."""
        if (batch_id + 1) % self.merge_every or batch_id in self.made:
            return
        latest = upserts.latest_messages(upserts.recent_messages(spark, self.topic, batch_id + 1))
        path = f"{self.topic}/_base/{batch_id}_{uuid.uuid4().hex[:12]}"
        latest.where(F.col("value").isNotNull()).write.parquet(path)
        self.made[batch_id] = path
        # A batch that runs again after a restart needs the base before it, and readers may still be at the last one.
        for old in sorted(self.made)[:-3]:
            remove(spark, self.made.pop(old))
