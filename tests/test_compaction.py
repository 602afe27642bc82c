"""Compacted upsert logs: the current table stays the same, and reading it costs the keys and the latest changes."""

from __future__ import annotations

import os
import random
import shutil

from pyspark.sql import functions as F

from tidewater.plans import syslog as log_plans
from tidewater.session import child_names
from tidewater.sinks import compaction, upserts
from tidewater.streaming import syslog as log_streams
from tests.compare import assert_same_rows, spark_rows
from tests.test_streams import split_topic

SCHEMA = "k string, v long, gone boolean"


def publish(spark, topic, rows, batch_id):
    upserts.publish_upserts(spark.createDataFrame(rows, SCHEMA), topic, ["k"], batch_id, ["v"], "gone")


def table(spark, topic):
    return dict(upserts.read_upsert_table(spark, topic, ["k"], ["v"]).collect())


def test_reading_costs_a_base_and_the_batches_after_it(spark, scratch_dir):
    topic, rng, expected = f"{scratch_dir}/topic", random.Random(2), {}
    merges = compaction.Compaction(topic, merge_every=3)
    for batch_id in range(14):
        rows = [(k, rng.randrange(100), rng.random() < 0.3) for k in rng.sample("abcdefgh", 3)] if batch_id != 5 else []
        publish(spark, topic, rows, batch_id)
        expected |= {k: v for k, v, gone in rows if not gone}
        expected = {k: v for k, v in expected.items() if (k, True) not in {(r[0], r[2]) for r in rows}}
        merges.after_batch(spark, batch_id)
        assert table(spark, topic) == expected
        files = upserts.recent_messages(spark, topic).inputFiles()
        read = {f.rsplit("/", 2)[-2] for f in files}
        assert len(read) <= 3
    # All messages are still there for readers of the whole topic, and old bases are gone.
    assert upserts.read_messages(spark, topic).select("offset").distinct().count() == 13
    assert len(child_names(spark, f"{topic}/_base")) == 3


def test_a_merge_that_was_cut_off_is_ignored_and_a_batch_can_run_again(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    merges = compaction.Compaction(topic, merge_every=2)
    for batch_id, v in enumerate([1, 2, 3, 4]):
        publish(spark, topic, [("a", v, False), (f"k{batch_id}", v, False)], batch_id)
        merges.after_batch(spark, batch_id)
    newest = max(child_names(spark, f"{topic}/_base"), key=lambda name: int(name.split("_")[0]))
    os.remove(f"{topic}/_base/{newest}/_SUCCESS")
    assert table(spark, topic) == {"a": 4, "k0": 1, "k1": 2, "k2": 3, "k3": 4}
    # The last batch runs again in a new run of the job, which sees the table as it was before that batch.
    before = upserts.current_values(upserts.recent_messages(spark, topic, before=3))
    assert {r.key.k: r.value.v for r in before.collect()} == {"a": 3, "k0": 1, "k1": 2, "k2": 3}
    publish(spark, topic, [("a", 4, False), ("k3", 4, False)], 3)
    compaction.Compaction(topic, merge_every=2).after_batch(spark, 3)
    assert table(spark, topic) == {"a": 4, "k0": 1, "k1": 2, "k2": 3, "k3": 4}


def test_last_seen_join_over_many_micro_batches(spark, sf0001, scratch_dir):
    topic, out = f"{scratch_dir}/topic", f"{scratch_dir}/out"
    os.makedirs(topic)
    changes = split_topic(sf0001, "ip_changes", topic, 1)
    assert len(changes) == 1
    # All host rows arrive first, so each log meets the last one of its address, whatever micro-batch it comes in.
    log_streams.run_stateful_enrichment(spark, topic, out, restarts=0, merge_every=2)
    staging = f"{scratch_dir}/staging"
    os.makedirs(staging)
    for path in split_topic(sf0001, "syslog_raw", staging, 5):
        shutil.copy(path, topic)
    rows = log_streams.run_stateful_enrichment(spark, topic, out, merge_every=2, max_files_per_trigger=1)
    hosts = log_plans.iptable.ip_changes_normalize(spark, sf0001).where("op = 'u'")
    last = hosts.groupBy("ip_address").agg(F.max_by("hostname", F.struct("change_ts", "lsn")).alias("hostname"))
    logs = log_plans.decoded_logs(spark, sf0001, strict=True, columns=log_plans.LOG_FIELDS)
    expected = log_plans.enrich.join_snapshot(logs, last, log_plans.enrich.TYPED_NAMES)
    assert_same_rows(spark_rows(rows), spark_rows(expected))
    assert child_names(spark, f"{out}/last_seen/_base")
