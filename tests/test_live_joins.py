"""Live jobs that revise their results, against the batch jobs over everything that has arrived so far."""

from __future__ import annotations

import os
import random
import shutil

import pytest

from tidewater import schemas
from tidewater.operators import enrich
from tidewater.plans import iptable
from tidewater.plans import syslog as log_plans
from tidewater.sources import jdbc, tables
from tidewater.streaming import seen
from tidewater.streaming import syslog as log_streams
from tests.compare import assert_same_rows, spark_rows
from tests.test_streams import split_topic


@pytest.mark.parametrize("log_order,change_order", [((0, 1, 2), (2, 1, 0)), ((2, 0, 1), (0, 2, 1))])
def test_delta_join_is_right_after_every_micro_batch(spark, sf0001, scratch_dir, log_order, change_order):
    topic, staging, out = (f"{scratch_dir}/{name}" for name in ("topic", "staging", "out"))
    os.makedirs(topic)
    os.makedirs(staging)
    logs, changes = split_topic(sf0001, "syslog_raw", staging, 3), split_topic(sf0001, "ip_changes", staging, 3)
    for log_file, change_file in zip(log_order, change_order):
        shutil.copy(logs[log_file], topic)
        shutil.copy(changes[change_file], topic)
        folder = log_streams.run_delta_join(spark, topic, out, restarts=0, merge_every=2)
        arrived = lambda name, schema: spark.read.schema(schema).parquet(*[f"{topic}/{f}" for f in os.listdir(topic) if f.startswith(name)])
        messages = log_plans.decoded(log_plans.classify(tables.dedupe_messages(arrived("syslog_raw", schemas.SYSLOG_RAW))))
        hosts = iptable.current_table(iptable.normalize_changes(arrived("ip_changes", schemas.IP_CHANGES)))
        assert_same_rows(spark_rows(log_streams.applied_changes(spark.read.parquet(folder))), spark_rows(enrich.join_current(messages, hosts)))
    # A segment that is delivered again under another name changes nothing.
    before = spark_rows(log_streams.applied_changes(spark.read.parquet(folder)))
    shutil.copy(logs[0], f"{topic}/syslog_raw-again.parquet")
    log_streams.run_delta_join(spark, topic, out, restarts=0, merge_every=2)
    assert spark_rows(log_streams.applied_changes(spark.read.parquet(folder))) == before
    # A retraction takes back exactly what was inserted before.
    net = spark.read.parquet(folder).groupBy(*schemas.MESSAGE_ID, "ip_address_m", "hostname_m").sum("change").collect()
    assert {r[-1] for r in net} <= {0, 1}


def test_seen_messages_are_told_apart_for_good(spark, scratch_dir):
    rng = random.Random(9)
    job, known = seen.SeenMessages(f"{scratch_dir}/seen", merge_every=3), set()
    batches = [[(rng.randrange(2), rng.choice([0, 5, 32_767, 32_768, 32_769, 70_000, 2**40]) + rng.randrange(4)) for _ in range(30)] for _ in range(7)]
    for batch_id, ids in enumerate(batches):
        rows = spark.createDataFrame([(p, o, "x") for p, o in ids], "src_partition int, src_offset long, payload string")
        for _ in range(2):
            # A micro-batch that runs again gets the same messages.
            new = [(r.src_partition, r.src_offset) for r in job.new_messages(rows, batch_id).collect()]
            assert sorted(new) == sorted(set(ids) - known)
        known |= set(ids)


def test_a_block_without_gaps_is_stored_without_its_bitmap(spark, scratch_dir):
    folder = f"{scratch_dir}/seen"
    job = seen.SeenMessages(folder)
    rows = lambda start, end: spark.range(start, end).selectExpr("0 AS src_partition", "id AS src_offset")
    # Bitmaps reach from 1 to 32,768 and so on.
    assert job.new_messages(rows(1, 20_001), 0).count() == 20_000
    assert job.new_messages(rows(10_001, 70_001), 1).count() == 50_000
    assert job.new_messages(rows(1, 70_011), 2).count() == 10
    stored = seen.upserts.current_values(seen.upserts.recent_messages(spark, folder)).select("key.block", "value.*").orderBy("block").collect()
    assert [(r.full, r.bits is None) for r in stored] == [(True, True), (True, True), (False, False)]


def test_a_callers_statement_over_the_live_topic(spark, sf0001, scratch_dir):
    topic = f"{scratch_dir}/topic"
    os.makedirs(topic)
    split_topic(sf0001, "syslog_raw", topic, 3)
    shutil.copy(os.path.join(sf0001, "ip_hosts.parquet"), topic)
    statement = """SELECT k.message_timestamp, k.hostname, k.app, k.ip_address, m.ip_address AS ip_address0, m.hostname AS hostname0
                   FROM syslog_raw AS k JOIN iptable AS m ON k.ip_address = m.ip_address"""
    rows = log_streams.syslog_sql_live(spark, topic, statement, f"{scratch_dir}/out", "append", max_files_per_trigger=1)
    expected = log_plans.syslog_enrich_typed(spark, sf0001).drop(*schemas.MESSAGE_ID)
    assert_same_rows(spark_rows(rows), spark_rows(expected))
    counts = log_streams.syslog_sql_live(spark, topic, out=f"{scratch_dir}/counts", max_files_per_trigger=1)
    assert sum(r.logs for r in counts.collect()) == expected.count()


def change(lsn, op, ip, host):
    return (lsn, op, ip, host, None, None, None)


def test_chunks_of_a_moving_table_and_its_changes_give_the_current_table(spark, scratch_dir):
    """A made-up table that changes between and during the reads of its chunks."""
    log = [change(1, "u", "a", "a1"), change(2, "u", "b", "b1"), change(3, "u", "c", "c1"), change(4, "u", "b", "b2"), change(5, "d", "a", None),
           change(6, "u", "d", "d1"), change(7, "d", "c", None), change(8, "u", "c", "c2"), change(9, "u", "e", "e1"), change(9, "d", "b", None)]
    normalized = spark.createDataFrame(log, "lsn long, op string, ip_address string, hostname string, spi string, network string, region string")
    clock = iter([3, 5, 8])
    table_at = lambda lsn: iptable.current_table(normalized.where(f"lsn <= {lsn}")).drop("lsn")
    # Each chunk is read one change later than its position says, as the table moves meanwhile.
    reads = iter([4, 6, 9])
    stopped = []

    def read_chunk(predicate):
        if len(stopped) == 0 and predicate.startswith("ip_address >= 'c'"):
            stopped.append(True)
            raise RuntimeError("the database went away")
        return table_at(next(reads)).where(predicate)

    predicates = jdbc.chunk_predicates("ip_address", ["b", "c"])[:3]
    with pytest.raises(RuntimeError):
        jdbc.read_moving_table(spark, read_chunk, lambda: next(clock), predicates, f"{scratch_dir}/chunks")
    clock = iter([8])
    snapshot = jdbc.read_moving_table(spark, read_chunk, lambda: next(clock), predicates, f"{scratch_dir}/chunks")
    merged = iptable.merge_snapshot(snapshot, normalized)
    assert {tuple(r)[:2] for r in merged.collect()} == {("c", "c2"), ("d", "d1"), ("e", "e1")}
    assert {r.ip_address: r.origin for r in merged.collect()} == {"c": "snapshot", "d": "snapshot", "e": "change"}


def test_a_busy_address_spreads_over_tasks_and_keeps_its_pairs(spark):
    logs = spark.range(200).selectExpr("0 AS src_partition", "id AS src_offset", "if(id % 4 = 0, null, 'a') AS ip_address", "id AS n")
    hosts = spark.createDataFrame([("a", "h1"), ("a", "h1"), ("a", "h2"), (None, "x")], "ip_address string, hostname string")
    rows = log_streams.join_spread(logs, hosts).withColumn("task", log_streams.F.spark_partition_id()).collect()
    assert sorted((r.n, r._h_hostname) for r in rows) == sorted((n, h) for n in range(200) if n % 4 for h in ("h1", "h1", "h2"))
