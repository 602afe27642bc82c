"""Continuous jobs over topics split into several files: stopped mid-way, restarted from the checkpoint,
with a redelivered file, they end with the batch result."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.plans import quotes as quote_plans
from tidewater.plans import iptable
from tidewater.plans import syslog as log_plans
from tidewater.sinks import topics, upserts
from tidewater.streaming import quotes as quote_streams
from tidewater.streaming import syslog as log_streams
from tests.compare import assert_same_rows, spark_rows


def split_topic(src_dir: str, name: str, dst_dir: str, parts: int) -> list[str]:
    """Copy a stored table into ``parts`` files named like a topic's segments; returns the file paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_quote_chain_survives_a_mid_way_stop_and_a_redelivery(spark, sf0001, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    files = split_topic(sf0001, "quotes_raw", staging, 4)
    out = os.path.join(scratch_dir, "out")
    # First run sees half of the topic, then stops.
    for f in files[:2]:
        shutil.copy(f, topic)
    quote_streams.run_enrichment(spark, topic, sf0001, out, max_files_per_trigger=1, restarts=0)
    # The rest arrives, plus a redelivered segment under a new file name; the job resumes from its checkpoint.
    for f in files[2:]:
        shutil.copy(f, topic)
    shutil.copy(files[0], os.path.join(topic, "quotes_raw-redelivered.parquet"))
    enriched = quote_streams.run_enrichment(spark, topic, sf0001, out, max_files_per_trigger=1, restarts=1)
    assert_same_rows(spark_rows(spark.read.parquet(enriched)), spark_rows(quote_plans.enriched_quotes(spark, sf0001)))

    summary = quote_streams.run_summary(spark, enriched, out, max_files_per_trigger=1)
    assert_same_rows(spark_rows(spark.read.parquet(summary)), spark_rows(quote_plans.summary_rows(spark, sf0001)))

    stats_topic = quote_streams.run_statistics(spark, summary, out, max_files_per_trigger=2)
    final = upserts.read_upsert_table(spark, stats_topic, ["recordId"], quote_plans.schemas.STATISTICS_MEASURES)
    assert_same_rows(spark_rows(final), spark_rows(quote_plans.quote_statistics(spark, sf0001)))
    # Every micro-batch published at most one upsert per instrument.
    messages = upserts.read_messages(spark, stats_topic)
    assert messages.groupBy("key", "offset").count().where("count > 1").count() == 0

    windows_topic = quote_streams.run_window_statistics(spark, summary, out, max_files_per_trigger=2)
    per_window = upserts.read_upsert_table(spark, windows_topic, ["recordId", "window_start", "window_end"],
                                           quote_plans.schemas.STATISTICS_MEASURES)
    assert_same_rows(spark_rows(per_window), spark_rows(quote_plans.quote_window_stats_hop(spark, sf0001)))


@pytest.mark.parametrize("first_logs,first_changes", [(1, 3), (3, 1)])
def test_change_aware_stream_in_any_interleaving(spark, sf001, scratch_dir, first_logs, first_changes):
    topic = os.path.join(scratch_dir, "topic")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    logs = split_topic(sf001, "syslog_raw", staging, 4)
    changes = split_topic(sf001, "ip_changes", staging, 4)
    out = os.path.join(scratch_dir, "out")
    for f in logs[:first_logs] + changes[:first_changes]:
        shutil.copy(f, topic)
    log_streams.run_cdc_enrichment(spark, topic, out, restarts=0)
    for f in logs[first_logs:] + changes[first_changes:]:
        shutil.copy(f, topic)
    topic_dir = log_streams.run_cdc_enrichment(spark, topic, out, restarts=1)
    final = topics.read_json_upsert_table(spark, topic_dir, log_plans.schemas.ENRICHED_LOG_SQL)
    assert_same_rows(spark_rows(final), spark_rows(log_plans.syslog_enrich_cdc(spark, sf001)))


def test_latency_quantiles_are_within_rank_tolerance(spark, sf001):
    got = {r["recordId"]: r for r in quote_plans.quote_latency_quantiles(spark, sf001).collect()}
    lags: dict[int, list[int]] = {}
    for r in quote_plans.enriched_quotes(spark, sf001).select("recordId", "time", "arrivalTime").collect():
        lags.setdefault(r["recordId"], []).append(r["time"] - r["arrivalTime"])
    assert set(got) == set(lags)
    for rid, values in lags.items():
        values.sort()
        n = len(values)
        assert got[rid]["rows"] == n
        for q, col in ((0.5, "lag_p50"), (0.99, "lag_p99")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[rid][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_providers_match_first_appearance_order(spark, sf0001):
    plain = {(r["src_partition"], r["src_offset"]): r for r in quote_plans.summary_rows(spark, sf0001).collect()}
    distinct = quote_plans.quote_summary_distinct_providers(spark, sf0001).collect()
    assert len(distinct) == len(plain)

    def first_appearance(values):
        seen, out = set(), []
        for v in values:
            if v not in seen:
                seen.add(v)
                out.append(v)
        return out

    for r in distinct:
        base = plain[(r["src_partition"], r["src_offset"])]
        assert r["uniqueBidProviders"] == first_appearance(base["uniqueBidProviders"])
        assert r["uniqueAskProviders"] == first_appearance(base["uniqueAskProviders"])
        assert r["sumAllBidSizes"] == base["sumAllBidSizes"]


def _stage(src_dir: str, scratch_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    topic = os.path.join(scratch_dir, "topic")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic, exist_ok=True)
    os.makedirs(staging, exist_ok=True)
    return topic, split_topic(src_dir, name, staging, parts)


def test_preloaded_stream_matches_logs_that_came_before_their_host_rows(spark, sf001, scratch_dir):
    topic, logs = _stage(sf001, scratch_dir, "syslog_raw", 3)
    _, hosts = _stage(sf001, scratch_dir, "ip_hosts", 2)
    out = os.path.join(scratch_dir, "out")
    for f in logs:
        shutil.copy(f, topic)
    first = log_streams.syslog_enrich_preloaded_stream(spark, topic, out)
    assert first.count() == 0  # no host row has arrived yet
    for f in hosts:
        shutil.copy(f, topic)
    shutil.copy(logs[1], os.path.join(topic, "syslog_raw-redelivered.parquet"))
    final = log_streams.syslog_enrich_preloaded_stream(spark, topic, out)
    assert_same_rows(spark_rows(final), spark_rows(log_plans.syslog_enrich_sql(spark, sf001)))


def test_snapshot_and_relay_streams_resume_without_loss_or_repeats(spark, sf001, scratch_dir):
    topic, logs = _stage(sf001, scratch_dir, "syslog_raw", 3)
    shutil.copy(os.path.join(sf001, "ip_hosts.parquet"), topic)
    out_sql, out_relay = os.path.join(scratch_dir, "sql"), os.path.join(scratch_dir, "relay")
    shutil.copy(logs[0], topic)
    log_streams.syslog_enrich_sql_stream(spark, topic, out_sql)
    log_streams.topic_relay_stream(spark, topic, out_relay)
    for f in logs[1:]:
        shutil.copy(f, topic)
    shutil.copy(logs[0], os.path.join(topic, "syslog_raw-redelivered.parquet"))
    enriched = log_streams.syslog_enrich_sql_stream(spark, topic, out_sql)
    assert_same_rows(spark_rows(enriched), spark_rows(log_plans.syslog_enrich_sql(spark, sf001)))
    relayed = log_streams.topic_relay_stream(spark, topic, out_relay)
    assert_same_rows(spark_rows(relayed), spark_rows(log_plans.topic_relay(spark, sf001)))


def test_watermarked_windows_are_closed_once_and_equal_the_batch_windows(spark, sf0001, scratch_dir):
    closed = quote_streams.quote_window_stats_watermarked(spark, sf0001, os.path.join(scratch_dir, "wm"))
    rows = spark_rows(closed)
    assert sum(rows.values()) > 0
    keys = [(r[0], r[1], r[2]) for r in rows]
    assert len(keys) == len(set(keys))
    batch = spark_rows(quote_plans.quote_window_stats_hop(spark, sf0001))
    assert not (rows - batch)


def test_fused_statistics_streams_survive_a_mid_way_stop(spark, sf0001, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(topic)
    os.makedirs(staging)
    files = split_topic(sf0001, "quotes_raw", staging, 3)
    out = os.path.join(scratch_dir, "out")
    shutil.copy(files[0], topic)
    quote_streams.run_statistics_from_topic(spark, topic, sf0001, out, restarts=0)
    quote_streams.run_window_statistics_from_topic(spark, topic, sf0001, out, restarts=0)
    for f in files[1:]:
        shutil.copy(f, topic)
    shutil.copy(files[0], os.path.join(topic, "quotes_raw-redelivered.parquet"))
    stats = quote_streams.run_statistics_from_topic(spark, topic, sf0001, out)
    final = upserts.read_upsert_table(spark, stats, ["recordId"], quote_plans.schemas.STATISTICS_MEASURES)
    assert_same_rows(spark_rows(final), spark_rows(quote_plans.quote_statistics(spark, sf0001)))
    per_window = quote_streams.run_window_statistics_from_topic(spark, topic, sf0001, out)
    table = upserts.read_upsert_table(spark, per_window, ["recordId", "window_start", "window_end"],
                                      quote_plans.schemas.STATISTICS_MEASURES)
    assert_same_rows(spark_rows(table), spark_rows(quote_plans.quote_window_stats_hop(spark, sf0001)))


def test_streams_over_an_empty_topic_give_empty_tables(spark, sf0001, scratch_dir):
    topic = os.path.join(scratch_dir, "empty_topic")
    os.makedirs(topic)
    out = os.path.join(scratch_dir, "out")
    stats = quote_streams.run_statistics_from_topic(spark, topic, sf0001, out)
    assert upserts.read_upsert_table(spark, stats, ["recordId"], quote_plans.schemas.STATISTICS_MEASURES).count() == 0
    cdc = log_streams.run_cdc_enrichment(spark, topic, out)
    assert topics.read_json_upsert_table(spark, cdc, log_plans.schemas.ENRICHED_LOG_SQL).count() == 0


def test_change_aware_stream_revises_deletes_and_reinserts(spark, scratch_dir):
    import datetime as dt

    import pyarrow as pa

    from tidewater import schemas

    def at(seconds):
        return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)

    topic = os.path.join(scratch_dir, "topic")
    os.makedirs(topic)
    # Made-up log messages and host changes for one address, in the order L1, A, L2, B, L3.
    logs = pa.table({
        "src_partition": pa.array([0, 0, 0], pa.int32()),
        "src_offset": pa.array([1, 2, 3], pa.int64()),
        "msg_ts": pa.array([at(1), at(3), at(5)], pa.timestamp("us", tz="UTC")),
        "msg_key": pa.array([None, None, None], pa.string()),
        "payload": pa.array([f'{{"hostname": "L{i}", "app": "a", "ip_address": "10.0.0.1"}}' for i in (1, 2, 3)]),
    })
    pq.write_table(logs, os.path.join(topic, "syslog_raw-0.parquet"))
    row = pa.struct([(c, pa.string()) for c in schemas.IP_FIELDS])

    def host(name):
        return {"ip_address": "10.0.0.1", "hostname": name, "spi": None, "network": None, "region": None}

    def changes(name, rows):
        pq.write_table(pa.table({
            "lsn": pa.array([r[0] for r in rows], pa.int64()),
            "op": pa.array([r[1] for r in rows]),
            "change_ts": pa.array([at(r[2]) for r in rows], pa.timestamp("us", tz="UTC")),
            "before": pa.array([r[3] for r in rows], row),
            "after": pa.array([r[4] for r in rows], row),
        }), os.path.join(topic, name))

    out = os.path.join(scratch_dir, "out")

    def final():
        t = log_streams.run_cdc_enrichment(spark, topic, out, restarts=0)
        return [(r["hostname"], r["hostname_m"]) for r in
                topics.read_json_upsert_table(spark, t, schemas.ENRICHED_LOG_SQL).collect()]

    changes("ip_changes-0.parquet", [(1, "c", 2, None, host("A")), (2, "u", 4, host("A"), host("B"))])
    assert final() == [("L3", "B")]
    changes("ip_changes-1.parquet", [(3, "d", 6, host("B"), None)])
    assert final() == []
    changes("ip_changes-2.parquet", [(4, "c", 7, None, host("C"))])
    assert final() == [("L3", "C")]
    # A stale redelivery of the delete changes nothing.
    changes("ip_changes-3.parquet", [(3, "d", 6, host("B"), None)])
    assert final() == [("L3", "C")]


def test_typed_stream_resumes_without_loss_or_repeats(spark, sf001, scratch_dir):
    topic, logs = _stage(sf001, scratch_dir, "syslog_raw", 2)
    shutil.copy(os.path.join(sf001, "ip_hosts.parquet"), topic)
    out = os.path.join(scratch_dir, "typed")
    shutil.copy(logs[0], topic)
    log_streams.syslog_enrich_typed_stream(spark, topic, out)
    shutil.copy(logs[1], topic)
    shutil.copy(logs[0], os.path.join(topic, "syslog_raw-redelivered.parquet"))
    typed = log_streams.syslog_enrich_typed_stream(spark, topic, out)
    assert_same_rows(spark_rows(typed), spark_rows(log_plans.syslog_enrich_typed(spark, sf001)))


def test_later_logs_take_the_last_host_row_of_earlier_micro_batches(spark, sf001, scratch_dir):
    topic, logs = _stage(sf001, scratch_dir, "syslog_raw", 2)
    shutil.copy(os.path.join(sf001, "ip_changes.parquet"), topic)
    out = os.path.join(scratch_dir, "last-seen")
    shutil.copy(logs[0], topic)
    first = {(r.src_partition, r.src_offset) for r in log_streams.syslog_enrich_stateful_stream(spark, topic, out).collect()}
    shutil.copy(logs[1], topic)
    later = [r for r in log_streams.syslog_enrich_stateful_stream(spark, topic, out).collect() if (r.src_partition, r.src_offset) not in first]
    upserts = iptable.ip_changes_normalize(spark, sf001).where("op = 'u'")
    last = {r.ip_address: r.name for r in upserts.groupBy("ip_address").agg(F.max_by("hostname", F.struct("change_ts", "lsn")).alias("name")).collect()}
    assert later and all(r.hostname0 == last[r.ip_address] for r in later)


@pytest.mark.parametrize("job", [
    log_streams.syslog_enrich_sql_stream, log_streams.syslog_enrich_stateful_stream, log_streams.topic_relay_stream,
    log_streams.syslog_enrich_cdc_stream, quote_streams.quote_summary_stream, quote_streams.quote_statistics_stream,
    quote_streams.quote_window_stats_watermarked,
])
def test_a_topic_without_messages_gives_an_empty_table(spark, sf0001, scratch_dir, job):
    for name in ("symbols", "ip_hosts", "ip_changes"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    for topic in ("quotes_raw", "syslog_raw"):
        os.mkdir(f"{scratch_dir}/{topic}.parquet")
    assert job(spark, scratch_dir).count() == 0
