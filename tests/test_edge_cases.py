"""Small hand-built cases for the semantics that the stored tables rarely or never exercise."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.functions import book, json_codec
from tidewater.operators import aggregates, enrich, quotes, windows
from tidewater.plans import iptable
from tidewater.plans import syslog as log_plans
from tidewater.sinks import upserts
from tidewater.sources import jdbc

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


# ---- windows -----------------------------------------------------------------------------------------
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("recordId", T.IntegerType()),
        T.StructField("tobBid", T.DoubleType()),
        T.StructField("tobAsk", T.DoubleType()),
        T.StructField("sumAllBidSizes", T.IntegerType()),
        T.StructField("sumAllAskSizes", T.IntegerType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)


@pytest.fixture()
def three_rows(spark):
    rows = [(1, 10.0, 1.0, 1, 1, _at(1)), (1, 40.0, 1.0, 1, 1, _at(6)), (1, 100.0, 1.0, 1, 1, _at(10))]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


@pytest.mark.parametrize(
    "spec,expected_windows,expected_avg",
    [
        (windows.TUMBLE_10S, [[(0, 10)], [(0, 10)], [(10, 20)]], 50.0),
        (windows.HOP_10S_EVERY_5S, [[(-5, 5), (0, 10)], [(0, 10), (5, 15)], [(5, 15), (10, 20)]], 50.0),
        (windows.GAPPED_5S_EVERY_10S, [[(0, 5)], [], [(10, 15)]], 55.0),
        (windows.CUMULATE_5S_TO_10S, [[(0, 5), (0, 10)], [(0, 10)], [(10, 15), (10, 20)]], 52.0),
    ],
)
def test_window_assignment_and_running_mean(three_rows, spec, expected_windows, expected_avg):
    assigned = spec.assign(three_rows, "msg_ts").collect()
    got = {}
    for r in assigned:
        key = r["msg_ts"].timestamp()
        got.setdefault(key, []).append((int(r["window_start"].timestamp()), int(r["window_end"].timestamp())))
    for seconds, want in zip((1, 6, 10), expected_windows):
        assert sorted(got.get(float(seconds), [])) == want
    running = aggregates.running_statistics(three_rows, spec).collect()
    assert len(running) == 1 and running[0]["avgTobBid"] == pytest.approx(expected_avg)
    expanded = aggregates.running_statistics_expanded(three_rows, spec).collect()
    assert expanded[0]["avgTobBid"] == pytest.approx(expected_avg)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-50_000, max_value=200_000), min_size=1, max_size=20))
def test_window_weight_equals_number_of_assigned_windows(spark, millis):
    df = spark.createDataFrame([(i, _at(m / 1000)) for i, m in enumerate(millis)], "i int, msg_ts timestamp")
    for spec in (windows.TUMBLE_10S, windows.HOP_10S_EVERY_5S, windows.GAPPED_5S_EVERY_10S,
                 windows.CUMULATE_5S_TO_10S, windows.hop(size_ms=7_000, slide_ms=3_000)):
        counts = {r["i"]: r["n"] for r in spec.assign(df, "msg_ts").groupBy("i").count().withColumnRenamed("count", "n").collect()}
        weights = {r["i"]: r["w"] for r in df.select("i", spec.weight("msg_ts").alias("w")).collect()}
        for i in range(len(millis)):
            assert weights[i] == counts.get(i, 0), (spec, millis[i])


def test_window_specs_reject_bad_arguments():
    with pytest.raises(ValueError):
        windows.cumulate(size_ms=10_000, step_ms=3_000)
    with pytest.raises(ValueError):
        windows.WindowSpec("slide", 1000)


# ---- cleaning and summary ----------------------------------------------------------------------------
def test_cleaning_rule_and_reasons(spark):
    nan = float("nan")
    rows = [(1.0, 2.0), (5.0, 2.0), (-1.0, 2.0), (nan, 2.0), (0.0, 2.0), (1.0, 0.0), (None, 2.0), (1.0, None),
            (-0.0, 2.0), (None, None), (0.0, None)]
    df = spark.createDataFrame([(i, b, a) for i, (b, a) in enumerate(rows)], "i int, bid0Price double, ask0Price double")
    kept = {r["i"] for r in quotes.clean_quotes(df).collect()}
    assert kept == {0, 1, 2, 3}
    reasons = {r["i"]: r["reason"] for r in quotes.rejected_quotes(df).collect()}
    assert reasons == {4: "bid_zero", 5: "ask_zero", 6: "bid_null", 7: "ask_null", 8: "bid_zero", 9: "bid_null",
                       10: "bid_zero"}


def _book(spark, providers, sizes):
    row = {f"bid{i}DataSource": p for i, p in enumerate(providers)}
    row.update({f"bid{i}Size": s for i, s in enumerate(sizes)})
    schema = T.StructType([T.StructField(k, T.IntegerType()) for k in row])
    return spark.createDataFrame([tuple(row.values())], schema)


def test_provider_lists_and_depth_totals(spark):
    df = _book(spark, [3, 3, None, 1, 3], [1, 2, 3, 4, 5])
    r = df.select(book.provider_array("bid").alias("a"), book.provider_array("bid", distinct=True).alias("d"),
                  book.depth_total("bid").alias("s")).collect()[0]
    assert r["a"] == [3, 3, None, 1, 3]
    assert r["d"] == [3, None, 1]
    assert r["s"] == 15
    assert _book(spark, [1] * 5, [1, 2, None, 4, 5]).select(book.depth_total("bid")).collect()[0][0] is None
    with pytest.raises(Exception, match="out of INT range"):
        _book(spark, [1] * 5, [2147483647, 1, 0, 0, 0]).select(book.depth_total("bid")).collect()


def test_statistics_nan_and_nulls(spark):
    nan = float("nan")
    rows = [(1, nan, 5.0, None, 3, _at(1)), (1, 2.0, None, 7, None, _at(2)), (2, None, None, None, None, _at(3))]
    df = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    got = {r["recordId"]: r for r in aggregates.running_statistics(df, windows.TUMBLE_10S).collect()}
    assert math.isnan(got[1]["avgTobBid"]) and math.isnan(got[1]["maxTobBid"])
    assert got[1]["minTobAsk"] == 5.0 and got[1]["maxSumBidAmount"] == 7 and got[1]["minSumAskAmount"] == 3
    assert got[2]["avgTobBid"] is None and got[2]["maxSumAskAmount"] is None


# ---- enrichment joins --------------------------------------------------------------------------------
LOG_SCHEMA = "src_partition int, src_offset bigint, msg_ts timestamp, message_timestamp string, hostname string, app string, ip_address string"
HOST_SCHEMA = "lsn bigint, change_ts timestamp, op string, ip_address string, hostname string, spi string, network string, region string"


def _logs(spark, times):
    return spark.createDataFrame(
        [(0, i, _at(t), f"m{i}", f"L{i}", "app", "10.0.0.1") for i, t in enumerate(times, start=1)], LOG_SCHEMA
    )


def _hosts(spark, rows):
    return spark.createDataFrame(
        [(lsn, _at(t), op, "10.0.0.1", name, None, None, None) for lsn, t, op, name in rows], HOST_SCHEMA
    )


def test_snapshot_join_multiplies_and_last_seen_join_drops_early_logs(spark):
    logs = _logs(spark, [1, 3, 5])  # L1, L2, L3 arrive around host rows A (t=2) and B (t=4)
    hosts = _hosts(spark, [(1, 2, "u", "A"), (2, 4, "u", "B")])
    snap = enrich.join_snapshot(logs, hosts.select(*schemas.IP_FIELDS))
    assert snap.count() == 6
    seen = {(r["hostname"], r["hostname0"]) for r in enrich.join_last_seen(logs, hosts).collect()}
    assert seen == {("L2", "A"), ("L3", "B")}


def test_last_seen_ties_put_host_rows_first_and_order_them_by_lsn(spark):
    logs = _logs(spark, [2])
    hosts = _hosts(spark, [(7, 2, "u", "late-lsn"), (3, 2, "u", "early-lsn")])
    got = [r["hostname0"] for r in enrich.join_last_seen(logs, hosts, bucket_seconds=1).collect()]
    assert got == ["late-lsn"]


def test_change_aware_join_revises_and_deletes(spark):
    logs = _logs(spark, [1, 3, 5])
    updated = iptable.current_table(_hosts(spark, [(1, 2, "u", "A"), (2, 4, "u", "B")]))
    joined = enrich.join_current(logs, updated)
    assert {(r["hostname"], r["hostname_m"]) for r in joined.collect()} == {("L1", "B"), ("L2", "B"), ("L3", "B")}
    latest = enrich.latest_log_per_address(logs)
    assert [(r["hostname"], r["hostname_m"]) for r in enrich.join_current(latest, updated, keep=()).collect()] == [("L3", "B")]
    deleted = iptable.current_table(_hosts(spark, [(1, 2, "u", "A"), (2, 4, "u", "B"), (3, 6, "d", None)]))
    assert deleted.count() == 0
    # A host row inserted after the delete pairs with the latest log, though no new log arrived.
    reinserted = iptable.current_table(
        _hosts(spark, [(1, 2, "u", "A"), (2, 4, "u", "B"), (3, 6, "d", None), (4, 7, "u", "C")]))
    assert [(r["hostname"], r["hostname_m"]) for r in enrich.join_current(latest, reinserted, keep=()).collect()] == [("L3", "C")]
    # A late, lower-lsn change never overrides a higher one.
    stale = iptable.current_table(_hosts(spark, [(5, 2, "u", "new"), (4, 9, "u", "stale")]))
    assert [r["hostname"] for r in stale.collect()] == ["new"]


def test_change_normalization(spark):
    row = "struct<ip_address: string, hostname: string, spi: string, network: string, region: string>"
    schema = f"lsn bigint, op string, change_ts timestamp, before {row}, after {row}"
    a = ("1.1.1.1", "a", None, None, None)
    b = ("2.2.2.2", "b", None, None, None)
    changes = spark.createDataFrame(
        [(1, "r", _at(1), None, a), (1, "r", _at(1), None, a), (2, "u", _at(2), a, b), (3, "d", _at(3), b, None),
         (4, "c", _at(4), None, (None, "x", None, None, None)), (5, "u", _at(5), b, b)],
        schema,
    )
    got = sorted((r["lsn"], r["op"], r["ip_address"], r["hostname"]) for r in iptable.normalize_changes(changes).collect())
    assert got == [(1, "u", "1.1.1.1", "a"), (2, "d", "1.1.1.1", None), (2, "u", "2.2.2.2", "b"),
                   (3, "d", "2.2.2.2", None), (5, "u", "2.2.2.2", "b")]


# ---- upsert logs -------------------------------------------------------------------------------------
def test_upsert_log_latest_wins_and_tombstones_delete(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    for batch_id, (k, v) in enumerate([("k1", "a"), ("k2", "b"), ("k1", "c"), ("k2", None)]):
        df = spark.createDataFrame([(k, v, v is None)], "k string, v string, gone boolean")
        upserts.publish_upserts(df, topic, ["k"], batch_id, value_columns=["v"], tombstone="gone")
    # Replaying a batch overwrites it instead of adding a second copy.
    upserts.publish_upserts(spark.createDataFrame([("k1", "c", False)], "k string, v string, gone boolean"),
                            topic, ["k"], 2, value_columns=["v"], tombstone="gone")
    current = upserts.read_upsert_table(spark, topic, ["k"], ["v"]).collect()
    assert [(r["k"], r["v"]) for r in current] == [("k1", "c")]


# ---- JSON payloads -----------------------------------------------------------------------------------
# Made-up payloads for the test, covering each way a log message can fail or vary.
PAYLOADS = [
    (0, '{"message_timestamp": "t", "hostname": "h", "app": "a", "id": 7, "ip_address": "1.2.3.4", "description": "d"}'),
    (1, '{"ID": "42", "hostname": "caf\\u00e9"}'),
    (2, '{"id": "4x"}'),
    (3, '{"id": 2147483648}'),
    (4, '{"hostname": "a", "hostname": "b", "severity": "info"}'),
    (5, "{bad"),
    (6, ""),
    (7, "   "),
    (8, None),
    (9, '["a", "b"]'),
    (10, "<13>Mar  2 13:30:02 host app: text"),
    (11, ' {"hostname": null, "app": true, "ip_address": 12} '),
    (12, '{"id": 42.0}'),
]


def _payloads(spark):
    return spark.createDataFrame([(0, i, _at(i), None, p) for i, p in PAYLOADS], schemas.SYSLOG_RAW)


def test_lenient_decoding_and_quarantine(spark):
    classified = log_plans.classify(_payloads(spark))
    reasons = {r["src_offset"]: r["reason"] for r in log_plans.quarantined(classified).collect()}
    assert reasons == {5: "malformed", 6: "empty", 7: "empty", 8: "null", 9: "not_object", 10: "malformed"}
    rows = {r["src_offset"]: r for r in log_plans.decoded(classified).collect()}
    assert set(rows) | set(reasons) == {i for i, _ in PAYLOADS} and not set(rows) & set(reasons)
    assert rows[0]["id"] == 7 and rows[0]["ip_address"] == "1.2.3.4"
    assert rows[1]["id"] == 42 and rows[1]["hostname"] == "café"
    assert rows[2]["id"] is None and rows[3]["id"] is None and rows[12]["id"] is None
    assert rows[4]["hostname"] == "b"
    assert rows[11]["hostname"] is None and rows[11]["app"] == "true" and rows[11]["ip_address"] == "12"


def test_strict_decoding_rejects_unknown_fields_and_bad_ids(spark):
    classified = log_plans.classify(_payloads(spark), strict=True)
    accepted = {r["src_offset"] for r in log_plans.decoded(classified).collect()}
    assert accepted == {0, 11}
    reasons = {r["src_offset"]: r["reason"] for r in log_plans.quarantined(classified).collect()}
    assert reasons[1] == "unknown_field" and reasons[4] == "unknown_field"
    assert reasons[2] == "bad_id" and reasons[3] == "bad_id" and reasons[12] == "bad_id"


def test_json_encoding_writes_nulls_and_round_trips(spark):
    df = spark.createDataFrame([("t", None, "a\"pp", "κόσμε")], "a string, b string, c string, d string")
    value = df.select(json_codec.encode_json(["a", "b", "c", "d"]).alias("v")).collect()[0]["v"]
    assert '"b":null' in value
    back = spark.createDataFrame([(value,)], "v string").select(F.from_json("v", "a string, b string, c string, d string").alias("j")).collect()[0]["j"]
    assert tuple(back) == ("t", None, "a\"pp", "κόσμε")


# ---- snapshots and loads -----------------------------------------------------------------------------
def test_chunk_predicates_cover_every_row_once(spark):
    rows = [("10.0.0.1",), ("10.0.0.1",), (None,), ("fd00::1",), ("10.0.0.9",), ("",), ("ZZZ",), (None,)]
    df = spark.createDataFrame(rows, "ip_address string")
    df.createOrReplaceTempView("chunk_source")
    preds = jdbc.chunk_predicates("ip_address", ["10.0.0.5", "10.0.0.1", "b"])
    total = 0
    for p in preds:
        total += spark.sql(f"SELECT * FROM chunk_source WHERE {p}").count()
    assert total == len(rows)
    assert sorted(map(repr, jdbc.chunk_by_key(df, "ip_address", 3).collect())) == sorted(map(repr, df.collect()))


def test_symbols_load_quarantines_long_rows_and_checks_keys(spark, scratch_dir):
    from tidewater.plans.symbols import load_symbols

    df = spark.createDataFrame([(1, "ABCDE", "ok"), (2, "ABCDEF", "too long symbol"), (3, "X", "n" * 256),
                                (4, None, None)], "key int, symbol string, name string")
    loaded = load_symbols(df, out=f"{scratch_dir}/s")
    assert sorted(r["key"] for r in loaded.collect()) == [1, 4]
    quarantined = spark.read.parquet(f"{scratch_dir}/s/quarantine")
    assert sorted(r["key"] for r in quarantined.collect()) == [2, 3]
    dup = spark.createDataFrame([(1, "A", "a"), (1, "B", "b")], "key int, symbol string, name string")
    with pytest.raises(ValueError):
        load_symbols(dup, out=f"{scratch_dir}/d")


def test_last_seen_across_many_buckets_matches_a_brute_force(spark):
    import random

    rng = random.Random(7)
    host_rows = [(lsn, rng.uniform(0, 600), "u", f"h{lsn}") for lsn in range(1, 60)]
    log_times = [rng.uniform(-10, 700) for _ in range(300)]
    logs = _logs(spark, log_times)
    got = {r["src_offset"]: r["hostname0"] for r in
           enrich.join_last_seen(logs, _hosts(spark, host_rows), bucket_seconds=7)
           .select("src_offset", "hostname0").collect()}
    hosts = sorted(((_at(t), lsn, name) for lsn, t, _, name in host_rows))
    want = {}
    for i, t in enumerate(log_times, start=1):
        before = [h for h in hosts if h[0] <= _at(t)]
        if before:
            want[i] = before[-1][2]
    assert got == want


def test_a_payload_is_one_json_object_and_nothing_else(spark):
    from tidewater.plans.syslog import classify, decoded

    # Payloads made up for this test.
    cases = {
        '{"hostname":"a"}': None,
        ' \n{"hostname":"a"}\t': None,
        '{"hostname":"a"}{"hostname":"b"}': "malformed",
        '{"hostname":"a"},{"hostname":"b"}': "malformed",
        '{"hostname":"a"} junk }': "malformed",
        '{"hostname":"a"': "malformed",
        "12": "not_object",
        "[1]": "not_object",
        '[{"a":1,"a":2}]': "not_object",
        "12 34": "malformed",
        "[1] tail": "malformed",
        "plain words": "malformed",
        " ": "empty",
        "": "empty",
        None: "null",
    }
    rows = [(0, i, payload) for i, payload in enumerate(cases)]
    raw = spark.createDataFrame(rows, "src_partition int, src_offset long, payload string")
    got = {r["payload"]: r["reason"] for r in classify(raw).collect()}
    assert got == cases
    ids = spark.createDataFrame(
        [(0, 0, '{"id":"0000000000000000000000007"}'), (0, 1, '{"id":"5\\n"}'), (0, 2, '{"ID":8}')],
        "src_partition int, src_offset long, payload string",
    ).selectExpr("*", "current_timestamp() as msg_ts")
    assert {r["src_offset"]: r["id"] for r in decoded(classify(ids)).collect()} == {0: 7, 1: None, 2: 8}


def test_a_host_row_valid_for_a_year_is_not_copied(spark):
    hosts = _hosts(spark, [(1, 0.0, "u", "first"), (2, 31_536_000.0, "u", "second")])
    joined = enrich.join_last_seen(_logs(spark, [5.0, 31_535_999.0, 31_536_001.0]), hosts)
    assert "Generate" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {r["src_offset"]: r["hostname0"] for r in joined.collect()} == {1: "first", 2: "first", 3: "second"}


def test_a_busy_address_of_a_micro_batch_spreads_over_tasks_and_keeps_its_last_host(spark):
    from tidewater.streaming.syslog import join_micro_batch

    # Logs and host rows of one address, out of order, made up for this test.
    order = [(37 * k) % 60 for k in range(60)]
    logs = _logs(spark, [60.0 * t + 30 for t in order])
    hosts = _hosts(spark, [(2**53 + t, 60.0 * t, "u", f"h{t}") for t in order if t >= 10])
    address = hosts.first()["ip_address"]
    seen = spark.createDataFrame([(address, "older", 0), (address, "old", 1)], "ip_address string, hostname string, batch_id long")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = join_micro_batch(logs, hosts, seen).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert {r["src_offset"]: r["hostname0"] for r in rows} == {k + 1: f"h{t}" if t >= 10 else "old" for k, t in enumerate(order)}
    assert len({r["task"] for r in rows}) > 1


def test_neighbouring_log_positions_above_2_to_the_53_are_told_apart(spark):
    from tidewater.streaming.syslog import latest_pairs

    changes = _hosts(spark, [(2**53, 0.0, "u", "older"), (2**53 + 1, 1.0, "u", "newer")])
    known = latest_pairs(_logs(spark, [2.0]), changes.where(f"lsn = {2**53 + 1}"), latest_pairs_of_nothing(spark))
    row = latest_pairs(_logs(spark, [1.0]), changes, known.select("ip_address", "log", "host")).first()
    assert (row.host.lsn, row.host.hostname) == (2**53 + 1, "newer")
    assert row.log == known.first().log


def latest_pairs_of_nothing(spark):
    log = "struct<msg_ts: timestamp, src_partition: int, src_offset: bigint, message_timestamp: string, hostname: string, app: string>"
    return spark.createDataFrame([], f"ip_address string, log {log}, host struct<lsn: bigint, op: string, hostname: string>")
