"""Laws the jobs promise: partitions of their input, exact round trips and failure on broken records."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import aggregates, windows
from tidewater.plans import quotes, syslog
from tests.compare import assert_same_rows, spark_rows


def test_clean_and_rejected_messages_partition_all_messages(spark, sf001):
    rejected = quotes.quote_clean_rejects(spark, sf001).select("src_partition", "src_offset")
    landed = quotes.landed_quotes(spark, sf001)
    clean = landed.where("bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0")
    assert rejected.count() + clean.count() == landed.count()
    assert rejected.join(clean, ["src_partition", "src_offset"]).count() == 0


def test_unknown_instruments_and_enrichment_add_up_to_clean_messages(spark, sf001):
    unknown = quotes.quote_unknown_instruments(spark, sf001).agg(F.sum("messages")).collect()[0][0] or 0
    enriched = quotes.enriched_quotes(spark, sf001).count()
    clean = quotes.landed_quotes(spark, sf001).where(
        "bid0Price IS NOT NULL AND bid0Price <> 0 AND ask0Price IS NOT NULL AND ask0Price <> 0").count()
    assert unknown + enriched == clean


def test_decoded_and_quarantined_logs_partition_all_messages(spark, odd):
    decoded = syslog.decoded_logs(spark, odd).select("src_partition", "src_offset")
    dead = syslog.syslog_quarantine(spark, odd).select("src_partition", "src_offset")
    total = syslog.messages(spark, odd).count()
    assert decoded.count() + dead.count() == total
    assert decoded.join(dead, ["src_partition", "src_offset"]).count() == 0
    typed = syslog.decoded_logs(spark, odd, strict=True)
    assert typed.exceptAll(syslog.decoded_logs(spark, odd)).count() == 0


def test_relay_values_decode_back_to_the_typed_records(spark, sf001):
    relayed = syslog.topic_relay(spark, sf001)
    assert relayed.where(F.col("key").isNotNull()).count() == 0
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SYSLOG_RECORD.fields)
    back = relayed.select("src_partition", "src_offset", F.from_json("value", schema).alias("v")).select(
        "src_partition", "src_offset", "v.*")
    typed = syslog.decoded_logs(spark, sf001, strict=True).drop("msg_ts")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
    assert relayed.where(F.col("value").contains('"id":null')).count() == typed.where("id IS NULL").count()


def test_encoded_enriched_logs_parse_back_exactly(spark, sf001):
    encoded = syslog.syslog_encode_json(spark, sf001)
    schema = ", ".join(f"`{c}` string" for c in schemas.ENRICHED_LOG_SQL)
    back = encoded.select("src_partition", "src_offset", F.from_json("value", schema).alias("v")).select(
        "src_partition", "src_offset", "v.*")
    rows = syslog.enriched_sql(spark, sf001)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert encoded.where(~F.col("value").contains('"hostname_m":')).count() == 0


def test_landing_fails_on_a_missing_required_field(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "quotes_raw.parquet"))
    column = table.column("time").to_pylist()
    column[3] = None  # a message without its quote time, made up for this test
    broken = table.set_column(table.schema.get_field_index("time"), "time", pa.array(column, pa.int64()))
    pq.write_table(broken, os.path.join(scratch_dir, "quotes_raw.parquet"))
    with pytest.raises(Exception, match="required field is missing"):
        quotes.quote_ingest_raw(spark, scratch_dir, out=os.path.join(scratch_dir, "out"))


def test_de_duplication_keeps_one_row_per_message(spark, odd):
    from tidewater.sources import tables

    raw = tables.read_quotes_raw(spark, odd)
    once = tables.dedupe_messages(raw)
    assert once.count() == raw.select("src_partition", "src_offset").distinct().count()
    got = sorted(tuple(r) for r in once.select("src_partition", "src_offset", "recordId", "bid0Price").collect())
    assert len(got) == len(set((g[0], g[1]) for g in got))
    assert raw.count() > once.count()


def test_user_code_runs_once_per_decoded_message(spark, sf0001):
    from tidewater.plans import records

    lines = records.describe_messages(spark, sf0001)
    per_source = {r["source"]: r["n"] for r in lines.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert per_source["syslog"] == syslog.decoded_logs(spark, sf0001).count()
    assert per_source["quotes"] == quotes.landed_quotes(spark, sf0001).count()
    assert lines.select("source", "src_partition", "src_offset").distinct().count() == lines.count()
    sample = lines.where("source = 'quotes'").first()
    assert sample["line"].split(": ", 1)[1].startswith('{"recordId":')


def test_processing_time_windows_count_only_rows_read_in_their_first_half(spark, sf0001):
    summary = quotes.summary_rows(spark, sf0001)
    early = F.pmod("src_offset", F.lit(2)) == 0
    clocked = summary.withColumn("proc_ts", F.timestamp_millis(F.when(early, 1_700_000_001_000).otherwise(1_700_000_006_000)))
    got = spark_rows_of(aggregates.running_statistics(clocked, windows.GAPPED_5S_EVERY_10S, "proc_ts"))
    assert got and got == spark_rows_of(aggregates.running_statistics(summary.where(early), windows.TUMBLE_10S, "msg_ts"))


def test_processing_time_is_the_clock_when_the_row_is_read(spark):
    before = time.time() * 1000
    rows = windows.with_processing_time(spark.range(0, 3_000_000, 1, 1), "proc_ts").agg(
        F.min(F.unix_millis("proc_ts")), F.max(F.unix_millis("proc_ts"))
    ).first()
    assert before - 1 <= rows[0] < rows[1] <= time.time() * 1000 + 1


def test_processing_time_job_runs_on_known_instruments(spark, sf0001):
    known = quotes.summary_rows(spark, sf0001).select("recordId")
    assert quotes.quote_statistics_proctime(spark, sf0001).join(known, "recordId", "left_anti").count() == 0


def test_live_keyed_state_join_equals_the_batch_as_of_join_in_one_micro_batch(spark, sf001):
    from tidewater.streaming import syslog as log_streams

    live = log_streams.syslog_enrich_stateful_stream(spark, sf001)
    batch = syslog.syslog_enrich_stateful(spark, sf001)
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0


def spark_rows_of(df):
    from tests.compare import spark_rows

    return spark_rows(df)


@pytest.mark.parametrize("spec", [
    windows.hop(size_ms=10_000, slide_ms=5_000), windows.hop(size_ms=7_000, slide_ms=3_000), windows.hop(size_ms=6_000, slide_ms=2_000),
    windows.cumulate(size_ms=12_000, step_ms=3_000), windows.cumulate(size_ms=5_000, step_ms=1_000),
])
def test_panes_equal_rows_copied_into_their_windows(spark, spec):
    rng = random.Random(7)
    values = [None, 1.0, 2.5, -0.5, float("nan")]
    # Times on both sides of the epoch, with gaps longer than a window; values with nulls and NaN.
    rows = [
        (rng.randrange(3), 1000 * rng.choice([-40, 0, 9, 100]) + rng.randrange(30_000), rng.choice(values), rng.choice(values[:4]), rng.choice([None, 5]), 7)
        for _ in range(400)
    ]
    rows = [(k, t, *rest) for k, t, *rest in rows] + [(9, 500, None, None, None, None)]
    summary = spark.createDataFrame(rows, "recordId int, t long, tobBid double, tobAsk double, sumAllBidSizes int, sumAllAskSizes int")
    summary = summary.withColumn("msg_ts", F.timestamp_millis("t"))
    assert_same_rows(spark_rows(aggregates.window_statistics(summary, spec)), spark_rows(aggregates.window_statistics_expanded(summary, spec)))


def test_a_long_window_with_a_short_slide_copies_no_row(spark, sf0001):
    summary = quotes.summary_rows(spark, sf0001).select("recordId", "msg_ts", "tobBid", "tobAsk", "sumAllBidSizes", "sumAllAskSizes")
    hour = windows.hop(size_ms=3_600_000, slide_ms=60_000)
    by_panes = aggregates.window_statistics(summary, hour)
    assert_same_rows(spark_rows(by_panes), spark_rows(aggregates.window_statistics_expanded(summary, hour)))


def test_the_topic_is_sorted_into_accepted_and_rejected_messages_in_one_pass(spark, odd, tmp_path):
    accepted = syslog.syslog_ingest(spark, odd, str(tmp_path / "messages"))
    assert_same_rows(spark_rows(syslog.quarantine(spark, str(tmp_path / "messages"))), spark_rows(syslog.syslog_quarantine(spark, odd)))
    assert_same_rows(spark_rows(accepted), spark_rows(syslog.decoded_logs(spark, odd)))
