"""Physical plan checks: pruned scans, pushed filters, checked broadcasts, no Python in the quote path."""

from __future__ import annotations

import pytest

from tidewater.plans import quotes, syslog


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [quotes.quote_statistics_hop, quotes.quote_window_stats_cumulate,
                                 quotes.enriched_quotes, quotes.summary_rows])
def test_quote_plans_stay_in_the_jvm_and_broadcast_symbols(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_statistics_scan_reads_only_needed_columns_with_pushed_filters(spark, sf0001):
    plan = physical_plan(quotes.quote_statistics_hop(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "quotes_raw" in line)
    assert "bid0AgeOffsetMsecs" not in scan and "bid1Price" not in scan and "Ccy" not in scan
    assert "PushedFilters: [IsNotNull(bid0Price), Not(EqualTo(bid0Price,0.0))" in scan


def test_running_statistics_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = physical_plan(quotes.quote_statistics_cumulate(spark, sf0001))
    assert "partial_sum" in plan and "partial_max" in plan
    assert "Generate" not in plan and "Expand" not in plan


def test_log_decoding_uses_no_python(spark, sf0001):
    plan = physical_plan(syslog.enriched_sql(spark, sf0001))
    assert "from_json" in plan and "Python" not in plan


def test_copies_of_one_message_collapse_before_the_shuffle(spark, sf0001):
    from tidewater.sources import tables

    plan = physical_plan(tables.dedupe_messages(tables.read_quotes_raw(spark, sf0001)))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(src_partition" in line)
    # A partial group limit below the exchange keeps one row per message id in each task, so even a message
    # repeated across a third of the input reaches the shuffle at most once per task.
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_a_hot_group_of_copies_is_reduced_to_one_row(spark):
    from tidewater.sources import tables

    rows = [(0, 7, 1.0)] * 5000 + [(0, i, float(i)) for i in range(100)]  # one message replayed 5,000 times
    df = spark.createDataFrame(rows, "src_partition int, src_offset long, v double").repartition(8)
    once = tables.dedupe_messages(df)
    assert once.count() == 100
    assert once.where("src_offset = 7").count() == 1
