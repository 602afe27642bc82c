"""Market reports and address history: reference SQL over the same tables, and groups cut into small buckets."""

from __future__ import annotations

import importlib.resources as resources

import pytest

from tidewater.plans import iptable, market
from tidewater.sources import tables
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows


def expected(tables_dir: str, name: str):
    return duck_rows(duckdb_over(tables_dir), resources.files("tidewater.plans").joinpath(f"{name}.sql").read_text())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["instrument_liquidity", "instrument_volatility", "provider_scorecard"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    rows = expected(tables_dir, name)
    assert rows
    assert_same_rows(spark_rows(getattr(market, name)(spark, tables_dir)), rows)


def test_spread_does_not_depend_on_the_bucket_width(spark, sf0001):
    rows = tables.dedupe_messages(market._priced(market._known_quotes(spark, sf0001, ["msg_ts"])))
    for seconds in (1, 100_000):
        assert_same_rows(spark_rows(market.spread_over_time(rows, seconds)), expected(sf0001, "instrument_liquidity"))


def test_open_versions_are_the_current_table(spark, odd):
    history = iptable.ip_table_history(spark, odd).where("to_lsn is null").selectExpr("ip_address", "hostname", "from_lsn")
    current = iptable.ip_table_current(spark, odd).select("ip_address", "hostname", "lsn")
    assert_same_rows(spark_rows(history), spark_rows(current))
