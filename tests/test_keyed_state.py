"""Callers' functions over keyed state: a last-seen join and a change-aware join, seeded from a snapshot and restarted."""

from __future__ import annotations

from tidewater.streaming import keyed, runner

LOGS = "ip string, t long, log string"
HOSTS = "ip string, t long, host string"


def write(spark, folder, number, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={number}")


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def run(spark, rows, out):
    """One run of a live job over what is there, and all that it has put out so far."""
    runner.run_available(runner.append_files(rows, f"{out}/rows", f"{out}/checkpoint"))
    return {tuple(r) for r in spark.read.parquet(f"{out}/rows").collect()}


def test_last_seen_join(spark, scratch_dir):
    """Each log takes the last host before it; the first hosts come from a snapshot."""

    def on_host(state, row):
        return (row.host,), []

    def on_log(state, row):
        return state, [(row.log, state.host)] if state else []

    logs, hosts = f"{scratch_dir}/logs", f"{scratch_dir}/hosts"
    snapshot = spark.createDataFrame([("a", "a0"), (None, "x")], "ip string, host string")

    def joined():
        return keyed.co_process(
            stream(spark, hosts, HOSTS), stream(spark, logs, LOGS), "ip", on_host, on_log,
            "host string", "log string, host string", snapshot, sort_by=lambda row: row.t,
        )

    write(spark, logs, 0, [("a", 1, "l1"), ("a", 5, "l5"), ("b", 1, "lost"), (None, 1, "no address")], LOGS)
    write(spark, hosts, 0, [("a", 5, "a5"), ("b", 2, "b2")], HOSTS)
    assert run(spark, joined(), scratch_dir) == {("l1", "a0"), ("l5", "a5")}
    write(spark, logs, 1, [("a", 9, "l9"), ("b", 9, "l9b")], LOGS)
    assert run(spark, joined(), scratch_dir) == {("l1", "a0"), ("l5", "a5"), ("l9", "a5"), ("l9b", "b2")}


def test_change_aware_join(spark, scratch_dir):
    """The latest log and the latest host of an address, put out whenever the pair changes; a delete puts out null."""

    def publish(state):
        t, log, lsn, host, shown = state
        pair = f"{log}/{host}" if log and host else None
        return (t, log, lsn, host, pair), [(t, pair)] if pair != shown else []

    def on_log(state, row):
        t, log, lsn, host, shown = state or (-1, None, -1, None, None)
        return publish((row.t, row.log, lsn, host, shown) if row.t > t else (t, log, lsn, host, shown))

    def on_host(state, row):
        t, log, lsn, host, shown = state or (-1, None, -1, None, None)
        return publish((t, log, row.t, row.host, shown) if row.t > lsn else (t, log, lsn, host, shown))

    logs, hosts = f"{scratch_dir}/logs", f"{scratch_dir}/hosts"

    def joined():
        return keyed.co_process(
            stream(spark, logs, LOGS), stream(spark, hosts, HOSTS), "ip", on_log, on_host,
            "t long, log string, lsn long, host string, shown string", "t long, pair string",
        )

    write(spark, logs, 0, [("a", 1, "l1")], LOGS)
    write(spark, hosts, 0, [("a", 4, "a4")], HOSTS)
    assert run(spark, joined(), scratch_dir) == {(1, "l1/a4")}
    write(spark, hosts, 1, [("a", 3, "late"), ("a", 2**53 + 1, None)], HOSTS)
    write(spark, logs, 1, [("b", 2, "l2")], LOGS)
    assert run(spark, joined(), scratch_dir) == {(1, "l1/a4"), (1, None)}


def test_keyed_map_keeps_and_drops_state(spark, scratch_dir):
    """Every second row of a key is put out with the one before it."""

    def step(state, row):
        return (None, [(state.log, row.log)]) if state else ((row.log,), [])

    rows = f"{scratch_dir}/rows-in"
    mapped = lambda: keyed.keyed_map(stream(spark, rows, LOGS), "ip", step, "log string", "first string, second string", sort_by=lambda row: row.t)
    write(spark, rows, 0, [("a", 1, "1"), ("a", 2, "2"), ("a", 3, "3"), ("b", 1, "b1")], LOGS)
    assert run(spark, mapped(), scratch_dir) == {("1", "2")}
    write(spark, rows, 1, [("a", 4, "4"), ("b", 2, "b2")], LOGS)
    assert run(spark, mapped(), scratch_dir) == {("1", "2"), ("3", "4"), ("b1", "b2")}
