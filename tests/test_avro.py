"""Framed Avro codec: literal bytes, odd values and a full round trip of the landed quotes."""

from __future__ import annotations

import math
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.functions import avro
from tidewater.plans import quote_topics, quotes


def test_key_frame_literal_bytes():
    body = avro.encode_bodies([pa.array(["7"])], avro.parse_schema("string"))
    assert (avro.frame_prefix(258) + body[0].as_py()).hex() == "00000001020237"


def test_body_codec_round_trip_odd_values():
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "i", "type": "int"},
        {"name": "l", "type": ["null", "long"]},
        {"name": "d", "type": ["null", "double"]},
        {"name": "s", "type": ["string", "null"]},
    ]}
    fields = avro.parse_schema(schema)
    cols = [
        pa.array([0, -1, 2**31 - 1, -(2**31), 64], pa.int32()),
        pa.array([None, 2**63 - 1, -(2**63), 0, -64], pa.int64()),
        pa.array([float("nan"), -0.0, None, 1e308, 0.1], pa.float64()),
        pa.array(["", None, "κόσμε", "x" * 300, "a\u0000b"], pa.string()),
    ]
    decoded = avro.decode_bodies(avro.encode_bodies(cols, fields), fields)
    for got, want in zip(decoded, cols):
        for g, w in zip(got.to_pylist(), want.to_pylist()):
            if isinstance(w, float):
                assert struct.pack("<d", g) == struct.pack("<d", w)
            else:
                assert g == w
    # Avro's zig-zag varint: -1 -> 0x01, 64 -> 0x80 0x01.
    single = avro.encode_bodies([pa.array([-1, 64], pa.int32())], avro.parse_schema("int"))
    assert [b.hex() for b in single.to_pylist()] == ["01", "8001"]


@pytest.mark.parametrize("frame,message", [
    (b"\x01\x00\x00\x00\x01\x02\x37", "zero byte"),
    (b"\x00\x00\x00", "shorter than 5"),
    (b"\x00\x00\x00\x00\x09\x02\x37", "unknown Avro schema id"),
])
def test_bad_frames_are_rejected(spark, frame, message):
    df = spark.createDataFrame([(frame,)], T.StructType([T.StructField("value", T.BinaryType())]))
    decoded = avro.decode_column(df, "value", {1: "string"}, keep=[])
    with pytest.raises(Exception, match=message):
        decoded.collect()


def _bits(v):
    return None if v is None else struct.pack("<d", v).hex() if isinstance(v, float) else v


def test_quotes_round_trip_bit_for_bit(spark, sf0001):
    got = quote_topics.quote_avro_round_trip(spark, sf0001)
    assert got.columns == ["src_partition", "src_offset", "key_text", *schemas.QUOTE_COLUMNS]
    rows = {(r[0], r[1]): r for r in got.collect()}
    want = {(r[0], r[1]): r for r in quotes.landed_quotes(spark, sf0001).collect()}
    assert rows.keys() == want.keys()
    for k, r in rows.items():
        w = want[k]
        assert r["key_text"] == str(w["recordId"])
        for c in schemas.QUOTE_COLUMNS:
            a, b = r[c], w[c]
            if isinstance(b, float) and math.isnan(b):
                assert math.isnan(a)
            else:
                assert _bits(a) == _bits(b), (k, c, a, b)


def test_publish_keyed_partitions_by_key(spark, sf0001):
    published = quote_topics.quote_publish_keyed(spark, sf0001)
    per_key = published.groupBy("key_hex").agg(F.countDistinct("partition").alias("p"))
    assert per_key.where("p > 1").count() == 0
    assert published.count() == quotes.landed_quotes(spark, sf0001).count()


def test_streamed_avro_envelopes_enrich_like_the_landed_table(spark, sf0001, scratch_dir):
    from tidewater.sources import tables
    from tidewater.streaming import quotes as quote_streams

    envelopes = quote_topics.encode_quotes(quotes.landed_quotes(spark, sf0001), ["src_partition", "src_offset", "msg_ts"])
    topic = f"{scratch_dir}/avro_topic"
    envelopes.write.parquet(topic)
    stream = spark.readStream.schema(spark.read.parquet(topic).schema).parquet(topic)
    symbols = tables.read_symbols(spark, sf0001)
    enriched = quote_streams.enrich_stream(quote_topics.landed_from_envelopes(stream), symbols)
    query = (enriched.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ck")
             .trigger(availableNow=True).start(f"{scratch_dir}/out"))
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    want = quotes.enriched_quotes(spark, sf0001)
    assert got.count() == want.count()
    assert got.select("src_partition", "src_offset", "recordSymbol", "bid0Price").exceptAll(
        want.select("src_partition", "src_offset", "recordSymbol", "bid0Price")).count() == 0


def test_statistics_upserts_as_avro_round_trip(spark, sf0001):
    stats = quotes.quote_statistics_hop(spark, sf0001).withColumn("gone", F.col("recordId") % 7 == 0)
    env = quote_topics.statistics_envelopes(stats, tombstone="gone")
    key_schema = avro.record_schema("StatisticsKey", T.StructType([schemas.STATISTICS["recordId"]]), required=("recordId",))
    value_schema = avro.record_schema("Statistics", T.StructType([schemas.STATISTICS[c] for c in schemas.STATISTICS_MEASURES]))
    keys = avro.decode_column(env, "key", {3: key_schema}, keep=["value"])
    back = avro.decode_column(keys, "value", {4: value_schema}, keep=["recordId"])
    live = {r["recordId"]: r for r in back.where("avgTobBid IS NOT NULL OR maxSumBidAmount IS NOT NULL").collect()}
    want = {r["recordId"]: r for r in stats.where("NOT gone").collect()}
    assert set(live) <= set(want)
    for rid, r in live.items():
        for c in schemas.STATISTICS_MEASURES:
            assert _bits(r[c]) == _bits(want[rid][c]) or (isinstance(r[c], float) and math.isnan(r[c]))
    assert back.where("recordId % 7 = 0 AND avgTobBid IS NOT NULL").count() == 0


def test_summary_and_enriched_topics_round_trip(spark, sf0001, scratch_dir):
    summary = quotes.summary_rows(spark, sf0001)
    schema = quote_topics.publish_summary_avro(summary, f"{scratch_dir}/summary_topic")
    values = spark.read.parquet(f"{scratch_dir}/summary_topic")
    back = avro.decode_column(values, "value", {quote_topics.SUMMARY_SCHEMA_ID: schema}, keep=["src_partition", "src_offset"])
    cols = ["src_partition", "src_offset", *quote_topics.SUMMARY_RECORD_COLUMNS]
    got = {(r[0], r[1]): tuple(r) for r in back.select(*cols).collect()}
    want = {(r[0], r[1]): tuple(r) for r in summary.select(*cols).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert [_bits(v) if not isinstance(v, float) or not math.isnan(v) else "nan" for v in got[k]] == \
               [_bits(v) if not isinstance(v, float) or not math.isnan(v) else "nan" for v in want[k]]

    enriched = quotes.enriched_quotes(spark, sf0001)
    eschema = quote_topics.publish_enriched_avro(enriched, f"{scratch_dir}/enriched_topic")
    evalues = spark.read.parquet(f"{scratch_dir}/enriched_topic")
    eback = avro.decode_column(evalues, "value", {quote_topics.ENRICHED_SCHEMA_ID: eschema}, keep=["src_partition", "src_offset"])
    assert eback.count() == enriched.count()
    assert eback.select("src_partition", "src_offset", "recordName", "ask4Size").exceptAll(
        enriched.select("src_partition", "src_offset", "recordName", "ask4Size")).count() == 0


def test_array_codec_round_trip_with_nulls():
    import random

    schema = {"type": "record", "name": "r", "fields": [
        {"name": "a", "type": ["null", {"type": "array", "items": ["null", "int"]}]},
        {"name": "s", "type": "string"},
        {"name": "b", "type": {"type": "array", "items": "long"}},
    ]}
    fields = avro.parse_schema(schema)
    rng = random.Random(1)
    a = [None if rng.random() < 0.1 else [None if rng.random() < 0.2 else rng.randint(-2**31, 2**31 - 1)
                                          for _ in range(rng.randint(0, 7))] for _ in range(300)]
    s = [str(rng.random()) for _ in range(300)]
    b = [[rng.randint(-2**63, 2**63 - 1) for _ in range(rng.randint(0, 3))] for _ in range(300)]
    cols = [pa.array(a, pa.list_(pa.int32())), pa.array(s), pa.array(b, pa.list_(pa.int64()))]
    back = avro.decode_bodies(avro.encode_bodies(cols, fields), fields)
    assert [x.to_pylist() for x in back] == [x.to_pylist() for x in cols]
    # One block of five items, each a union branch and a zig-zag value, then the zero end marker.
    one = avro.encode_bodies([pa.array([[3, 3, None, 1, 3]], pa.list_(pa.int32()))],
                             avro.parse_schema({"type": "record", "name": "x", "fields": [schema["fields"][0]]}))
    assert one[0].as_py().hex() == "020a02060206000202020600"
