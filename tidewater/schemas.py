"""Declared record schemas.

Every stream and table in the library has a fixed, declared schema; nothing is inferred from data.
Column order matters: enriched quotes bind to their sink by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order-book depth and the fields of one level, in record order.
DEPTH = 5
SIDES = ("bid", "ask")
LEVEL_FIELDS = (
    ("Price", T.DoubleType()),
    ("Ccy", T.StringType()),
    ("Size", T.IntegerType()),
    ("DataSource", T.IntegerType()),
    ("AgeOffsetMsecs", T.IntegerType()),
)

# Message metadata carried by every landed topic row: (src_partition, src_offset) names one message.
MESSAGE_FIELDS = [
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
]
MESSAGE_ID = ["src_partition", "src_offset"]


def level_columns(depth: int = DEPTH) -> list[str]:
    """The level columns in record order: bid0..bid{n-1}, then ask0..ask{n-1}, each with five fields."""
    return [f"{side}{i}{name}" for side in SIDES for i in range(depth) for name, _ in LEVEL_FIELDS]


def quote_record(depth: int = DEPTH) -> T.StructType:
    """The quote record: three required header fields, then the level columns."""
    fields = [
        T.StructField("recordId", T.IntegerType(), False),
        T.StructField("time", T.LongType(), False),
        T.StructField("arrivalTime", T.LongType(), False),
    ]
    for side in SIDES:
        for i in range(depth):
            for name, dtype in LEVEL_FIELDS:
                fields.append(T.StructField(f"{side}{i}{name}", dtype))
    return T.StructType(fields)


QUOTE = quote_record()
QUOTE_COLUMNS = QUOTE.fieldNames()
QUOTE_REQUIRED = ["recordId", "time", "arrivalTime"]

# A landed quote message: metadata, then the record.
QUOTE_RAW = T.StructType(MESSAGE_FIELDS + [T.StructField(f.name, f.dataType) for f in QUOTE.fields])

SYMBOLS = T.StructType(
    [
        T.StructField("key", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

# Enriched quote: the record, the symbol fields, then the message coordinates kept for time windows.
ENRICHED_EXTRA = ["recordSymbol", "recordName", "src_partition", "src_offset", "msg_ts"]
ENRICHED_COLUMNS = QUOTE_COLUMNS + ENRICHED_EXTRA

_SYMBOL_FIELDS = [T.StructField("recordSymbol", T.StringType()), T.StructField("recordName", T.StringType())]
_ENRICHED_FIELDS = {f.name: f for f in [*QUOTE_RAW.fields, *_SYMBOL_FIELDS]}
ENRICHED = T.StructType([_ENRICHED_FIELDS[c] for c in ENRICHED_COLUMNS])

SUMMARY = T.StructType(
    [
        T.StructField("recordId", T.IntegerType()),
        T.StructField("tobBid", T.DoubleType()),
        T.StructField("tobAsk", T.DoubleType()),
        T.StructField("uniqueBidProviders", T.ArrayType(T.IntegerType())),
        T.StructField("uniqueAskProviders", T.ArrayType(T.IntegerType())),
        T.StructField("sumAllBidSizes", T.IntegerType()),
        T.StructField("sumAllAskSizes", T.IntegerType()),
        *MESSAGE_FIELDS[:3],
    ]
)
SUMMARY_COLUMNS = SUMMARY.fieldNames()

STATISTICS = T.StructType(
    [
        T.StructField("recordId", T.IntegerType()),
        T.StructField("avgTobBid", T.DoubleType()),
        T.StructField("avgTobAsk", T.DoubleType()),
        T.StructField("maxTobBid", T.DoubleType()),
        T.StructField("minTobAsk", T.DoubleType()),
        T.StructField("maxSumBidAmount", T.IntegerType()),
        T.StructField("maxSumAskAmount", T.IntegerType()),
        T.StructField("minSumBidAmount", T.IntegerType()),
        T.StructField("minSumAskAmount", T.IntegerType()),
    ]
)
STATISTICS_MEASURES = STATISTICS.fieldNames()[1:]
_BOUNDS = [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]
WINDOW_STATISTICS = T.StructType([STATISTICS.fields[0], *_BOUNDS, *STATISTICS.fields[1:]])

SYSLOG_RAW = T.StructType(MESSAGE_FIELDS + [T.StructField("payload", T.StringType())])

# The decoded log record. The typed record spells the id field in lower case.
SYSLOG_FIELDS = ["message_timestamp", "hostname", "app", "id", "ip_address", "description"]
SYSLOG_RECORD = T.StructType(
    [
        T.StructField("message_timestamp", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
SYSLOG_DECODED_COLUMNS = ["src_partition", "src_offset", "msg_ts"] + SYSLOG_FIELDS

IP_FIELDS = ["ip_address", "hostname", "spi", "network", "region"]
IP_ROW = T.StructType([T.StructField(c, T.StringType()) for c in IP_FIELDS])

IP_CHANGES = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("change_ts", T.TimestampType()),
        T.StructField("before", IP_ROW),
        T.StructField("after", IP_ROW),
    ]
)

# Enriched log: the SQL jobs and the typed jobs spell the three address and host columns differently.
ENRICHED_LOG_SQL = ["message_timestamp", "hostname", "app", "ip_address_k", "ip_address_m", "hostname_m"]
ENRICHED_LOG_TYPED = ["message_timestamp", "hostname", "app", "ip_address", "ip_address0", "hostname0"]
