"""A content-addressed web archive: each payload is stored once, the headers of every record apart from it.

Pages repeat across a crawl, so payloads are kept under their SHA-256 digest and records only point to them. The
newest record of a payload is the response, the others are revisits of it. The header blocks are stored as they
stand in a WARC 1.1 file, and a join with the payloads gives the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir, table_path

_LINE = "\r\n"
_ID = "urn:page:"
RECORDS = "page_id long, digest string, header binary"
PAYLOADS = "digest string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of some bytes in upper-case base32, as archive headers spell it: four letters for five hex digits."""
    hexadecimal = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Store a record for each row of ``page_id``, ``url`` and ``html`` in the new folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` the one with the largest ``page_id`` is the
    response and the others refer to it; smaller payloads are all responses. A null ``html`` is an empty payload, a
    null ``url`` leaves its header line out, and line breaks in one are percent-encoded. Repeated rows give
    repeated records. Other columns are left out.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    # Copies meet before the shuffle, so each task sends a payload once at most.
    # Payloads of one digest that differed in length or in a second digest would replace each other; that fails.
    pages = pages.withColumn("sha1", base32_sha1(F.col("payload")))
    equal = (F.min("size") == F.max("size")) & (F.min("sha1") == F.max("sha1"))
    clash = F.raise_error(F.lit("different payloads have one digest"))
    kept = pages.groupBy("digest").agg(F.when(equal, F.max("payload")).otherwise(clash).alias("payload"))
    kept.write.parquet(f"{path}/payloads")

    facts = pages.select("page_id", "url", "digest", "size", "sha1")
    newest = facts.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    facts = facts.join(newest, "digest")
    revisit = (F.col("size") >= min_revisit_bytes) & (F.col("page_id") < F.col("response_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        _LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), F.col("response_id"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(_LINE),
    )
    facts.select("page_id", "digest", header.cast("binary").alias("header")).write.parquet(f"{path}/records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records, ``page_id`` and ``record``: header block, payload (none for a revisit), two line ends."""
    records = spark.read.schema(RECORDS).parquet(f"{path}/records")
    payloads = spark.read.schema(PAYLOADS).parquet(f"{path}/payloads")
    payload = F.when(_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    whole = F.concat(F.col("header"), payload, F.lit(_LINE * 2).cast("binary"))
    return records.join(payloads, "digest").select("page_id", whole.alias("record"))


def _field(name: str, pattern: str = ".*") -> Column:
    """A field of a record's header, or null."""
    value = F.regexp_extract(F.decode("header", "UTF-8"), f"(?m)^{name}: ({pattern})\\r?$", 1)
    return F.when(value != "", value)


def read_payload_facts(spark: SparkSession, path: str) -> DataFrame:
    """What the archive says of each page: the size and digest of its full payload, and the record it refers to.

    Each payload is measured once and checked against the digest it is stored under and the one in each header.
    """
    measured = spark.read.schema(PAYLOADS).parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest"))).alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    records = spark.read.schema(RECORDS).parquet(f"{path}/records").select(
        "digest",
        _field("WARC-Record-ID", f"<{_ID}-?\\d*>").alias("id"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Payload-Digest").alias("stated"),
        _field("WARC-Refers-To", f"<{_ID}-?\\d+>").alias("refers_to"),
    )
    number = lambda column: F.regexp_extract(column, r"-?\d+", 0).try_cast("long")
    agreed = F.when(F.concat(F.lit("sha1:"), F.col("payload_digest")) == F.col("stated"), F.col("payload_digest"))
    return records.join(measured, "digest").select(
        number("id").alias("page_id"),
        "payload_bytes",
        F.coalesce(agreed, F.raise_error(F.lit("a record's header states another digest"))).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and tell what it holds of each page."""
    path = f"{run_dir(spark, 'web-archive')}/archive"
    write_archive(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return read_payload_facts(spark, path)
