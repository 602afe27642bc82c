"""Personal data in texts: known formats by pattern, others by the words that stand before them.

Emails, IP addresses, payment cards and phone numbers are found by patterns. They are the seeds of a bootstrapped
extraction: the words before a seed make a pattern, such as ``call me at _``, and a pattern that nearly always
leads to one kind of personal data also finds identifiers of unknown form. All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir, table_path

# Kinds in the order in which spans with one start are listed; the last one is found by context.
KINDS = ("email", "ip", "card", "phone", "context")
# Possessive quantifiers and the look-behinds keep the time of a search in proportion to the text: where a run of
# characters gives no match from its start on, or from the end of the match before, it gives none from its middle.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
_VALID_IP = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"

# What may be an identifier: a phone number or a run of characters with digits or an at sign in it.
_RUN = "A-Za-z0-9@._%/-"
IDENTIFIER = (
    rf"(?<![{_RUN}])(?:{PHONE}|(?=[A-Za-z._%/-]*+[0-9@])[{_RUN}]*[A-Za-z0-9])"
    r"(?![\x20-]?[0-9])"
)
# An identifier of unknown form has so many characters and at least so many digits, or an at sign.
MIN_LENGTH, MAX_LENGTH, MIN_DIGITS = 6, 64, 4
# It must not hold what the patterns of known formats are for.
_HOLDS_KNOWN = r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[A-Za-z@._%/].*[0-9](?:-?[0-9]){13}|[0-9](?:-?[0-9]){13}.*[A-Za-z@._%/]"
CONTEXT_CHARS = 64

# A pattern is trusted if this share of its distinct values is of one kind, at least so many of them by known format.
# The share is taken as if so many more values had been of no kind, so that few values prove little.
MIN_SCORE, MIN_SEEDS, DOUBT = 0.8, 6, 1.0
ROUNDS = 3

NO_SPANS = "cast(array() as array<struct<start: bigint, kind: int, end: bigint>>)"
_BLOCK = 1024


def _running_totals(lengths: Column) -> Column:
    """The sum of each entry and all before it. Works block by block, as appending copies the array."""
    sums = "cast(array() as array<bigint>)"
    zero = lambda total: F.struct(total.alias("total"), F.expr(sums).alias("sums"))
    add = lambda state, x: F.struct((state["total"] + x).alias("total"), F.array_append(state["sums"], state["total"] + x).alias("sums"))

    def add_block(state: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(lengths, first, F.lit(_BLOCK)), zero(state["total"]), add)
        return F.struct(block["total"].alias("total"), F.array_append(state["blocks"], block["sums"]).alias("blocks"))

    start = F.struct(F.lit(0).cast("long").alias("total"), F.expr("cast(array() as array<array<bigint>>)").alias("blocks"))
    return F.flatten(F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(_BLOCK)), start, add_block)["blocks"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern: ``start`` and ``end`` in characters, its ``value`` and the text ``before`` it.

    ``before`` has the last characters since the match before. Null if nothing matches.
    """

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: (F.length(p["gap"]) + F.length(p["value"])).cast("long"))
        return F.zip_with(
            pairs,
            _once(lengths, _running_totals),
            lambda pair, end: F.struct(
                (end - F.length(pair["value"])).alias("start"),
                end.alias("end"),
                pair["value"].alias("value"),
                F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text after the last match has no value beside it.
    pairs = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(text.rlike(pattern), _once(F.filter(pairs, lambda p: p["value"].isNotNull()), placed))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def is_card(value: Column) -> Column:
    """Whether a number has 14 to 19 digits and the check digit of a payment card (Luhn's formula)."""
    digits = _digits(value)
    # Counted from the last digit, every second one is doubled; a sum of two digits is the double less 9.
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, k: total + F.when(k % 2 == 0, doubled(F.substring(digits, -k, F.lit(1)).cast("int"))).otherwise(
            F.substring(digits, -k, F.lit(1)).cast("int")
        ),
    )
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def is_ip(value: Column) -> Column:
    """Whether the four parts of an address are at most 255."""
    return value.rlike(_VALID_IP)


def is_phone(value: Column) -> Column:
    """Whether a number has 10 to 15 digits."""
    return F.length(_digits(value)).between(10, 15)


def known_spans(text: Column) -> Column:
    """All personal data of known format: an array of ``start``, ``kind`` (its place in ``KINDS``) and ``end``, sorted."""


    def of_kind(kind: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
        found = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
        spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
        return F.coalesce(spans, F.expr(NO_SPANS))

    always = lambda value: F.lit(True)
    return F.array_sort(F.concat(
        of_kind(0, EMAIL, always), of_kind(1, IP, is_ip), of_kind(2, CARD, is_card), of_kind(3, PHONE, is_phone)
    ))


def _identifiers(text: Column) -> Column:
    """What may be an identifier, with its kind (null: unknown) and the patterns made of the one and two words before it."""

    def described(m: Column) -> Column:
        value = m["value"]
        kind = (
            F.when(value.startswith("+"), F.when(is_phone(value), 3))
            .when(value.rlike(r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]"), 0)
            .when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), F.when(is_ip(value), 1))
            .when(value.rlike("^[0-9-]+$"), F.when(is_card(value), 2))
        )
        words = F.filter(F.split(F.regexp_replace(F.lower(m["before"]), "[0-9]", "0"), r"\s+"), lambda w: w != "")
        last, two = F.try_element_at(words, F.lit(-1)), F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), F.lit(2)), " ")
        return F.struct(
            m["start"], m["end"], value.alias("value"), kind.alias("kind"),
            F.filter(F.array_distinct(F.array(last, two)), lambda p: p != "").alias("patterns"),
        )

    unknown = lambda i: (
        F.length(i["value"]).between(MIN_LENGTH, MAX_LENGTH)
        & (i["value"].contains("@") | (F.length(_digits(i["value"])) >= MIN_DIGITS))
        & ~i["value"].startswith("+")
        & ~i["value"].rlike(_HOLDS_KNOWN)
    )
    found = F.transform(matches(text, IDENTIFIER), described)
    return F.filter(found, lambda i: (F.size(i["patterns"]) > 0) & (i["kind"].isNotNull() | unknown(i)))


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """The patterns that find personal data, given ``pattern``, ``value`` and ``kind`` (null: unknown) of each instance.

    Kinds exclude each other: a value of another kind speaks against a pattern, so that common words, which lead to
    anything, fail. A value of unknown form counts by the mean score of the patterns that lead to it, over a few
    rounds. Repeated instances count once, so copies of a text prove nothing.
    """
    folder = run_dir(instances.sparkSession, "personal-data-patterns")
    instances.groupBy("pattern", "value").agg(F.max("kind").alias("kind")).write.parquet(f"{folder}/edges")
    edges = instances.sparkSession.read.parquet(f"{folder}/edges")
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    best = seeds.groupBy("pattern").agg(F.max(F.struct("seeds", "kind")).alias("best"), F.sum("seeds").alias("all_seeds"))
    # Patterns with too many values of other kinds, or too few seeds, fail whatever their unknown values are.
    able = best.where((F.col("best.seeds") >= MIN_SEEDS) & (F.col("best.seeds") >= MIN_SCORE * F.col("all_seeds")))
    able = able.select("pattern", F.col("best.kind").alias("sought"))
    edges.join(able, "pattern").write.parquet(f"{folder}/able")
    edges = instances.sparkSession.read.parquet(f"{folder}/able")
    value_scores = None
    for _ in range(ROUNDS):
        rated = edges.withColumn("belief", F.lit(0.5)) if value_scores is None else edges.join(value_scores, ["value", "sought"], "left")
        worth = F.when(F.col("kind") == F.col("sought"), 1.0).when(F.col("kind").isNull(), F.coalesce("belief", F.lit(0.0))).otherwise(0.0)
        scores = rated.groupBy("pattern").agg((F.sum(worth) / (F.count("*") + DOUBT)).alias("score"))
        unknown = edges.where("kind is null").join(scores, "pattern")
        value_scores = unknown.groupBy("value", "sought").agg(F.avg("score").alias("belief"))
    return scores.where(F.col("score") >= MIN_SCORE).select("pattern")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The input's columns without ``text``, then ``personal_data``: an array of ``kind``, ``start`` and ``end``.

    Places are in characters, ends exclusive. Kinds are email, ip, card, phone, and context for identifiers found by
    the words before them; spans of different kinds may overlap. Null and empty texts have none. Equal rows give equal
    results. An input column ``personal_data`` is replaced.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "personal-data")
    carried = [c for c in documents.columns if c not in ("text", "personal_data")]
    # The texts are read once. What is stored has a number for each row, as ids may be null or repeat.
    documents.select(
        F.struct(*carried).alias("carried"),
        F.monotonically_increasing_id().alias("row"),
        known_spans(F.col("text")).alias("known"),
        _identifiers(F.col("text")).alias("identifiers"),
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    instances = rows.select("row", F.explode("identifiers").alias("i")).select("row", "i.*")
    instances = instances.withColumn("pattern", F.explode("patterns"))
    patterns = trusted_patterns(instances.select("pattern", "value", "kind"))
    found = instances.where("kind is null").join(patterns, "pattern", "left_semi")
    found = found.groupBy("row").agg(
        F.collect_set(F.struct("start", F.lit(KINDS.index("context")).alias("kind"), "end")).alias("found")
    )
    spans = F.array_sort(F.concat("known", F.coalesce("found", F.expr(NO_SPANS))))
    named = F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
    ))
    return rows.join(found, "row", "left").select("carried.*", named.alias("personal_data"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: how many of each known format, and where all of it is."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    spans = F.col("personal_data")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    known = F.filter(spans, lambda s: s["kind"] != KINDS[4])
    return find_personal_data(documents).select(
        "doc_id", *counts, F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
