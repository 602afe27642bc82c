"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets a signature. The forest is a number of orders of all signatures, each
sorted by other hash values first. Documents that share a long prefix of an order stand next to each other and are
compared; where many share it, the region is cut by further hash values. Candidate pairs are confirmed on the full
sets, and the links join into components. Cutting can part similar documents, so those of a cut region that isn't one
component by then are joined on their rarest shingles, which finds every pair that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.texts import Texts, mix, slices
from tidewater.session import run_dir, table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
# Hash values of a signature, and how well two signatures must agree for their pair to be confirmed. The agreement
# strays from the similarity by 0.04 (one standard deviation).
HASHES = 128
MIN_AGREEMENT = 0.56
SURE_AGREEMENT = 0.82
# Orders of the forest; hash values that neighbours share at least, and that an order is sorted by at most. Two
# documents of similarity 0.75 share three values in one of 20 orders with probability 0.99998.
TREES = 20
MIN_DEPTH = 3
MAX_DEPTH = 12
# A region of up to so many documents is compared in full, a larger one with its centres and then cut.
REGION = 64
CENTRES = 3
# In a region of up to so many, every likely pair between rows that may not be connected otherwise is confirmed.
SMALL_REGION = 12
# Rows held at once while reading one order.
HELD_ROWS = 20_000
# Ids of documents sent to all tasks at most, about 32 MB; more are joined by a shuffle.
MAX_SENT_IDS = 2_000_000
# Common shingles that all tasks get to sort sets by, about 16 MB. Others count as equally rare, which is slower only.
RANKED_SHINGLES = 1_000_000

_factors = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, (2, HASHES), dtype=np.uint64)
_FACTORS, _OFFSETS = _factors[0] | np.uint64(1), _factors[1]
# Of the 128 four-bit values of two signatures, how many agree in each byte of their difference.
_AGREEING = np.array([(b & 15 == 0) + (b >> 4 == 0) for b in range(256)], dtype=np.uint8)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes end to end, and where each text's start.

    A shingle is five successive words with A-Z in lower case; a text of fewer words is one shingle.
    """
    words, first, n_words = texts.word_hashes(fold=True), texts.first_word, texts.n_words
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), n)
    at = first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    last = first[1:][text]
    values = np.zeros(len(at), dtype=np.uint64)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    for k in range(SHINGLE_WORDS):
        values = values * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < last, padded[at + k], np.uint64(k))
    values = mix(values)
    order = np.lexsort((values, text))
    values = values[order]
    new = np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1]))[: len(values)]
    return values[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest of each of 128 hash functions over every set, brought down to 16 bits; empty sets have none."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, HASHES), dtype=np.uint32)
    for k in range(HASHES if len(filled) else 0):
        hashed = ((values * _FACTORS[k] + _OFFSETS[k]) >> np.uint64(32)).astype(np.uint32)
        out[filled, k] = np.minimum.reduceat(hashed, bounds[filled])
    return ((out * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity of packed signatures, less the agreement that chance gives four-bit values."""
    return (_AGREEING[a ^ b].sum(axis=-1, dtype=np.int32) / HASHES - 1 / 16) / (15 / 16)


def region_pairs(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of one region worth confirming, as row numbers: enough to join all that belong together.

    These are the pairs of a strongest spanning forest, those of the most central row and, in a small region, all pairs
    that are likely enough between rows that surely similar ones do not connect already. So the pairs grow with the rows
    and not with their square. Also returns the rows of likely pairs that were left out, in case those chosen do not
    connect them.
    """
    n = len(signature)
    similar = _agreement(signature[:, None], signature[None])
    np.fill_diagonal(similar, -1)
    likely = similar >= MIN_AGREEMENT
    if n == 2:
        return *np.nonzero(np.triu(likely)), np.zeros(0, dtype=np.int64)
    chosen = np.zeros((n, n), dtype=bool)
    group, best, link = np.arange(n), similar[0].copy(), np.zeros(n, dtype=np.int64)
    outside = np.ones(n, dtype=bool)
    outside[0] = False
    for _ in range(n - 1):
        k = int(np.argmax(np.where(outside, best, -2)))
        chosen[k, link[k]] = True
        if best[k] >= SURE_AGREEMENT:
            group[k] = group[link[k]]
        outside[k] = False
        nearer = similar[k] > best
        best, link = np.where(nearer, similar[k], best), np.where(nearer, k, link)
    chosen[int(np.argmax(similar.sum(axis=0)))] = True
    if n <= SMALL_REGION:
        chosen |= group[:, None] != group[None]
    chosen |= chosen.T
    return *np.nonzero(np.triu(chosen & likely)), np.flatnonzero((likely & ~chosen).any(axis=1))


def _centre_pairs(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a large region paired with those that have most of its commonest hash values."""
    values = np.stack((signature & 15, signature >> 4))
    commonest = np.argmax([(values == v).sum(axis=1) for v in range(16)], axis=0)
    fit = (values == commonest[:, None]).sum(axis=(0, 2))
    centres = np.argsort(-fit, kind="stable")[:CENTRES]
    rows = np.arange(len(signature))
    pairs = [(np.full(len(rows), c), rows) for c in centres]
    a, b = (np.concatenate(x) for x in zip(*pairs))
    near = (a != b) & (_agreement(signature[a], signature[b]) >= MIN_AGREEMENT)
    return a[near], b[near]


def neighbour_pairs(prefix: np.ndarray, signature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs among rows sorted by their ``prefix`` of hash values, as row numbers, and rows with more of them."""
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    left_out = [np.zeros(0, dtype=np.int64)]
    new = np.append(True, (prefix[1:, :MIN_DEPTH] != prefix[:-1, :MIN_DEPTH]).any(axis=1))
    bounds = np.append(np.flatnonzero(new), len(prefix))
    sizes = np.diff(bounds)
    twos = bounds[:-1][sizes == 2]
    twos = twos[_agreement(signature[twos], signature[twos + 1]) >= MIN_AGREEMENT]
    pairs.append((twos, twos + 1))
    regions = [(int(a), int(a + n), MIN_DEPTH) for a, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2])]
    while regions:
        first, last, depth = regions.pop()
        if last - first > REGION:
            a, b = _centre_pairs(signature[first:last])
            pairs.append((a + first, b + first))
            if depth < prefix.shape[1]:
                column = prefix[first:last, depth]
                cuts = np.flatnonzero(np.append(True, column[1:] != column[:-1])) + first
            else:
                cuts = np.arange(first, last, REGION)
            regions += [(a, b, depth + 1) for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), last]) if b - a > 1]
        else:
            a, b, more = region_pairs(signature[first:last])
            pairs.append((a + first, b + first))
            left_out.append(more + first)
    return *(np.concatenate(x) for x in zip(*pairs)), np.concatenate(left_out)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            values, bounds = shingles(texts)
            rows = signatures(values, bounds)
            raw, ends = memoryview(values.tobytes()), bounds * 8
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(texts.first_row, len(texts)).cast(pa.int64()),
                    pa.array(np.diff(bounds)),
                    pa.array([hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(ends, ends[1:])]),
                    pa.array([r.tobytes() for r in rows]),
                ],
                ["doc_id", "n_shingles", "set_digest", "signature"],
            )


def _forest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each order of the forest: where the document stands in it, and its signature in four-bit values."""
    for batch in batches:
        if not len(batch):
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
        low = (values & 15).astype(np.uint8)
        packed = [r.tobytes() for r in low[:, ::2] | low[:, 1::2] << 4]
        for tree in range(TREES):
            columns = (tree * (HASHES // TREES) + np.arange(MAX_DEPTH)) % HASHES
            keys = values[:, columns].astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [pa.array([bytes([tree]) + k.tobytes() for k in keys]), batch.column("doc_id"), pa.array(packed)],
                ["place", "doc_id", "packed"],
            )


def _candidate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in one stretch of the sorted forest."""
    ids = np.zeros(0, dtype=np.int64)
    prefix = np.zeros((0, 1 + MAX_DEPTH), dtype=np.uint16)
    packed = np.zeros((0, HASHES // 2), dtype=np.uint8)

    def pairs(n: int, cut_before: bool, cut_after: bool) -> pa.RecordBatch:
        a, b, left_out = neighbour_pairs(prefix[:n], packed[:n]) if n > 1 else (np.zeros(0, np.int64),) * 3
        both = np.unique(np.stack((np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]))), axis=1)
        # Rows of a region that wasn't compared in full, as it is large or goes on elsewhere, are named with the region.
        start = prefix[:n, : 1 + MIN_DEPTH].astype(np.int64)
        region = (start[:, 0] << 48) + (start[:, 1] << 32) + (start[:, 2] << 16) + start[:, 3]
        _, place, size = np.unique(region, return_inverse=True, return_counts=True)
        parted = size[place] > REGION
        parted[left_out] = True
        if n:
            parted |= cut_before & (region == region[0]) | cut_after & (region == region[-1])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(both[0], ids[:n][parted])),
                pa.array(np.append(both[1], ids[:n][parted])),
                pa.array([None] * both.shape[1] + region[parted].tolist(), pa.int64()),
            ],
            ["a", "b", "region"],
        )

    cut = True
    for batch in batches:
        if not len(batch):
            continue
        places = np.frombuffer(b"".join(batch.column("place").to_pylist()), dtype=np.uint8).reshape(len(batch), -1)
        tree_first = np.ascontiguousarray(places[:, 1:]).view(">u2").astype(np.uint16)
        # The order's number is the first hash value, so that orders never mix.
        prefix = np.concatenate((prefix, np.column_stack((places[:, :1].astype(np.uint16), tree_first))))
        ids = np.concatenate((ids, batch.column("doc_id").to_numpy()))
        packed = np.concatenate((packed, np.frombuffer(b"".join(batch.column("packed").to_pylist()), np.uint8).reshape(len(batch), -1)))
        # The last region may go on in the next batch. One that fills what is held is handled as far as it is known.
        open_region = (prefix[:, : 1 + MIN_DEPTH] == prefix[-1, : 1 + MIN_DEPTH]).all(axis=1)
        n = int(np.argmax(open_region))
        full = len(ids) - n > HELD_ROWS
        if full:
            n = len(ids)
        yield pairs(n, cut, full)
        cut = full or cut and not n
        ids, prefix, packed = ids[n:], prefix[n:], packed[n:]
    yield pairs(len(ids), cut, True)


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            values, bounds = shingles(texts)
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
            ids = batch.column("doc_id").slice(texts.first_row, len(texts)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, sets], ["doc_id", "shingles"])


def _sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents whose ids are ``wanted``."""
    # Few documents have a neighbour. As long as their ids fit, sending them to the texts saves moving all texts.
    if wanted.count() <= MAX_SENT_IDS:
        wanted = F.broadcast(wanted)
    return documents.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(
        _set_rows, "doc_id long, shingles array<long>"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(common >= MIN_SIMILARITY * union).select("a", "b")


def rarest_shingle_pairs(sets: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different ``component`` that can be similar enough, by their rarest shingles.

    In any order of all shingles, two similar sets share one of the first quarter of either. With the rarest first,
    a passage that many documents share brings few of them together. Spark splits the join where a shingle is common.

    What both sets have from the first shared shingle on must be enough for the whole overlap. So documents that follow
    one template but each have many shingles of their own, which come first, do not pair up.
    """
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") > 2)
    common = counts.orderBy(F.desc("count"), "shingle").limit(RANKED_SHINGLES).toArrow()
    values, n = common["shingle"].to_numpy(), common["count"].to_numpy()
    order = np.argsort(values)
    ranked = sets.sparkSession.sparkContext.broadcast((values[order], n[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, n = ranked.value
        for batch in batches:
            rarest = []
            for shingles in batch.column("shingles"):
                own = shingles.values.to_numpy()
                place = np.minimum(np.searchsorted(values, own), max(len(values) - 1, 0))
                count = np.where(values[place] == own, n[place], 0) if len(values) else np.zeros(len(own))
                rarest.append(own[np.lexsort((own, count))][: len(own) - int(np.ceil(MIN_SIMILARITY * len(own))) + 1])
            sizes = pa.array([len(x) for x in batch.column("shingles")], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), sizes, pa.array(rarest, pa.list_(pa.int64()))],
                ["doc_id", "component", "size", "rarest"],
            )

    rows = sets.mapInArrow(run, "doc_id long, component long, size int, rarest array<long>")
    rows = rows.select("doc_id", "component", "size", F.posexplode("rarest").alias("place", "shingle"))
    rows = rows.select("doc_id", "component", "size", "shingle", (F.col("size") - F.col("place")).alias("left"))
    a, b = (rows.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "component", "size", "left"))) for side in "ab")
    # The overlap of two similar sets, as intersection / (sizes - intersection) is at least the similarity.
    enough = (1 + MIN_SIMILARITY) * F.least("left_a", "left_b") >= MIN_SIMILARITY * (F.col("size_a") + F.col("size_b"))
    fits = enough & (F.col("component_a") != F.col("component_b"))
    found = a.join(b, "shingle").where((F.col("doc_id_a") < F.col("doc_id_b")) & fits)
    return found.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def similar_components(documents: DataFrame, signed: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the documents of ``signed`` that are linked, as their full sets are similar enough."""
    spark = documents.sparkSession
    # Sets of one or two shingles are similar to equal sets only.
    rows = signed.where("n_shingles > 2").select("doc_id", "signature").mapInArrow(_forest_rows, "place binary, doc_id long, packed binary")
    ordered = rows.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    path = f"{run_dir(spark, 'near-duplicates')}/candidates"
    ordered.mapInArrow(_candidate_rows, "a long, b long, region long").distinct().write.parquet(path)
    found = spark.read.parquet(path)
    pairs = found.where("region is null").select("a", "b")
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(f"{path}-ids")
    components = connected_components(_confirmed(pairs, _sets(documents, spark.read.parquet(f"{path}-ids"))))
    # Where a cut region has become one component, no link in it can change anything.
    parted = found.where("region is not null").select(F.col("a").alias("node"), "region").join(components, "node", "left")
    parted = parted.select(F.col("node").alias("doc_id"), "region", F.coalesce("component", "node").alias("component"))
    mixed = parted.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    parted.join(mixed, "region", "left_semi").select("doc_id", "component").distinct().write.parquet(f"{path}-parted")
    parted = spark.read.parquet(f"{path}-parted")
    if parted.isEmpty():
        return components
    _sets(documents, parted.select("doc_id")).join(parted, "doc_id").write.parquet(f"{path}-sets")
    sets = spark.read.parquet(f"{path}-sets")
    more = _confirmed(rarest_shingle_pairs(sets), sets.select("doc_id", "shingles"))
    more.write.parquet(f"{path}-more")
    more = spark.read.parquet(f"{path}-more")
    if more.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and the document that has it is ``kept``. A null
    or empty text has an empty set and no links. Repeated rows are in one group, and so are kept or dropped
    together. A row with a null ``doc_id`` can't be named by others: it is kept, its component is null. Other columns
    are left out.
    """
    spark = documents.sparkSession
    path = f"{run_dir(spark, 'near-duplicates')}/signatures"
    documents.select("doc_id", "text").mapInArrow(
        _signature_rows, "doc_id long, n_shingles long, set_digest binary, signature binary"
    ).write.parquet(path)
    signed = spark.read.parquet(path)
    # Documents with equal sets count as one from here on: the smallest id stands for all.
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    classes = filled.groupBy("set_digest").agg(first).select("set_digest", "first.*")
    components = similar_components(documents, classes).withColumnRenamed("node", "doc_id")
    groups = classes.join(components, "doc_id", "left").select(
        "set_digest", F.coalesce("component", "doc_id").alias("component")
    )
    joined = signed.select("doc_id", "n_shingles", "set_digest").join(groups, "set_digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
