"""Nearest neighbours by shifted space-filling curves, completed by an exact check.

Vectors are projected to a few dimensions, and Hilbert curves through shifted grids put them into several orders in
which near vectors tend to be near. Each query is compared with a window of neighbours in every order. The scores
found so far then tell which of the other vectors could still be nearer: a block of them is skipped when even its
edge lies too far from a query. Clustered vectors skip most blocks. Vectors without structure skip none, since no
order can hold their neighbours together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import run_dir, table_path

NEIGHBOURS = 5
CURVES = 4
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
WINDOW = 32
# Vectors and queries that meet in one group of the exact check, and vectors skipped or compared at once.
GROUP_VECTORS = 1024
GROUP_QUERIES = 4096
BLOCK = 128
_SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each grid cell on a Hilbert curve; ``cells`` has a row of coordinates below ``2**bits`` each."""
    axes = cells.astype(np.int64).T.copy()
    # From the coarsest grid to the finest, turn each subcube so that the curve leaves it where the next one begins.
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for axis in axes:
            upper = (axis & side) != 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    # The turned coordinates are a Gray code of the place, bits of all axes interleaved.
    key, parity = np.zeros(axes.shape[1], dtype=np.int64), np.zeros(axes.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            key = key << 1 | parity
    return key


def curve_keys(unit: np.ndarray, curve: int) -> np.ndarray:
    """Where vectors of length 1 lie on one of the curves: its own projection, with the grid shifted at random."""
    random = np.random.Generator(np.random.PCG64(curve))
    axes = np.linalg.qr(random.normal(size=(unit.shape[1], min(CURVE_DIMENSIONS, unit.shape[1]))))[0]
    # A coordinate of a random direction is seldom beyond 3 standard deviations; what is beyond lies in the end cells.
    place = unit @ axes * np.sqrt(unit.shape[1]) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
    return hilbert_keys(np.clip(place * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1), CURVE_BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with that of ``b``. Equal vectors give equal results to the last bit."""
    dot, square_a, square_b = (np.zeros(len(a)) for _ in range(3))
    for x, y in zip(a.T, b.T):
        dot += x * y
        square_a += x * x
        square_b += y * y
    return dot / (np.sqrt(square_a) * np.sqrt(square_b))


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The rows of each query's nearest vectors, equal scores by id."""
    order = np.lexsort((ids, -score, query))
    first = np.append(True, query[order][1:] != query[order][:-1])[: len(order)]
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[run < NEIGHBOURS]


_FOUND = "query_id long, vec_id long, score double"


def _found(query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> dict[str, pa.Array]:
    keep = _best(query, ids, score)
    return {"query_id": pa.array(query[keep]), "vec_id": pa.array(ids[keep]), "score": pa.array(score[keep])}


def _curve_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column("vector"))
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for curve in range(CURVES):
            columns = {"curve": pa.array(np.full(len(batch), curve, np.int32)), "key": pa.array(curve_keys(unit, curve))}
            yield pa.RecordBatch.from_pydict(columns | {c: batch.column(c) for c in ("vec_id", "is_query", "vector")})


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's nearest vectors among its neighbours on a curve; the rows come in the order of the curves."""
    for batch in batches:
        at = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
        vectors, ids = _matrix(batch.column("vector")) if len(batch) else np.zeros((0, 1)), batch.column("vec_id").to_numpy()
        for some in np.array_split(at, len(at) // 256 + 1):
            near = some[:, None] + np.concatenate((np.arange(-WINDOW, 0), np.arange(1, WINDOW + 1)))
            query, near = np.broadcast_to(some[:, None], near.shape)[inside := (near >= 0) & (near < len(ids))], near[inside]
            # Where one curve ends and the next begins, a vector may stand near itself.
            other = ids[query] != ids[near]
            query, near = query[other], near[other]
            yield pa.RecordBatch.from_pydict(_found(ids[query], ids[near], cosines(vectors[query], vectors[near])))


def _check_group(queries: pa.Table, others: pa.Table) -> pa.Table:
    """All vectors of a group that may be among a query's nearest, given the scores it has already."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(others):
        asked, query_ids = _matrix(queries["vector"]), queries["vec_id"].to_numpy()
        least = queries["least"].to_numpy() - _SLACK
        vectors, ids = _matrix(others["vector"]), others["vec_id"].to_numpy()
        unit_asked = asked / np.linalg.norm(asked, axis=1, keepdims=True)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        order = np.argsort(curve_keys(unit, 0), kind="stable")
        for block in np.array_split(order, len(order) // BLOCK + 1):
            centre = unit[block].mean(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-300)
            radius = np.arccos(np.clip(unit[block] @ centre, -1, 1)).max()
            nearest = np.arccos(np.clip(unit_asked @ centre, -1, 1)) - radius
            open_queries = np.flatnonzero(np.cos(np.maximum(nearest, 0)) >= least)
            query, near = np.nonzero(unit_asked[open_queries] @ unit[block].T >= least[open_queries, None])
            query, near = open_queries[query], block[near]
            other = query_ids[query] != ids[near]
            query, near = query[other], near[other]
            parts.append((query_ids[query], ids[near], cosines(asked[query], vectors[near])))
    return pa.table(_found(*map(np.concatenate, zip(*parts))))


def nearest_neighbours(vectors: DataFrame, is_query: Column) -> DataFrame:
    """The five other vectors nearest to each query by cosine: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and an array ``embedding``; other columns are left out. Equal scores rank by
    ``vec_id``. A vector takes no part if its id is null, if it is null, zero or shorter than the longest, or if it
    holds nulls or numbers that aren't finite. Repeated ids count once. Fewer than five others give fewer rows.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "neighbours")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    sound = sound.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    longest = sound.agg(F.max(F.size("embedding"))).first()[0] or 0
    sound = sound.where(F.size("embedding") == longest).mapInArrow(_binary_rows, "vec_id long, is_query boolean, vector binary")
    # Of equal vectors no query needs more than its five nearest and itself.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    sound.dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(equal)).write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors")
    needed = F.col("copy") <= NEIGHBOURS + 1
    queries = stored.where("is_query")

    on_curves = stored.where(needed | F.col("is_query")).mapInArrow(
        _curve_rows, "curve int, key long, vec_id long, is_query boolean, vector binary"
    )
    ordered = on_curves.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    ordered.mapInArrow(_window_rows, _FOUND).distinct().write.parquet(f"{path}/windows")
    found = spark.read.parquet(f"{path}/windows")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    least = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") == NEIGHBOURS)
    asked = queries.join(least.select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")), "vec_id", "left")

    counts = stored.agg(F.count("*"), F.count_if("is_query")).first()
    row_groups, query_groups = counts[0] // GROUP_VECTORS + 1, counts[1] // GROUP_QUERIES + 1
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "vector", F.coalesce("least", F.lit(-2.0)).alias("least"), of(query_groups).alias("q"), each(row_groups).alias("r"))
    right = spark.read.parquet(f"{path}/vectors").where(needed).select("vec_id", "vector", of(row_groups).alias("r"), each(query_groups).alias("q"))
    checked = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(_check_group, _FOUND)
    ranked = checked.unionByName(found).distinct().withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def _binary_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of their components, with 0.0 for -0.0 so that equal vectors have equal bytes."""
    for batch in batches:
        rows = [(np.asarray(v) + 0.0).tobytes() for v in batch.column("embedding").to_numpy(zero_copy_only=False)]
        columns = {"vec_id": batch.column("vec_id"), "is_query": batch.column("is_query"), "vector": pa.array(rows, pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 50 == 0)
