"""Scoring texts with a weighted backoff automaton of the whole corpus.

The model knows every run of up to three words that occurs in training. Its states are the runs of up to two words; an
arc leads from a state over a word that follows it there, and weighs the word's smoothed log-probability. Where a word
has no arc, the failure arc leads to the state with one word fewer, for the weight that is left to such words. A text
is scored in one traversal from left to right.

The automaton grows with the corpus, so no task holds it whole. Texts are handled in portions. A portion sends its
distinct runs to the tasks they belong to by their hash; these add up what all portions say of a run and send the sums
back. From them the portion builds the states and arcs that its own texts can reach. A frequent run comes once from
each portion, so it burdens no task.

A word is smoothed with a prior: ``PRIOR`` more words are taken to follow each state, spread as after one word fewer.
So a failure arc's weight depends only on how often its state occurs, and states with very many arcs need no task that
sees them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import Texts, mix, slices
from tidewater.session import run_dir, table_path

LONGEST_RUN = 3
ADDED = 0.1
PRIOR = 100.0
# Stands for the end of a text among the hashes of words.
END = np.uint64(1)
# Tokens whose runs are sent together. Larger portions repeat fewer runs and take more memory.
PORTION_TOKENS = 700_000
# Bytes of the corpus for each group of runs that is added up at once.
GROUP_BYTES = 8 << 20
NO_WORD = -1

_PORTION = "portion long, doc_id array<long>, held_out array<boolean>, sizes array<int>, distinct int, words binary, places binary"
_ASKED = "portion long, part int, runs int, keys binary, own binary"
_TOTALS = "portion long, part int, runs int, totals binary, words long, trained long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with A-Z in lower case and an end after each text, and the tokens of each text."""
    return np.insert(texts.word_hashes(fold=True), texts.first_word[1:], END), texts.n_words + 1


def unigram_weight(n: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """The log-probability of words seen ``n`` times, with 0.1 added to each count and one word kept for the unseen."""
    return np.log10((n + ADDED) / (total + ADDED * (distinct + 1)))


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers: all first bytes, then all second bytes and so on, as high bytes are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), dtype=np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass
class Portion:
    """Some texts: the number of their first row, their ids, and the word hashes of all of them end to end."""

    number: int
    doc_id: list[int | None]
    held_out: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs as sorted keys, and for each length the run that ends at each token, or -1.

        The two lowest bits of a key are the run's length.
        """
        before = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        key, keys, ends = self.hashes, [], []
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:
                key = np.append(np.uint64(0), mix(key[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[1:]))
            ends.append(np.flatnonzero(before >= length - 1))
            keys.append(key[ends[-1]] & ~np.uint64(3) | np.uint64(length))
        distinct, run = np.unique(np.concatenate(keys), return_inverse=True)
        at = np.full((LONGEST_RUN, len(self.hashes)), -1, dtype=np.int32)
        for row, end, found in zip(at, ends, np.split(run, np.cumsum([len(e) for e in ends])[:-1])):
            row[end] = found
        return distinct, at


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Portion]:
    """The texts of a task in order, cut into portions between texts."""

    def join() -> Portion:
        numbers, ids, held_out, sizes, hashes = zip(*waiting)
        return Portion(numbers[0], sum(ids, []), *map(np.concatenate, (held_out, sizes, hashes)))

    waiting, size = [], 0
    for batch in batches:
        for texts in slices(batch.column("text")):
            hashes, sizes = tokens(texts)
            rows = batch.slice(texts.first_row, len(texts))
            held_out = rows.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            waiting.append((rows.column("row")[0].as_py(), rows.column("doc_id").to_pylist(), held_out, sizes, hashes))
            size += len(hashes)
            if size >= PORTION_TOKENS:
                yield join()
                waiting, size = [], 0
    if waiting:
        yield join()


def _portion_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each portion: its distinct words, frequent ones first, and which of them stands at each token."""
    for portion in _portions(batches):
        words, places, n = np.unique(portion.hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(words), dtype=np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        row = {
            "portion": portion.number, "doc_id": portion.doc_id, "held_out": portion.held_out.tolist(), "sizes": portion.sizes.tolist(),
            "distinct": len(words), "words": _pack(words[order]), "places": _pack(rank[places]),
        }
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _portion_of(row: dict) -> Portion:
    """The portion that a row of ``_portion_rows`` holds."""
    sizes = np.array(row["sizes"])
    words = _unpack(row["words"], row["distinct"], np.uint64)
    return Portion(row["portion"], row["doc_id"], np.array(row["held_out"], dtype=bool), sizes, words[_unpack(row["places"], int(sizes.sum()), np.int32)])


def _add_up(table: pa.Table) -> pa.Table:
    """How often each run of a group occurs in all training texts, for every portion that named it.

    ``words`` and ``trained`` add up to the distinct words and all words of training.
    """
    sizes = table["runs"].to_numpy()
    keys = np.concatenate([np.cumsum(_unpack(k, n, np.uint64), dtype=np.uint64) for k, n in zip(table["keys"].to_pylist(), sizes)])
    own = np.concatenate([_unpack(o, n, np.int32) for o, n in zip(table["own"].to_pylist(), sizes)])
    distinct, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, own, len(distinct)).astype(np.int64)
    of_words = total[distinct & np.uint64(3) == 1]
    first = np.arange(len(sizes)) == 0
    totals = [_pack(total[p]) for p in np.split(place, np.cumsum(sizes)[:-1])]
    columns = {"totals": pa.array(totals, pa.binary()), "words": first * np.count_nonzero(of_words), "trained": first * of_words.sum()}
    return pa.table({c: table[c] for c in ("portion", "part", "runs")} | columns)


class Automaton:
    """The states and arcs that the texts of one portion can reach.

    A state is numbered like the run it stands for; the state before any word is ``NO_WORD``, the last entry of each
    array. ``n`` is how often each run occurs in training, ``at`` has the run of each length that ends at each token.
    A state has an arc for each word that follows it in training, the state before any word for every word.
    """

    def __init__(self, at: np.ndarray, n: np.ndarray, total: int, distinct: int) -> None:
        self.at, self.n = at, n
        size = len(n) + 1
        self.weight, self.target, self.failure = np.zeros(size), np.full(size, NO_WORD), np.full(size, NO_WORD)
        self.words, self.least = np.zeros(size, dtype=np.int8), np.ones(size, dtype=np.int8)
        self.least[NO_WORD] = 0
        self.weight[at[0]] = unigram_weight(n[at[0]], total, distinct)
        self.target[at[0]] = np.where(n[at[0]] > 0, at[0], NO_WORD)
        self.words[at[0]] = 1
        for length in range(1, LONGEST_RUN):
            end = np.flatnonzero(at[length] >= 0)
            run, state, fewer = at[length, end], at[length - 1, end - 1], at[length - 1, end]
            self.weight[run] = np.log10((n[run] + PRIOR * 10 ** self.weight[fewer]) / (n[state] + PRIOR))
            self.target[run] = run if length < LONGEST_RUN - 1 else fewer
            self.failure[run] = fewer
            self.words[run] = length + 1
        self.left = np.append(np.log10(PRIOR / (n + PRIOR)), 0)

    def walk(self, sizes: np.ndarray) -> np.ndarray:
        """The log-probability of each text, read from left to right.

        All texts take a step together, each from its own state; the longest come first, so those at their end drop
        off. The arc of a state of k words over a word completes the run of k + 1 words that ends there.
        """
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        left = np.searchsorted(-sizes[order], -np.arange(int(sizes.max())), side="left")
        scores, state = np.zeros(len(sizes)), np.full(len(sizes), NO_WORD)
        for step, alive in enumerate(left.tolist()):
            state, token = state[:alive], first[:alive] + step
            run = self.at[self.words[state], token]
            while len(stuck := np.flatnonzero(self.n[run] < self.least[state])):
                scores[stuck] += self.left[state[stuck]]
                state[stuck] = self.failure[state[stuck]]
                run[stuck] = self.at[self.words[state[stuck]], token[stuck]]
            scores[:alive] += self.weight[run]
            state = self.target[run]
        scores[order] = scores.copy()
        return scores


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of those that aren't ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10-probability by word counts alone) and ``score`` (by the model). A null
    text counts as empty: it has its end only. Repeated rows are scored and counted each. Without training texts
    all tokens are unseen. Other columns are left out.

    The texts are read twice and must come in the same order both times, as those of a stored table do.
    """
    spark, path = documents.sparkSession, run_dir(documents.sparkSession, "language-model")
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    groups = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    edges = np.arange(groups + 1, dtype=np.uint64)

    def part_of(keys: np.ndarray) -> np.ndarray:
        """The group of each run, in the order of the keys."""
        return (keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct runs of each portion and how often its training texts have them, by group."""
        for portion in _portions(batches):
            keys, at = portion.runs()
            trained = at[:, np.repeat(~portion.held_out, portion.sizes)]
            own = np.bincount(trained[trained >= 0], minlength=len(keys)).astype(np.int32)
            cuts = np.searchsorted(part_of(keys), edges)
            rows = [
                (portion.number, p, b - a, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(own[a:b]))
                for p, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if a < b
            ]
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["portion", "part", "runs", "keys", "own"])

    texts.mapInArrow(ask, _ASKED).groupBy("part").applyInArrow(_add_up, _TOTALS).write.parquet(f"{path}/totals")
    totals = spark.read.schema(_TOTALS).parquet(f"{path}/totals")
    distinct, total = totals.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        portion = _portion_of(left.to_pylist()[0])
        keys, at = portion.runs()
        answers = sorted(zip(*(right[c].to_pylist() for c in ("part", "runs", "totals"))))
        n = np.concatenate([_unpack(data, size, np.int64) for _, size, data in answers])
        if len(n) != len(keys):
            raise ValueError("the texts came in another order when they were read again; store them first")
        starts = np.append(0, np.cumsum(portion.sizes))
        word = n[at[0]]
        return pa.table({
            "doc_id": pa.array(portion.doc_id, pa.int64()),
            "held_out": pa.array(portion.held_out),
            "n_tokens": pa.array(portion.sizes.astype(np.int64)),
            "n_known": pa.array(np.add.reduceat(word > 0, starts[:-1], dtype=np.int64)),
            "base_score": pa.array(np.add.reduceat(unigram_weight(word, total, distinct), starts[:-1])),
            "score": pa.array(Automaton(at, n, total, distinct).walk(portion.sizes)),
        })

    answered = totals.select("portion", "part", "runs", "totals").groupBy("portion")
    scored = texts.mapInArrow(_portion_rows, _PORTION).groupBy("portion").cogroup(answered).applyInArrow(score, _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of nine tenths of them, chosen by their ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_documents(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
