"""Phrase mining: words that stand together far more often than each of them does alone.

Runs of two and three words are counted in weighted automata. Their states are word pairs, an arc leads on by a third
word, and the weights are counts. Each task builds small ones from its sorted runs; those that share a range of pairs
are united, adding their weights. How often the parts of a phrase occur is read from the automata by composition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.sharing import Shared
from tidewater.llm.texts import Texts, mix, slices
from tidewater.session import run_dir, table_path

MIN_COUNT, TOP = 10, 2000
# A phrase is left out if a longer one that holds it has at least this many hundredths of its occurrences.
COVERED_PERCENT = 50
NO_LANGUAGE = "und"

# Words of text for each range of pairs, on average, so that the automata of one range fit a task.
RANGE_WORDS, MIN_RANGES = 1 << 19, 64
# The filter of frequent words has 16 bits a word and at most so many in all. It only spares work, whatever its size.
MAX_FILTER_BITS = 1 << 27

# A-Z as a-z, and a line feed for each character that ends a piece. Words are then runs without white space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(b".,;:!?")] = 10


def _words(batch: pa.RecordBatch) -> Iterator[tuple[Texts, np.ndarray]]:
    """Slices of texts with folded letters, and the symbol of each word.

    A symbol stands for a word of one language in 64 bits.
    """
    column = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
    stored = column.buffers()[2]
    data = _FOLDED[np.frombuffer(stored, dtype=np.uint8)] if stored is not None else np.zeros(0, dtype=np.uint8)
    folded = pa.Array.from_buffers(pa.large_string(), len(column), [None, column.buffers()[1], pa.py_buffer(data)], 0, column.offset)
    languages = batch.column("lang").dictionary_encode()
    salts = np.array(
        [int.from_bytes(hashlib.blake2b(k.encode(), digest_size=8).digest()) for k in languages.dictionary.to_pylist()], dtype=np.uint64
    )
    language = languages.indices.to_numpy()
    for texts in slices(folded):
        salt = salts[language[texts.first_row + texts.text_of_word]]
        yield texts, mix(texts.word_hashes() + salt).view(np.int64)


def _with_language(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")


def count_words(documents: DataFrame) -> DataFrame:
    """``symbol``, ``lang``, ``word`` and ``n``, its occurrences in texts of this language. Fails if two words share a symbol."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            for texts, symbols in _words(batch):
                distinct, first, n = np.unique(symbols, return_index=True, return_counts=True)
                held = texts.data.tobytes()
                words = [held[a:b] for a, b in zip(texts.start[first].tolist(), texts.end[first].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "symbol": pa.array(distinct),
                    "lang": languages.take(pa.array(texts.first_row + texts.text_of_word[first])),
                    "word": pa.array(words, pa.binary()).cast(pa.string()),
                    "n": pa.array(n),
                })

    counted = _with_language(documents).mapInArrow(run, "symbol long, lang string, word string, n long")
    named = F.struct("lang", "word")
    grouped = counted.groupBy("symbol").agg(F.min(named).alias("named"), F.max(named).alias("other"), F.sum("n").alias("n"))
    checked = F.when(F.col("named") == F.col("other"), F.col("named.word")).otherwise(F.raise_error(F.lit("two words have one symbol")))
    return grouped.select("symbol", "named.lang", checked.alias("word"), "n")


@dataclass
class WordFilter:
    """One bit for the symbols of frequent words; other symbols may share it."""

    bits: np.ndarray
    shift: int

    @classmethod
    def of(cls, words: DataFrame) -> WordFilter:
        wanted = max(words.count() * 16, 1 << 15)
        power = min(wanted, MAX_FILTER_BITS - 1).bit_length()
        place = F.shiftrightunsigned("symbol", 64 - power) + 1
        packed = words.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bits = np.zeros((1 << power) // 8, dtype=np.uint8)
        for bucket, part in packed.toLocalIterator():
            bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, dtype=np.uint8)
        return cls(bits, 64 - power)

    def hold(self, symbols: np.ndarray) -> np.ndarray:
        """Which symbols may be of frequent words; all others surely are not."""
        place = symbols.view(np.uint64) >> np.uint64(self.shift)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def range_of(first: np.ndarray, second: np.ndarray, n_ranges: int) -> np.ndarray:
    """The range that a pair of symbols lies in. Pairs of one common word spread over all ranges."""
    spread = mix(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64))
    return (spread >> np.uint64(33)).astype(np.int64) * n_ranges >> 31


@dataclass
class CountAutomaton:
    """Sorted pairs of symbols with their counts, and for each pair the sorted symbols that follow it with theirs."""

    first: np.ndarray
    second: np.ndarray
    count: np.ndarray
    arcs: np.ndarray
    third: np.ndarray
    arc_count: np.ndarray

    SCHEMA = "range int, first array<long>, second array<long>, count array<long>, arcs array<long>, third array<long>, arc_count array<long>"

    @classmethod
    def build(
        cls, first: np.ndarray, second: np.ndarray, count: np.ndarray, origin: np.ndarray, third: np.ndarray, arc_count: np.ndarray
    ) -> CountAutomaton:
        """From pairs and triples in any order, adding the counts of equal ones. ``origin`` is each triple's pair."""
        order = np.lexsort((second, first))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
        starts = np.flatnonzero(new)
        state = np.empty(len(order), dtype=np.int64)
        state[order] = np.cumsum(new) - 1
        counts = np.add.reduceat(count[order], starts) if len(order) else count
        from_state = state[origin]
        arc_order = np.lexsort((third, from_state))
        new = np.ones(len(arc_order), dtype=bool)
        new[1:] = (from_state[arc_order][1:] != from_state[arc_order][:-1]) | (third[arc_order][1:] != third[arc_order][:-1])
        arc_starts = np.flatnonzero(new)
        arc_counts = np.add.reduceat(arc_count[arc_order], arc_starts) if len(arc_order) else arc_count
        arcs = np.bincount(from_state[arc_order][arc_starts], minlength=len(starts))
        return cls(first[order][starts], second[order][starts], counts, arcs, third[arc_order][arc_starts], arc_counts)

    @classmethod
    def union(cls, table: pa.Table) -> CountAutomaton:
        """One automaton with the added counts of all those in a table's rows."""
        names = ("first", "second", "count", "arcs", "third", "arc_count")
        first, second, count, arcs, third, arc_count = (table[c].combine_chunks().flatten().to_numpy() for c in names)
        return cls.build(first, second, count, np.repeat(np.arange(len(arcs)), arcs), third, arc_count)

    @property
    def origin(self) -> np.ndarray:
        """The pair that each arc starts from."""
        return np.repeat(np.arange(len(self.arcs)), self.arcs)

    def frequent(self, min_count: int) -> CountAutomaton:
        """What occurs often enough. A triple is never more frequent than its pair, so no arc loses its start."""
        pairs, triples = self.count >= min_count, self.arc_count >= min_count
        arcs = np.bincount(self.origin[triples], minlength=len(self.arcs))
        return CountAutomaton(
            self.first[pairs], self.second[pairs], self.count[pairs], arcs[pairs], self.third[triples], self.arc_count[triples]
        )

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each given pair, read symbol by symbol: first among the first ones, then among their followers."""
        low, high = np.searchsorted(self.first, first), np.searchsorted(self.first, first, side="right")
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = np.zeros(len(first), dtype=bool)
            less[open_] = self.second[middle[open_]] < second[open_]
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        return low

    def in_ranges(self, n_ranges: int) -> pa.RecordBatch:
        """A row for each range that has pairs, with its part of the automaton."""
        of_pair = range_of(self.first, self.second, n_ranges)
        order = np.argsort(of_pair, kind="stable")
        ranges, starts = np.unique(of_pair[order], return_index=True)
        arc_order = np.argsort(of_pair[self.origin], kind="stable")
        cuts = np.append(starts, len(order)).astype(np.int32)
        arc_cuts = np.append(0, np.cumsum(self.arcs[order]))[cuts].astype(np.int32)
        lists = lambda cuts, values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))
        return pa.RecordBatch.from_pydict({
            "range": pa.array(ranges.astype(np.int32)),
            "first": lists(cuts, self.first[order]),
            "second": lists(cuts, self.second[order]),
            "count": lists(cuts, self.count[order]),
            "arcs": lists(cuts, self.arcs[order]),
            "third": lists(arc_cuts, self.third[arc_order]),
            "arc_count": lists(arc_cuts, self.arc_count[arc_order]),
        })


def count_runs(documents: DataFrame, frequent: WordFilter, n_ranges: int, min_count: int) -> DataFrame:
    """The automata of all runs that occur ``min_count`` times or more, a row for each range of pairs."""
    shared = Shared(documents.sparkSession, frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.get()
        for batch in batches:
            for texts, symbols in _words(batch):
                ends = np.append(0, np.cumsum((texts.data >= 10) & (texts.data <= 13)))
                in_text, common = texts.text_of_word, frequent.hold(symbols)
                together = (in_text[1:] == in_text[:-1]) & (ends[texts.start[1:]] == ends[texts.end[:-1]]) & common[1:] & common[:-1]
                at = np.flatnonzero(together)
                origin = np.flatnonzero(together[np.minimum(at + 1, len(together) - 1)] & (at + 1 < len(together)))
                ones = np.ones(len(at), dtype=np.int64)
                yield CountAutomaton.build(
                    symbols[at], symbols[at + 1], ones, origin, symbols[at[origin] + 2], ones[: len(origin)]
                ).in_ranges(n_ranges)

    def unite(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([CountAutomaton.union(table).frequent(min_count).in_ranges(n_ranges)])

    return _with_language(documents).mapInArrow(build, CountAutomaton.SCHEMA).groupBy("range").applyInArrow(unite, CountAutomaton.SCHEMA)


def phrase_counts(automata: DataFrame, n_ranges: int) -> DataFrame:
    """Each phrase in the automata and the counts of its parts.

    ``first``, ``second``, ``third`` (null for pairs), ``a`` (its count), ``head`` and ``tail`` (of a triple's first and
    last two words) and ``longer`` (of the most frequent triple that holds a pair; null for triples).
    """

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                held = CountAutomaton.union(pa.Table.from_batches([batch.slice(row, 1)]))
                second = held.second[held.origin]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(range_of(second, held.third, n_ranges).astype(np.int32)),
                    "first": pa.array(held.first[held.origin]), "second": pa.array(second), "third": pa.array(held.third),
                    "a": pa.array(held.arc_count), "head": pa.array(held.count[held.origin]),
                })

    def compose(phrases: pa.Table, automaton: pa.Table) -> pa.Table:
        held = CountAutomaton.union(automaton)
        second, third, a = (phrases[c].to_numpy() for c in ("second", "third", "a"))
        tail = held.compose(second, third)
        longer = np.zeros(len(held.first), dtype=np.int64)
        np.maximum.at(longer, held.origin, held.arc_count)
        np.maximum.at(longer, tail, a)
        none = pa.nulls(len(longer), pa.int64())
        of_triples = phrases.drop_columns(["range"]).append_column("tail", pa.array(held.count[tail]))
        of_triples = of_triples.append_column("longer", pa.nulls(len(a), pa.int64()))
        of_pairs = [pa.array(held.first), pa.array(held.second), none, pa.array(held.count), none, none, pa.array(longer)]
        return pa.concat_tables([of_triples, pa.table(of_pairs, names=of_triples.column_names)])

    columns = "first long, second long, third long, a long, head long"
    listed = automata.mapInArrow(triples, f"range int, {columns}")
    return listed.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(compose, f"{columns}, tail long, longer long")


def _exact(count: Column) -> Column:
    return count.cast("decimal(16,0)")


def _score(a: Column, left: Column, right: Column) -> Column:
    """A million times a² / (left · right), rounded down. Decimals hold the products exactly."""
    share = F.lit(1_000_000).cast("decimal(7,0)") * _exact(a) * _exact(a)
    return F.call_function("div", share, _exact(left) * _exact(right))


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The strongest phrases of two and three words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words lie between spaces and tabs, and a phrase never goes past ``.,;:!?`` or the end of a line; A-Z count as a-z.
    ``a`` is the phrase's count, at least ``min_count``. It is cut in two where the parts hold together least; ``l`` and
    ``r`` are their counts, ``n`` is that of all words, and ``score`` is 1,000,000 · a² / (l · r), rounded down. Phrases
    that mostly occur inside a longer one are left out. Ties go to the more frequent, then to the smaller phrase.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time. Other columns play no part.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "phrases")
    count_words(documents).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    languages = words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_ranges = max(MIN_RANGES, n_words // RANGE_WORDS)
    frequent = words.where(F.col("n") >= min_count)
    count_runs(documents, WordFilter.of(frequent), n_ranges, min_count).write.parquet(f"{folder}/automata")
    phrases = phrase_counts(spark.read.parquet(f"{folder}/automata"), n_ranges)
    phrases = phrases.where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
    for k, part in enumerate(("first", "second", "third")):
        named = frequent.select(F.col("symbol").alias(part), F.col("word").alias(f"word_{k}"), F.col("n").alias(f"n_{k}"), *(["lang"] if k == 0 else []))
        phrases = phrases.join(named, part, "left" if k == 2 else "inner")
    cut = lambda left, right: F.struct(_score(F.col("a"), left, right).alias("score"), left.alias("l"), right.alias("r"))
    early = cut(F.col("n_0"), F.coalesce("tail", "n_1"))
    late = F.when(F.col("third").isNotNull(), cut(F.col("head"), F.col("n_2")))
    phrases = phrases.select("lang", F.concat_ws(" ", "word_0", "word_1", "word_2").alias("phrase"), "a", early.alias("early"), late.alias("late"))
    weakest = F.when(F.col("late.score") < F.col("early.score"), F.col("late")).otherwise(F.col("early"))
    phrases = phrases.select("lang", "phrase", "a", weakest.alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), F.col("score").cast("long").alias("score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(table_path(tables_dir, "documents")).select("lang", "text"))
