"""Spelling variants: words of a corpus that differ by one character, grouped under the form that is far more common.

Every edit of every word is made, but none leaves its task unless a Bloom filter of the vocabulary holds it. The few
that pass are joined to the vocabulary itself, which removes the false ones. The filter has a section for each word
length and is cut into parts of bounded size, so it can be sent to all executors however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sharing import Shared
from tidewater.llm.texts import mix
from tidewater.session import run_dir

# Words have letters of Latin-1 only, so each character is one byte there.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 7, 2
# A word's form is at least so many times as common as the word.
MIN_RATIO = 10

BITS_PER_WORD = 24
# A larger filter is sent and probed in several parts of this size.
MAX_FILTER_BYTES = 32 << 20
# Longer words share one section of the filter.
MAX_SECTION = 64
# Words counted in a task before it passes their counts on, and letters whose edits are made at once.
_MAX_COUNTED, _MAX_LETTERS = 1_000_000, 1 << 18

_VALUES = np.random.Generator(np.random.PCG64(12)).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``: how often each run of at least ``min_length`` letters occurs in ``text``; A-Z count as a-z.

    Null texts have no words.
    """
    letters = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                # Lower-casing bytes leaves letters other than A-Z alone.
                counts.update(letters.findall((text or "").encode().lower().decode()))
                if len(counts) > _MAX_COUNTED:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Letters:
    """The letters of some words end to end, one byte each, with sums that give the hash of any edited word."""

    words: list[str]

    def __post_init__(self) -> None:
        self.data = np.frombuffer("".join(self.words).encode("latin-1"), dtype=np.uint8)
        self.length = np.fromiter(map(len, self.words), dtype=np.int64, count=len(self.words))
        self.end = np.cumsum(self.length)
        self.start = self.end - self.length
        self.word = np.repeat(np.arange(len(self.words)), self.length)
        self.place = np.arange(len(self.data)) - self.start[self.word]
        powers = np.full(int(self.length.max(initial=0)) + 1, _STEP, dtype=np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)[self.place]
        self.sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[self.data] * self.power, out=self.sums[1:])
        self.hash = self.sums[self.end] - self.sums[self.start]

    def without_letter(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters to leave out, each giving another word, and the hashes of what is left."""
        # Leaving out any letter of a run of equal ones gives the same word; the last one of the run is taken.
        last = np.append(self.data[1:] != self.data[:-1], True) | (self.place == self.length[self.word] - 1)
        at = np.flatnonzero(last)
        word = self.word[at]
        before = self.sums[at] - self.sums[self.start[word]]
        return at, before + (self.sums[self.end[word]] - self.sums[at + 1]) * _BACK

    def with_letter(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters that ``letter`` may replace, as they are smaller, and the hashes of the words it gives."""
        at = np.flatnonzero(self.data < letter)
        return at, self.hash[self.word[at]] + (_VALUES[letter] - _VALUES[self.data[at]]) * self.power[at]


@dataclass
class Sections:
    """Where the words of each length lie in the filter: 64-bit blocks, in proportion to their number."""

    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, counts: dict[int, int]) -> Sections:
        size = np.zeros(MAX_SECTION + 1, dtype=np.int64)
        for length, n in counts.items():
            size[length] = n * BITS_PER_WORD // 64 + 1
        return cls(np.cumsum(size) - size, size)

    def places(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word and its five bits there; block -1 where no word has this length."""
        hashes, length = mix(hashes), np.minimum(length, MAX_SECTION)
        size = self.size[length]
        block = (hashes >> np.uint64(32)).astype(np.int64) * size >> 32
        bits = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return np.where(size > 0, self.first[length] + block, -1), bits


def _word_groups(batch: pa.RecordBatch) -> Iterator[tuple[Letters, pa.RecordBatch]]:
    """The rows of a batch in groups with a bounded number of letters, or of one word."""
    words = batch.column("word").to_pylist()
    ends = np.cumsum([len(w) for w in words])
    first = 0
    while first < len(words):
        so_far = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, so_far + _MAX_LETTERS, side="right")))
        yield Letters(words[first:last]), batch.slice(first, last - first)
        first = last


def _filter_part(vocabulary: DataFrame, sections: Sections, first: int, size: int) -> np.ndarray:
    """The blocks ``first`` to ``first + size`` of the filter, each the union of its words' bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, _ in _word_groups(batch):
                block, bits = sections.places(letters.hash, letters.length)
                inside = (block >= first) & (block < first + size)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array((block[inside] - first).astype(np.int32)), "bits": pa.array(bits[inside].view(np.int64))
                })

    blocks = vocabulary.select("word").mapInArrow(run, "block int, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    part = np.zeros(size, dtype=np.uint64)
    part[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return part


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced character, once: ``a``, ``n_a``, ``b``, ``n_b``.

    ``vocabulary`` has distinct words and their counts ``n``; it is read several times, so store it first.
    """
    spark = vocabulary.sparkSession
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(MAX_SECTION)).alias("length")).count().collect()
    sections = Sections.of({row["length"]: row["count"] for row in lengths})
    # At most one row for each letter of Latin-1.
    alphabet = sorted(ord(r.c) for r in vocabulary.select(F.explode(F.split("word", "")).alias("c")).where("c != ''").distinct().collect())
    total, most = int(sections.size.sum()), MAX_FILTER_BYTES // 8
    passed = None
    for first in range(0, max(total, 1), most):
        shared = Shared(spark, _filter_part(vocabulary, sections, first, min(most, total - first)))
        edits = vocabulary.mapInArrow(_edits_in(shared, sections, first, alphabet), "a string, n_a long, b string")
        passed = edits if passed is None else passed.unionByName(edits)
    return passed.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b").select("a", "n_a", "b", "n_b")


def _edits_in(
    shared: Shared, sections: Sections, first: int, alphabet: list[int]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that makes all edits of its words and keeps those that the shared part of the filter holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.get()

        def held(hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
            block, bits = sections.places(hashes, length)
            inside = np.flatnonzero((block >= first) & (block < first + len(part)))
            return inside[part[block[inside] - first] & bits[inside] == bits[inside]]

        for batch in batches:
            for letters, rows in _word_groups(batch):
                of, edited = [], []
                at, hashes = letters.without_letter()
                for k in at[held(hashes, letters.length[letters.word[at]] - 1)].tolist():
                    word, place = letters.words[letters.word[k]], letters.place[k]
                    of.append(letters.word[k])
                    edited.append(word[:place] + word[place + 1 :])
                for letter in alphabet:
                    at, hashes = letters.with_letter(letter)
                    for k in at[held(hashes, letters.length[letters.word[at]])].tolist():
                        word, place = letters.words[letters.word[k]], letters.place[k]
                        of.append(letters.word[k])
                        edited.append(word[:place] + chr(letter) + word[place + 1 :])
                source = rows.take(pa.array(of, pa.int64()))
                yield pa.RecordBatch.from_arrays([source.column("word"), source.column("n"), pa.array(edited, pa.string())], ["a", "n_a", "b"])

    return run


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends. Forms must not lead back to a word.

    Each round follows twice as many steps at once and is stored in the shared folder.
    """
    spark, folder = forms.sparkSession, run_dir(forms.sparkSession, "forms")
    steps, turn = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while True:
        steps.write.parquet(f"{folder}/{turn}")
        steps = spark.read.parquet(f"{folder}/{turn}")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        turn += 1


def group_variants(words: DataFrame, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Each word with its near words and the form it is a variant of, given distinct words and their counts ``n``.

    Returns ``word``, ``form`` (the near word of largest ``n``, the smallest of equals, if it is ``min_ratio`` times
    as common; else null), ``root`` (where following the forms ends; the word itself if it has none), ``n``, ``n_near``
    and ``form_n``. Words seen less than ``min_count`` times take no part. An empty table gives an empty one.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "spelling")
    words.where(F.col("n") >= min_count).select("word", "n").write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    near_words(vocabulary).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    sides = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    sides = sides.union(pairs.select("a", "n_a", "b", "n_b")).union(pairs.select("b", "n_b", "a", "n_a"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    grouped = sides.groupBy("word").agg(F.first("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= min_ratio * F.col("n")
    grouped.select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", "n_near", F.when(common, -F.col("best.less")).alias("form_n")
    ).write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    roots = last_forms(grouped.where("form is not null"))
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return grouped.where("form is null").withColumn("root", F.col("word")).select(*columns).unionByName(
        grouped.where("form is not null").join(roots, "word").select(*columns)
    )
