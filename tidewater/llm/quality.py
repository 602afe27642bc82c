"""Line-first cleaning: lines that fail a rule are removed, then documents that lost too much are rejected.

Navigation bars, cookie notices and rows of symbols sit on lines of their own, so they are judged per line and
cut out. A document goes only when most of it was such lines, when it is too short, or when it repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import Texts, slices, sum_by_text
from tidewater.session import table_path

# Phrases of pages, not of their contents. A line that holds one is removed if it has at most 40 words.
BOILERPLATE = (
    "all rights reserved",
    "terms of service",
    "terms of use",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "accept all cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "skip to content",
    "click here to",
    "add to cart",
    "powered by wordpress",
    "lorem ipsum",
    "licensed under the",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
)
MAX_BOILERPLATE_WORDS = 40
# A line with this share of words that are separators, or that end in a run of symbols, is not prose.
MAX_SEPARATOR_SHARE = 0.25
MAX_NOISY_SHARE = 0.5
# A document that loses more than this share of its words is rejected.
MAX_LOST_SHARE = 0.4
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_SEPARATORS = np.frombuffer(b"|/>-*#=~_+", dtype=np.uint8)
_NOISE = np.frombuffer(b"#*$%&|<>!?=~_^@", dtype=np.uint8)
_PHRASES = re.compile(b"|".join(re.escape(p.encode()) for p in BOILERPLATE), re.IGNORECASE)


def _repeats(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one, and which equal an earlier one, of the same text."""
    order = np.lexsort((value, text))
    same = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    any_equal, earlier = np.zeros(len(text), dtype=bool), np.zeros(len(text), dtype=bool)
    earlier[order[1:][same]] = True
    any_equal[order[1:][same]] = True
    any_equal[order[:-1][same]] = True
    return any_equal, earlier


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all texts start and end; the line feeds between them belong to neither."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate((texts.bounds[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((texts.bounds[1:], breaks)), kind="stable")
    return start, end


def _failing_lines(texts: Texts, start: np.ndarray, end: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Which lines fail the punctuation, navigation or boilerplate rule. A line without words never fails."""
    n_words = np.diff(first_word)
    last = texts.data[texts.end - 1] if len(texts.end) else texts.data[:0]
    before = texts.data[np.maximum(texts.end - 2, 0)] if len(texts.end) else last
    length = texts.end - texts.start
    noisy = np.isin(last, _NOISE) & np.isin(before, _NOISE) & (length > 1)
    separator = (length == 1) & np.isin(last, _SEPARATORS)

    def per_line(flags: np.ndarray) -> np.ndarray:
        totals = np.concatenate(([0], np.cumsum(flags)))
        return np.diff(totals[first_word])

    failing = per_line(noisy) > MAX_NOISY_SHARE * n_words
    failing |= per_line(separator) > MAX_SEPARATOR_SHARE * n_words
    # Texts lie end to end, so each is searched by itself.
    data, bounds = texts.data.tobytes(), texts.bounds.tolist()
    found = np.array([m.start() for a, b in zip(bounds, bounds[1:]) for m in _PHRASES.finditer(data, a, b)], dtype=np.int64)
    lines = np.searchsorted(start, found, side="right") - 1
    failing[lines[n_words[lines] <= MAX_BOILERPLATE_WORDS]] = True
    return failing & (n_words > 0)


def _measure(texts: Texts, with_text: bool) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """The counts of each text and, if wanted, what is left of it."""
    data = texts.data
    in_text = texts.text_of_word
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    word_chars = np.concatenate(([0], np.cumsum(characters[texts.end] - characters[texts.start])))
    start, end = _lines(texts)
    line_words = np.searchsorted(texts.start, np.append(start, len(data)))
    n_line_words = np.diff(line_words)
    line_text = np.searchsorted(texts.bounds[1:], start, side="right")
    # An empty text's one line starts where the next text does; it has no words, so its place does not matter.
    filled = n_line_words > 0
    line_text = line_text[filled]
    _, repeated_line = _repeats(line_text, texts.hashes(start[filled], end[filled]))

    words = texts.word_hashes()
    in_window = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        triple = (words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
        whole = np.flatnonzero(in_text[:-2] == in_text[2:])
        twice = whole[_repeats(in_text[whole], triple[whole])[0]]
        for shift in range(3):
            in_window[twice + shift] = True

    failing = _failing_lines(texts, start, end, line_words)
    count = lambda of, weights=None: np.bincount(of, weights, minlength=len(texts)).astype(np.int64)
    counts = {
        "n_words": texts.n_words,
        "word_chars": np.diff(word_chars[texts.first_word]),
        "n_symbols": sum_by_text(texts, np.flatnonzero(np.isin(data, _SYMBOLS))),
        "n_dup_lines": count(line_text[repeated_line]),
        "n_repeat_words": count(in_text[in_window]),
        "n_lost_words": count(line_text, np.where(failing, n_line_words, 0)[filled]),
    }
    left = []
    if with_text:
        kept = np.ones(len(data) + 1, dtype=bool)
        for k in np.flatnonzero(failing):
            kept[start[k] : end[k] + 1] = False
        # The line feed after a removed line goes with it, but the next text's first byte stays.
        kept[texts.bounds[1:-1]] |= ~failing[np.searchsorted(start, texts.bounds[1:-1], side="right") - 1]
        left = [data[a:b][kept[a:b]].tobytes() for a, b in zip(texts.bounds, texts.bounds[1:])]
    return counts, left


def clean_documents(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """Judge every document by its lines: the input's columns, then the counts and verdicts.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``n_lost_words`` (words on lines that fail a rule), ``base_failed`` (under 50 words, or over half of them in
    repeated windows) and ``kept`` (false if ``base_failed`` or if over 40% of the words were lost).

    With ``with_text`` the column ``text`` comes back without the failing lines. A null or empty text has no words
    and is rejected. Equal rows are judged alike. Input columns named like a result column are replaced.
    """
    carried = [c for c in documents.columns if c not in (*COUNTS, "base_failed", "kept") and (with_text or c != "text")]
    schema = documents.select(*carried).schema
    for c in COUNTS:
        schema = schema.add(c, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                counts, left = _measure(texts, with_text)
                rows = batch.slice(texts.first_row, len(texts))
                columns = [pa.array(left, pa.binary()).cast(pa.string()) if c == "text" else rows.column(c) for c in carried]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(counts[c]) for c in COUNTS)], [*carried, *COUNTS])

    measured = documents.select(*dict.fromkeys([*carried, "text"])).mapInArrow(run, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    lost = F.col("n_lost_words") > MAX_LOST_SHARE * F.col("n_words")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and verdict of every document."""
    return clean_documents(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
