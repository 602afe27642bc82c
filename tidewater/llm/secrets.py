"""Secrets in texts: known formats by pattern, others by a tagger that learns what surrounds them.

Passwords and keys of known form are found by patterns. They also serve as examples for a linear-chain conditional
random field, which tags every word as the begin or the inside of a secret or as neither, from the word's shape, its
neighbours and traits of the whole text. The best tags of a text are found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.sharing import Shared
from tidewater.llm.texts import Texts, slices
from tidewater.session import table_path

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGNMENT = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
MIN_VALUE = 8
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
MIN_ACCESS_KEY = 16
HEX = re.compile(rb"[0-9a-f]+")
MIN_HEX = 32
# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "tagged")
REPLACEMENT = b"[secret]"

# Documents that the tagger learns from at most, and words on either side of an example.
SAMPLE_DOCUMENTS = 4_000
CONTEXT_WORDS = 12
# How much likelier than the examples say a word counts as no secret, as a logarithm: better miss one than hide text.
CAUTION = 3.0
OUTSIDE, BEGIN, INSIDE = range(3)
_SHAPES, _FILES = 4096, 16
_ROUNDS, _STEP, _DECAY = 80, 0.3, 1e-2
_MIN_SEEN = 8
_TRIM = b"\"'.,;:!?()[]{}<>*|"

_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LOWER = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
_JOINT = np.isin(np.arange(256), list(b"=:_-+/@"))


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """The start, kind and end of every secret of known form, in bytes."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    return sorted(found)


def texts_with_patterns(texts: Texts) -> list[int]:
    """The texts that may hold a secret of known form; all others surely don't."""
    folded, raw = texts.data.tobytes().lower(), texts.data.tobytes()
    places = []
    for data, words in ((folded, KEYWORDS), (raw, (b"AKIA",))):
        for word in words:
            at = data.find(word)
            while at >= 0:
                places.append(at)
                at = data.find(word, at + 1)
    run = np.append(0, np.cumsum(_IS_HEX[texts.data], dtype=np.int64))
    long_runs = np.flatnonzero(run[MIN_HEX:] - run[:-MIN_HEX] == MIN_HEX)
    return np.unique(np.searchsorted(texts.bounds, np.append(long_runs, np.array(places, dtype=np.int64)), side="right") - 1).tolist()


def features(texts: Texts) -> np.ndarray:
    """Four numbers for each word: its shape, hashes of the words before and after it, and the kind of text it is in."""
    start, end = texts.start, texts.end

    def count(flags: np.ndarray) -> np.ndarray:
        totals = np.append(0, np.cumsum(flags, dtype=np.int64))
        return totals[end] - totals[start]

    length, digits, upper, lower = end - start, *(count(c[texts.data]) for c in (_DIGIT, _UPPER, _LOWER))
    changes = count(np.append(False, _DIGIT[texts.data][1:] != _DIGIT[texts.data][:-1]))
    grade = lambda values, *steps: np.searchsorted(steps, values, side="right")
    shape = grade(length, 3, 5, 8, 12, 16, 24, 32)
    for values, size in (
        (grade(digits / length, 0.01, 0.3, 0.9), 4),
        (grade(changes, 1, 3, 6), 4),
        (grade(upper / length, 0.01, 0.5), 3),
        (lower > 0, 2),
        (count(_JOINT[texts.data]) > 0, 2),
    ):
        shape = shape * size + values
    hashed = texts.word_hashes(fold=True).view(np.int64)
    before, after = np.append(0, hashed[:-1])[: len(hashed)], np.append(hashed[1:], 0)[: len(hashed)]
    filled = texts.n_words > 0
    before[texts.first_word[:-1][filled]] = 0
    after[texts.first_word[1:][filled] - 1] = 0
    in_text, n = texts.text_of_word, np.maximum(texts.n_words, 1)
    numeric = np.bincount(in_text, digits > 0, minlength=len(texts)) / n
    joined = np.bincount(in_text, count(_JOINT[texts.data]) > 0, minlength=len(texts)) / n
    file = grade(numeric, 0.01, 0.05, 0.2) * 4 + grade(joined, 0.01, 0.05, 0.2)
    return np.column_stack((shape, before, after, file[in_text]))


def weight_rows(found: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The rows of a tagger's weights for some features; ``words`` are the neighbours it knows, sorted."""
    rows = found.copy()
    for column in (1, 2):
        place = np.minimum(np.searchsorted(words, found[..., column]), len(words) - 1)
        known = words[place] == found[..., column]
        rows[..., column] = _SHAPES + _FILES + np.where(known, (column - 1) * len(words) + place + 1, 0)
    rows[..., 3] += _SHAPES
    return rows


@dataclass
class Tagger:
    """A conditional random field: the neighbours it knows, weights of each feature for each tag, and of tag after tag."""

    words: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def tag(self, texts: Texts) -> np.ndarray:
        """The tags of all words that together score best in each text.

        A word scores so much better outside than otherwise, nearly always, that no neighbour can change it. Such
        words cut a text into short runs, and only these go through the Viterbi algorithm.
        """
        tags = np.zeros(len(texts.start), dtype=np.int64)
        if not len(tags):
            return tags
        scores = self.weights[weight_rows(features(texts), self.words)].sum(axis=1)
        open_words = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= 2 * (self.moves.max() - self.moves.min())
        at = np.flatnonzero(open_words)
        text = texts.text_of_word[at]
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
        for run in np.split(at, cuts) if len(at) else []:
            tags[run] = self._best(scores[run])
        return tags

    def _best(self, scores: np.ndarray) -> list[int]:
        """The best tags of a run of words with none or an outside word on either side."""
        best, origins = self.moves[OUTSIDE] + scores[0], []
        for word in scores[1:]:
            ways = best[:, None] + self.moves
            origins.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + word
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for origin in reversed(origins):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]


def fit_tagger(sequences: np.ndarray, tags: np.ndarray) -> Tagger:
    """Fit the weights to windows of equal length by gradient steps on their log-likelihood.

    ``sequences`` has a row of features for each word of each window, ``tags`` the true tags.
    """
    words, seen = np.unique(sequences[..., 1:3], return_counts=True)
    words = np.append(words[seen >= _MIN_SEEN], np.iinfo(np.int64).max)
    size = _SHAPES + _FILES + 2 * len(words) + 1
    weights, moves = np.zeros((size, 3)), np.zeros((3, 3))
    if not len(tags):
        weights[:, OUTSIDE] = 1.0
        return Tagger(words, weights, moves)
    # What few examples have teaches chance, such as a rare word beside a secret. It counts as one common feature.
    used, place, seen = np.unique(weight_rows(sequences, words), return_inverse=True, return_counts=True)
    common = seen >= _MIN_SEEN
    place = np.where(common, np.cumsum(common), 0)[place].reshape(sequences.shape)
    used, n_words = np.append(size, used[common]), tags.shape[1]
    true_tags, true_moves = np.eye(3)[tags], np.zeros((3, 3))
    np.add.at(true_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1.0)
    own, seen_own, seen_moves = np.zeros((len(used), 3)), np.full((len(used), 3), 1e-6), np.full((3, 3), 1e-6)

    def add(x: np.ndarray, axis: int) -> np.ndarray:
        a, b, c = np.moveaxis(x, axis, 0)
        return np.logaddexp(np.logaddexp(a, b), c)

    for _ in range(_ROUNDS):
        scores = own[place].sum(axis=2)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, n_words):
            ahead[:, k] = add(ahead[:, k - 1, :, None] + moves, 1) + scores[:, k]
            behind[:, -k - 1] = add((behind[:, -k] + scores[:, -k])[:, None] + moves, 2)
        total = add(ahead[:, -1], 1)[:, None, None]
        wrong = (true_tags - np.exp(ahead + behind - total)).reshape(-1, 3)
        pairs = ahead[:, :-1, :, None] + moves + (behind + scores)[:, 1:, None]
        steps = true_moves - np.exp(pairs - total[..., None]).sum(axis=(0, 1))
        gradient = np.column_stack([
            np.bincount(place.reshape(-1, 4).T.ravel(), np.tile(wrong[:, t], 4), minlength=len(used)) for t in range(3)
        ]) - _DECAY * own
        seen_own += gradient**2
        seen_moves += steps**2
        own += _STEP * gradient / np.sqrt(seen_own)
        moves = moves + _STEP * steps / np.sqrt(seen_moves)
    weights[:] = own[0]
    weights[used[1:]] = own[1:]
    weights[_SHAPES : _SHAPES + _FILES, OUTSIDE] += CAUTION
    return Tagger(words, weights, moves)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around the secrets of known form, and one window of every fourth text as its length decides."""
    size = 2 * CONTEXT_WORDS + 1
    for batch in batches:
        for texts in slices(batch.column("text")):
            if len(texts.start) < size:
                continue
            secret = np.zeros(len(texts.start), dtype=bool)
            for k in texts_with_patterns(texts):
                # The last word of a span has the value; a keyword before it is context.
                ends = texts.bounds[k] + np.array([end for _, _, end in pattern_spans(texts.text(k))], dtype=np.int64)
                secret[np.searchsorted(texts.start, ends) - 1] = True
            # A key that goes on in the next word or line is one secret.
            tags = np.where(secret, np.where(np.append(False, secret[:-1]), INSIDE, BEGIN), OUTSIDE)
            centres = np.flatnonzero(secret).tolist()
            centres += (texts.first_word[:-1] + texts.n_words * 7 // 11)[texts.n_words % 4 == 0].tolist()
            first = np.clip(np.unique(centres) - CONTEXT_WORDS, 0, len(tags) - size)
            words = first[:, None] + np.arange(size)
            yield pa.RecordBatch.from_pydict({
                "features": pa.array([r.ravel() for r in features(texts)[words]], pa.list_(pa.int64())),
                "tags": pa.array(list(tags[words]), pa.list_(pa.int64())),
            })


def learn_tagger(documents: DataFrame) -> Tagger:
    """Learn from up to 4,000 documents, chosen by a hash of their ids. Without examples nothing is tagged."""
    chosen = documents.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").select("text")
    rows = sample.mapInArrow(_examples, "features array<long>, tags array<long>")
    rows = rows.orderBy(F.xxhash64("features", "tags")).limit(4 * SAMPLE_DOCUMENTS).toArrow()
    size = 2 * CONTEXT_WORDS + 1
    sequences = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, size, 4)
    tags = rows["tags"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    # Copies of a text would make chance look like a rule, so equal windows count once. Sorted, the windows give the
    # same weights in whatever order they come.
    windows = np.unique(np.column_stack((sequences.reshape(len(tags), 4 * size), tags)), axis=0)
    return fit_tagger(windows[:, : 4 * size].reshape(-1, size, 4), windows[:, 4 * size :])


def _secret_spans(texts: Texts, tagger: Tagger) -> dict[int, list[tuple[int, int, int]]]:
    """All spans (start, kind, end) of each text that has any, in bytes. Tagged ones that touch a pattern's are left out."""
    spans = {k: found for k in texts_with_patterns(texts) if (found := pattern_spans(texts.text(k)))}
    tags = tagger.tag(texts)
    for word in np.flatnonzero((tags != OUTSIDE) & ((tags == BEGIN) | (np.append(0, tags[:-1]) == OUTSIDE))).tolist():
        last, text = word, int(np.searchsorted(texts.first_word, word, side="right")) - 1
        while last + 1 < texts.first_word[text + 1] and tags[last + 1] == INSIDE:
            last += 1
        raw = texts.raw(texts.start[word], texts.end[last])
        start = int(texts.start[word] - texts.bounds[text]) + len(raw) - len(raw.lstrip(_TRIM))
        end = start + len(raw.strip(_TRIM))
        if start < end and all(end <= a or b <= start for a, _, b in spans.get(text, [])):
            spans.setdefault(text, []).append((start, 3, end))
    return {k: sorted(found) for k, found in spans.items()}


def _without(text: bytes, spans: list[tuple[int, int, int]]) -> bytes:
    """The text with a mark in place of each secret; spans that overlap have one mark."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return b"".join((*parts, text[at:]))


def find_secrets(documents: DataFrame, tagger: Tagger, redact: bool = False) -> DataFrame:
    """The input's columns, then ``secrets``: an array of ``kind``, ``start`` and ``end`` in characters, end exclusive.

    ``text`` is left out, or with ``redact`` comes back with ``[secret]`` in place of each. Null and empty texts
    have none. Equal rows give equal results. An input column ``secrets`` is replaced.
    """
    carried = [c for c in documents.columns if c != "secrets" and (redact or c != "text")]
    shared = Shared(documents.sparkSession, tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.get()
        for batch in batches:
            for texts in slices(batch.column("text")):
                spans, rows = _secret_spans(texts, tagger), batch.slice(texts.first_row, len(texts))
                found: list[list[dict]] = [[] for _ in range(len(texts))]
                text = rows.column("text").to_pylist() if redact else []
                for k, of_text in spans.items():
                    raw = texts.text(k)
                    # Characters before each byte, counted once for all spans.
                    place = np.append(0, np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80))
                    found[k] = [{"kind": KINDS[kind], "start": int(place[a]), "end": int(place[b])} for a, kind, b in of_text]
                    if redact:
                        text[k] = _without(raw, of_text).decode()
                columns = [pa.array(text, pa.string()) if c == "text" else rows.column(c) for c in carried]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], [*carried, "secrets"])

    made = T.StructType.fromDDL("secrets array<struct<kind: string, start: long, end: long>>")
    schema = T.StructType(documents.select(*carried).schema.fields + made.fields)
    return documents.select(*dict.fromkeys([*carried, "text"])).mapInArrow(run, schema)


def _listed(secrets: Column) -> Column:
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each known form, and where all of them are."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    known = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    found = find_secrets(documents, learn_tagger(documents))
    return found.select("doc_id", *counts, F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
