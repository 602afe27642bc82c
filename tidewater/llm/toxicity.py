"""Toxicity scores from a learned lexicon whose terms are also found when misspelled.

Labelled documents show which words, and which beginnings of words, toxic texts have and others lack. These terms
form a trie. Intersected with the automaton of all words within one edit, it becomes one table that reads a word a
letter at a time. What a hit counts for depends on the words around it: a term that is only quoted counts less.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.pieces import PieceIds
from tidewater.llm.sharing import Shared
from tidewater.llm.texts import Texts, slices
from tidewater.session import table_path

# Labelled documents the model is learned from at most, and terms it has at most.
SAMPLE_DOCUMENTS = 20_000
MAX_TERMS = 200
# A term is in so many toxic documents at least, and in this share of them: rarer ones are mostly there by chance.
MIN_TOXIC_DOCUMENTS = 5
MIN_TOXIC_SHARE = 0.02
# A term's share of toxic documents is at least so many times its share of others.
MIN_RATIO = 20
STEM_LETTERS = range(4, 9)
# Shorter terms are found only as they are spelled: too many other words are within one edit of them.
MIN_EDITED_LETTERS = 5
# Words on either side of a hit that show whether it is quoted, and how much a quoted hit counts.
CONTEXT_WORDS = 8
QUOTED_PART = 0.2

_EDGES = string.punctuation + "«»“”„‟‘’‚‹›¡¿…–—·•"
_LOOK_ALIKES = str.maketrans("013457@$!", "oieastasi")
_OPENING, _CLOSING = ('"', "“", "„", "«", "‹", "‘"), ('"', "”", "“", "»", "›", "’")


def plain_word(word: bytes) -> str:
    """A word in lower case without punctuation around it, digits in it read as the letters they stand in for."""
    text = word.decode().lower().strip(_EDGES)
    return text if text.isalpha() or text.isdigit() else text.translate(_LOOK_ALIKES)


class TermTable:
    """A table that finds the terms within one edit of a word. A term that ends in ``*`` matches as a beginning.

    Its states are sets of places in the trie of all terms, each with the edits made to get there.
    """

    def __init__(self, terms: list[str]) -> None:
        children: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        stems: set[int] = set()
        longest_below: list[int] = [0]
        for k, term in enumerate(terms):
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                longest_below[node] = max(longest_below[node], len(letters))
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    longest_below.append(0)
                node = children[node][letter]
            longest_below[node] = max(longest_below[node], len(letters))
            ends.setdefault(node, k)
            if term.endswith("*"):
                stems.add(node)
        letters = sorted({letter for branches in children for letter in branches})
        self.letter_class = {letter: k + 1 for k, letter in enumerate(letters)}

        def closure(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With the places that leaving out a letter of the term leads to."""
            skipped = {(n, 1) for node, edits in places if not edits and longest_below[node] >= MIN_EDITED_LETTERS
                       and node not in stems for n in children[node].values()}
            every = places | skipped
            return frozenset(p for p in every if not (p[1] and (p[0], 0) in every))

        def step(places: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            after: set[tuple[int, int]] = set()
            for node, edits in places:
                if node in stems:
                    after.add((node, edits))
                    continue
                if letter in children[node]:
                    after.add((children[node][letter], edits))
                # The first letter is taken as spelled, so that other words don't turn into terms.
                if not edits and node and longest_below[node] >= MIN_EDITED_LETTERS:
                    after.add((node, 1))
                    after.update((n, 1) for n in children[node].values())
            return closure(after)

        def code(places: frozenset[tuple[int, int]]) -> int:
            """The best term that ends here: twice its number, plus one if it was edited; or -1."""
            found = [(edits, ends[node]) for node, edits in places if node in ends
                     and (not edits or len(terms[ends[node]].rstrip("*")) >= MIN_EDITED_LETTERS)]
            return 2 * min(found)[1] + min(found)[0] if found else -1

        start = frozenset({(0, 0)})
        numbers = {frozenset(): 0, start: 1}
        rows, waiting = {0: [0] * (len(letters) + 1)}, [start]
        while waiting:
            places = waiting.pop()
            row = []
            for letter in (None, *letters):
                after = step(places, letter)
                if after not in numbers:
                    numbers[after] = len(numbers)
                    waiting.append(after)
                row.append(numbers[after])
            rows[numbers[places]] = row
        self.next = np.array([rows[k] for k in range(len(numbers))], dtype=np.int32)
        self.code = np.array([code(places) for places in numbers], dtype=np.int64)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of the words that are or nearly are a term, and for each word whether it has one (1 or 0)."""
        plain = [plain_word(w) for w in words]
        letters = np.frombuffer("".join(plain).encode("utf-32-le"), dtype=np.uint32)
        distinct, which = np.unique(letters, return_inverse=True)
        classes = np.array([self.letter_class.get(chr(c), 0) for c in distinct.tolist()], dtype=np.int64)[which]
        end = np.cumsum(np.fromiter(map(len, plain), dtype=np.int64, count=len(plain)))
        at, live = np.append(0, end[:-1]), np.arange(len(plain))
        state = np.ones(len(plain), dtype=np.int64)
        while len(live := live[(at[live] < end[live]) & (state[live] > 0)]):
            state[live] = self.next[state[live], classes[at[live]]]
            at[live] += 1
        codes = self.code[state]
        return codes[codes >= 0], (codes >= 0).astype(np.int64)


def hits(texts: Texts, known: PieceIds) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts that are terms, by their place among all words, and the terms' codes."""
    if not len(texts.start):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    cuts = np.sort(np.concatenate((texts.start, texts.end)), kind="stable")
    cuts = cuts[np.append(True, cuts[1:] > cuts[:-1])]
    codes, count = known.look_up(texts, cuts)
    return np.searchsorted(texts.start, cuts[:-1][count > 0]), codes.astype(np.int64)


def is_quoted(before: list[str], word: str, after: list[str]) -> bool:
    """Whether a quotation that begins at or before a word ends at or after it, as far as the window shows."""
    opened = word.startswith(_OPENING)
    for w in reversed(before if not opened else []):
        if w.rstrip(".,;:!?").endswith(_CLOSING):
            return False
        if w.startswith(_OPENING):
            opened = True
            break
    return opened and any(w.rstrip(".,;:!?").endswith(_CLOSING) for w in (word, *after))


@dataclass
class ToxicityModel:
    """The term table and what each code adds to the log-odds of being toxic.

    ``prior`` are the log-odds of any text, to which hits add; ``base`` those of a text that has no hit.
    """

    table: TermTable
    weights: np.ndarray
    prior: float
    base: float

    def score(self, texts: Texts, known: PieceIds) -> np.ndarray:
        """The probability of each text to be toxic. Each term counts once, for its least quoted hit."""
        words, codes = hits(texts, known)
        best: dict[tuple[int, int], float] = {}
        owners = np.searchsorted(texts.first_word, words, side="right") - 1
        for word, code, text in zip(words.tolist(), codes.tolist(), owners.tolist()):
            weight = float(self.weights[code])
            if best.get((text, code // 2), 0.0) >= weight:
                continue
            first, last = max(word - CONTEXT_WORDS, texts.first_word[text]), min(word + CONTEXT_WORDS + 1, texts.first_word[text + 1])
            window = [texts.raw(texts.start[k], texts.end[k]).decode() for k in range(first, last)]
            if is_quoted(window[: word - first], window[word - first], window[word - first + 1 :]):
                weight *= QUOTED_PART
            best[text, code // 2] = max(weight, best.get((text, code // 2), 0.0))
        odds = np.full(len(texts), self.base)
        odds[[text for text, _ in best]] = self.prior
        for (text, _), weight in best.items():
            odds[text] += weight
        return 1 / (1 + np.exp(-odds))


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, others: int) -> list[str]:
    """The terms of a lexicon from how many toxic and other documents have each candidate.

    Those in most toxic documents come first, less those in others; of equal ones the longest, which fits the fewest other words. A term
    that a chosen one covers, or that only covers one, adds nothing.
    """
    least = max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE * toxic)
    telling = [(word, t - MIN_RATIO * c * toxic / max(others, 1)) for word, t, c in counts if t >= least and t * (others + 1) >= MIN_RATIO * (c + 0.5) * (toxic + 1)]
    chosen: dict[str, float] = {}
    for word, t in sorted(telling, key=lambda x: (-x[1], -len(x[0].rstrip("*")), x[0])):
        letters = word.rstrip("*")
        covered = any(old == letters or old.endswith("*") and letters.startswith(old[:-1]) for old in chosen)
        covers = any(t <= n and old.startswith(letters) for old, n in chosen.items())
        if not covered and not covers:
            chosen[word] = t
            if len(chosen) == MAX_TERMS:
                break
    return list(chosen)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and beginnings of words of each document, counted by label."""
    counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = {plain_word(w) for w in set((text or "").encode().split())}
            stems = {w[:n] + "*" for w in words for n in STEM_LETTERS if n < len(w)}
            counts[toxic].update(w for w in words if w[:40].isalpha())
            counts[toxic].update(s for s in stems if s[:-1].isalpha())
    for toxic, found in counts.items():
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(list(found), pa.string()), "toxic": pa.array([toxic] * len(found), pa.bool_()), "n": pa.array(list(found.values()), pa.int64()),
        })


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from ``doc_id``, ``text`` and the labels' ``doc_id``, ``toxic`` (0 or 1; others are left out).

    Uses up to 20,000 labelled documents, chosen by a hash of their ids. Without labels no text has a hit.
    """
    some = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    # At most the sample's number of ids and flags goes to each task.
    sample = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
    # Copies of a text count once.
    spread = sample.dropDuplicates()
    totals = {r.toxic: r.n for r in spread.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, others = totals.get(True, 0), totals.get(False, 0)
    in_toxic, in_others = F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n")))
    counts = spread.mapInArrow(_candidates, "term string, toxic boolean, n long").groupBy("term").agg(in_toxic.alias("t"), in_others.alias("c"))
    telling = (F.col("t") >= max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_SHARE * toxic)) & (F.col("t") * (others + 1) >= MIN_RATIO * (F.col("c") + 0.5) * (toxic + 1))
    # Each is in many of the sample's toxic documents, so there are no more than these have room for.
    terms = choose_terms([tuple(r) for r in counts.where(telling).collect()], toxic, others)
    table = TermTable(terms)
    shared = Shared(documents.sparkSession, table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceIds(shared.get().find)
        for batch in batches:
            for texts in slices(batch.column("text")):
                words, codes = hits(texts, known)
                owners = np.searchsorted(texts.first_word, words, side="right") - 1
                pairs = np.unique(np.stack((np.append(owners, np.arange(len(texts))), np.append(codes, np.full(len(texts), -1)))), axis=1)
                # The code -1 stands for every text, -2 for one without hits.
                without = np.setdiff1d(np.arange(len(texts)), owners)
                of = batch.column("toxic").slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({
                    "code": pa.array(np.append(pairs[1], np.full(len(without), -2))), "toxic": pa.array(of[np.append(pairs[0], without)]),
                })

    found = spread.mapInArrow(run, "code long, toxic boolean").groupBy("code").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
    seen = {r.code: (r.t, r.c) for r in found.collect()}
    # How many times likelier a hit is in a toxic text; less than a term needs counts for nothing. A misspelling never
    # seen in either kind just passes, and one clean text that has it outweighs this.
    times = [(t + 1) / (c * toxic / max(others, 1) + 1 / MIN_RATIO) for t, c in (seen.get(k, (0, 0)) for k in range(2 * len(terms)))]
    weights = np.array([math.log(n) if n >= MIN_RATIO else 0.0 for n in times])
    missed, clean = seen.get(-2, (0, 0))
    # Terms that prove nothing leave a text as it was, so a hit never lowers its score.
    prior = min(-1.0, math.log((toxic + 1) / (others + 1)))
    return ToxicityModel(table, weights, prior, min(prior, math.log((missed + 0.5) / (clean + 0.5))))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The input's columns without ``text``, then ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on, else 0).

    Null and empty texts have the score of a text without hits. Equal rows score alike. Input columns named like a
    result column are replaced.
    """
    carried = [c for c in documents.columns if c not in ("text", "score", "predicted")]
    shared = Shared(documents.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.get()
        known = PieceIds(model.table.find)
        for batch in batches:
            for texts in slices(batch.column("text")):
                columns = [batch.column(c).slice(texts.first_row, len(texts)) for c in carried]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(model.score(texts, known))], [*carried, "score"])

    scored = documents.select(*carried, "text").mapInArrow(run, documents.select(*carried).schema.add("score", "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, that the model never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document by a model of the labelled ones that aren't held out."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = learn_toxicity(documents, labels.where(~is_held_out()))
    return score_toxicity(documents.withColumn("held_out", is_held_out()), model)
