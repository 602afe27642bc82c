"""Phrase mining against a plain count of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import phrases

SCHEMA = "lang string, text string, phrase string"


def plain(rows, min_count, top):
    """The expected rows, from counts of every run of one to three words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in common.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in common.items()):
                continue
            score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def test_equals_a_plain_count_of_all_runs(spark):
    rng = random.Random(5)
    words = ["New", "york", "city", "straße", "ÉTÉ", "été", "a", "b", "#", "x\x00"]
    # Made-up texts with few words, so that runs repeat and scores tie.
    rows = [
        (rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randrange(60))), "x")
        for _ in range(150)
    ]
    rows += [("en", None, None), ("und", "new york " * 30, "x"), ("fr", "", "x"), *[("en", "Alpha beta gamma", "copy")] * 12]
    found = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=4, top=25).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 25)


def test_no_documents_and_no_frequent_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.mine_phrases(spark.createDataFrame([("en", "seen only once", "x")], SCHEMA)).collect() == []


def test_uniting_automata_adds_counts_and_composition_finds_pairs():
    rng = np.random.default_rng(3)

    def automaton(n):
        first, second, third = rng.integers(0, 6, (3, n))
        ones = np.ones(n, dtype=np.int64)
        return phrases.CountAutomaton.build(first, second, ones, np.arange(n), third, ones), Counter(zip(first, second)), Counter(zip(first, second, third))

    parts = [automaton(n) for n in (40, 0, 75)]
    table = pa.Table.from_batches([part.in_ranges(3) for part, _, _ in parts])
    united, pairs, triples = phrases.CountAutomaton.union(table), sum((p for _, p, _ in parts), Counter()), sum((t for _, _, t in parts), Counter())
    assert dict(zip(zip(united.first, united.second), united.count)) == pairs
    start = united.origin
    assert dict(zip(zip(united.first[start], united.second[start], united.third), united.arc_count)) == triples
    wanted = np.array(sorted(pairs))
    assert united.count[united.compose(wanted[:, 0], wanted[:, 1])].tolist() == [pairs[tuple(p)] for p in wanted]


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_whole_documents(spark, request, table):
    folder = request.getfixturevalue(table)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text")
    rows = [tuple(r) for r in documents.collect()][:200]
    found = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"), min_count=10).collect()
    assert sorted(map(tuple, found)) == plain(rows, 10, 2000)
