"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from tidewater.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts, min_count, min_ratio):
    words = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in words if differ_by_one(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= min_ratio * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_words() -> Counter:
    """Words of few letters, so that many are one edit apart, with counts that make chains of forms."""
    rng = random.Random(8)
    return Counter({
        "".join(rng.choice("abzßÿ×") for _ in range(rng.randrange(1, 6))): rng.choice([1, 2, 3, 30, 300, 3000, 30_000]) for _ in range(700)
    })


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    counts = made_up_words() | Counter({"a" * 100_000: 5, "a" * 100_001: 50, "a" * 99_999 + "b": 500})
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain(counts, 2, 10)
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == expected
    # A filter that must be sent in many parts gives the same.
    monkeypatch.setattr(spelling, "MAX_FILTER_BYTES", 256)
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == expected


def test_counts_runs_of_letters(spark):
    rows = [(1, "Straßen-BAHNEN straßen2straßen", "x"), (1, None, "x"), (2, "", None), (3, "Éclairs éclairs bahnen", "x"), (3, "Éclairs éclairs bahnen", "x")]
    found = spelling.count_words(spark.createDataFrame(rows, "doc_id long, text string, word string"), min_length=6)
    assert dict(found.collect()) == {"straßen": 3, "bahnen": 3, "Éclairs": 2, "éclairs": 2}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert spelling.group_variants(spark.createDataFrame([("single", 9)], "word string, n long")).collect() == [("single", None, "single", 9, 0, None)]
