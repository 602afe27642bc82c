"""Personal data against plain regular expressions, and identifiers of unknown form that only their context shows.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from tidewater.llm import personal_data

SCHEMA = "doc_id long, text string, personal_data string"


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def plain(text: str | None) -> list[tuple[int, str, int]]:
    text, found = text or "", []
    for kind, pattern, valid in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m) <= 15),
    ):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[1])))


def known(row) -> list[tuple[int, str, int]]:
    return [(s.start, s.kind, s.end) for s in row.personal_data if s.kind != "context"]


def test_known_formats_equal_plain_patterns(spark):
    rng = random.Random(4)
    pieces = ["a", "b.c", "@", ".", "-", "+", "+1", "1.2.3.4", "0255.", "256", "7", " ", "é", "𝄞", "%", "_", "4539 1488 0343 6467", "(555) ", "0", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f", "4539148803436467", "1.1.1.1 " * 5000, "9" * 2000 + "a" * 2000]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: known(r) for r in personal_data.find_personal_data(rows).collect()}
    assert found == {k: plain(t) for k, t in enumerate(texts)}


def test_context_finds_identifiers_of_unknown_form(spark):
    rng = random.Random(6)
    number = lambda: f"{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    texts = [f"Entry {k}: please call me at +1 ({rng.randrange(200, 999)}) {number()} today" for k in range(30)]
    unseen = [f"Or call me at {number()} instead" for _ in range(5)]
    # The same word before all kinds of data says nothing.
    mixed = [f"see {value} there" for k in range(20) for value in (f"u{k}@example.com", f"10.0.0.{k}", f"+1 (300) 555-10{k + 10}")]
    plain_number = ["see 2024-11-03 there", "version 10.4.2251", "part AB-99887"]
    rows = spark.createDataFrame([(k, t, None) for k, t in enumerate([*texts, *unseen, *mixed, *plain_number])], SCHEMA)
    found = {r.doc_id: [(s.start, s.end) for s in r.personal_data if s.kind == "context"] for r in personal_data.find_personal_data(rows).collect()}
    assert {k: spans for k, spans in found.items() if spans} == {30 + k: [(14, 22)] for k in range(5)}


def test_time_grows_with_the_length_of_a_text(spark):
    text = "9" * 1_000_000 + "a" * 1_000_000 + " x@y" + ".z" * 500_000
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text, None)], SCHEMA)).first()
    assert known(row) == [(2_000_001, "email", len(text))]


def test_copies_prove_nothing(spark):
    rows = [(1, "reach us via a.b@example.com now", None)] * 50 + [(None, "reach us via 9988-7766 now", None)] * 2
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 52
    assert sorted(len(r.personal_data) for r in found) == [0, 0] + [1] * 50


def test_empty_table(spark):
    found = personal_data.find_personal_data(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "personal_data"]
    assert found.collect() == []
