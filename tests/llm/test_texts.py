"""Word bounds and hashes against plain Python."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.texts import slices

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab Aé\n\t\x0b\x1c ", max_size=12)), max_size=8)


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_words_are_those_between_ascii_white_space(values, slice_bytes):
    found = []
    for texts in slices(pa.array(values, pa.string()), slice_bytes):
        hashes = texts.word_hashes(fold=True)
        for k in range(len(texts)):
            run = range(texts.first_word[k], texts.first_word[k + 1])
            words = [texts.raw(texts.start[w], texts.end[w]) for w in run]
            found.append(words)
            assert len({hashes[w] for w in run}) == len({w.lower() for w in words})
    assert found == [(v or "").encode().split() for v in values]
