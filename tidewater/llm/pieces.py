"""Token ids of text pieces, remembered while a task runs.

A tokenizer that treats the pieces of a text apart from each other needs to see each distinct piece only once.
Natural text repeats its words so often that most pieces are found here by their hash.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from tidewater.llm.texts import Texts, take_rows

# Distinct pieces remembered at most; beyond it the memory starts afresh, which costs time and changes no id.
MAX_KNOWN = 1_000_000


def end_to_end(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and how many each row has."""
    count = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    return np.fromiter(chain.from_iterable(rows), dtype=np.uint32, count=int(count.sum())), count


class PieceIds:
    """``encode`` gets a list of distinct pieces and returns their ids end to end, and how many each piece has."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, count = self.encode(pieces)
        all_hashes = np.concatenate((self.hashes, hashes))
        order = np.argsort(all_hashes, kind="stable")
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))[order]
        self.count = np.concatenate((self.count, count))[order]
        self.hashes, self.ids = all_hashes[order], np.concatenate((self.ids, ids.astype(np.uint32)))

    def look_up(self, texts: Texts, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces between successive byte positions ``cuts``, end to end, and each piece's count."""
        distinct, sample, piece = np.unique(texts.hashes(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_KNOWN:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            held = texts.data.tobytes()
            at = sample[new]
            self._learn(distinct[new], [held[a:b] for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist())])
            place = np.searchsorted(self.hashes, distinct)
        rows = place[piece]
        count = self.count[rows]
        return take_rows(self.ids, self.first[rows], count), count
