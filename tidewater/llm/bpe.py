"""Byte-level BPE encoding that guesses first and merges only where the guess is wrong.

Each distinct piece of text is cut greedily into the longest tokens. That cut is the true encoding exactly if
no merge would have crossed the border of any two neighbouring tokens, which is checked for all borders at once
with array operations. Only pieces with a border that fails are encoded by merging pairs in rank order.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from tidewater.llm.pieces import PieceIds, end_to_end
from tidewater.llm.texts import Texts, slices, take_rows
from tidewater.session import table_path

# How a text is cut into words before merging: contractions, then letters, digits or other characters, each
# with a space before them, then white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# White space other than the six single-byte characters that Texts splits words at, in UTF-8.
_WIDE_SPACE = regex.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
# First byte in UTF-8 of characters from U+0500 on.
_RARE_LETTERS = 0xD4
# Words of more bytes are merged one by one with a heap, whose time grows in proportion to their length.
LONG_WORD = 200
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteBpe:
    """A vocabulary file of the tokenizers library (byte-level BPE), given as its JSON text."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in parts["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, k in vocabulary.items():
            self.token_bytes[k] = bytes(map(letters.__getitem__, token))
        for content, k in self.special.items():
            self.token_bytes[k] = content
        self.left, self.right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.rank = np.full(size, -1, dtype=np.int64)
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self.rank[whole] >= 0 or max(self.rank[a], self.rank[b]) >= rank:
                raise ValueError("each token must come from one merge of earlier tokens")
            self.left[whole], self.right[whole], self.rank[whole] = a, b, rank
            self.merged[a, b] = rank, whole
        keys = np.array([a << 32 | b for a, b in self.merged], dtype=np.int64)
        order = np.argsort(keys)
        self.made_by_rank = np.array([whole for _, whole in self.merged.values()], dtype=np.int64)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merged.values()], dtype=np.int64)[order]
        self.by_bytes = {self.token_bytes[k]: k for k in vocabulary.values()}
        self.bytes_id = [self.by_bytes[bytes([b])] for b in range(256)]
        # A token whose own parts would have merged otherwise never comes out of merging, so it is no guess.
        made = np.flatnonzero(self.rank >= 0)
        reachable = self.compatible(self.left[made], self.right[made], inner=True)
        lost = set(made[~reachable].tolist())
        while more := {k for k in made.tolist() if k not in lost and (self.left[k] in lost or self.right[k] in lost)}:
            lost |= more
        for k in lost:
            del self.by_bytes[self.token_bytes[k]]
        self._build_trie()
        self.split_special = regex.compile(b"(" + b"|".join(map(regex.escape, self.special)) + b")") if self.special else None
        self.words = regex.compile(WORD_PATTERN)
        self.library_words = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.flat_bytes = np.frombuffer(b"".join(self.token_bytes), dtype=np.uint8)
        self.n_bytes = np.array([len(t) for t in self.token_bytes], dtype=np.int64)
        self.first_byte = np.cumsum(self.n_bytes) - self.n_bytes

    def compatible(self, a: np.ndarray, b: np.ndarray, inner: bool = False) -> np.ndarray:
        """Whether token ``b`` can follow token ``a``: no merge crosses their border before both are complete.

        Walks back through the merges that made the tokens, latest first, and looks at the two parts that touch
        the border at each time. ``inner`` leaves out the pair of whole tokens.
        """
        a, b = a.copy(), b.copy()
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(b), _NEVER)
        fine, live = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            if not inner:
                key = x << 32 | y
                place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                merge = np.where(self.pair_keys[place] == key, self.pair_ranks[place], _NEVER)
                # Of equal merges the leftmost comes first: one inside the left token does, one in the right doesn't.
                crossed = (merge < until_a[live]) & (merge <= until_b[live]) & (merge < _NEVER)
                fine[live[crossed]] = False
                live, x, y = live[~crossed], x[~crossed], y[~crossed]
            inner = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_a, undo_b = rank_x > rank_y, (rank_x <= rank_y) & (rank_y >= 0)
            k = live[undo_a]
            until_a[k], a[k] = rank_x[undo_a], self.right[x[undo_a]]
            k = live[undo_b]
            until_b[k], b[k] = rank_y[undo_b], self.left[y[undo_b]]
            live = live[undo_a | undo_b]
        return fine

    def _build_trie(self) -> None:
        """The tokens as a trie: ``child[place[node], byte]`` is the next node, ``ends_token[node]`` the id or -1."""
        edges: list[tuple[int, int, int]] = []
        nodes: dict[bytes, int] = {b"": 0}
        for token in sorted(self.by_bytes):
            for n in range(1, len(token) + 1):
                if token[:n] not in nodes:
                    edges.append((nodes[token[: n - 1]], token[n - 1], len(nodes)))
                    nodes[token[:n]] = len(nodes)
        parent, byte, node = np.array(edges).T
        inner = np.unique(parent)
        self.place = np.full(len(nodes), len(inner), dtype=np.int32)
        self.place[inner] = np.arange(len(inner))
        self.child = np.zeros((len(inner) + 1, 256), dtype=np.int32)
        self.child[self.place[parent], byte] = node
        self.ends_token = np.full(len(nodes), -1, dtype=np.int64)
        for token, k in self.by_bytes.items():
            self.ends_token[nodes[token]] = k

    def guess_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word cut from the left into the longest tokens: all ids end to end, and how many each word has.

        All words walk the trie at once, a byte at a time. Where a walk gets stuck, it goes back to the end of the
        last whole token and starts anew from there.
        """
        data = np.frombuffer(b"".join(words) + b"\0", dtype=np.uint8)
        end = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
        start = np.append(0, end[:-1])
        at, token_start, token_end = start.copy(), start.copy(), start.copy()
        node, token = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        limit, starts, ids = end, [], []
        while len(at):
            child = np.where(at < limit, self.child[self.place[node], data[at]], 0)
            stuck = child == 0
            found = self.ends_token[child]
            at = np.where(stuck, token_end, at + 1)
            whole = ~stuck & (found >= 0)
            token = np.where(whole, found, token)
            token_end = np.where(whole, at, token_end)
            starts.append(token_start[stuck])
            ids.append(token[stuck])
            token_start = np.where(stuck, token_end, token_start)
            node = child
            if (done := stuck & (at == limit)).any():
                at, token_start, token_end, node, token, limit = (
                    x[~done] for x in (at, token_start, token_end, node, token, limit)
                )
        starts, ids = np.concatenate(starts or [start]), np.concatenate(ids or [start])
        order = np.argsort(starts)
        return ids[order], np.diff(np.searchsorted(starts[order], np.append(start, end[-1:])))

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding of a word: the pair of lowest rank merges first, the leftmost of equal ones."""
        ids = [self.bytes_id[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        found = self.merged.get
        queue = [(m[0], k, ids[k], ids[k + 1], m[1]) for k in range(len(ids) - 1) if (m := found((ids[k], ids[k + 1])))]
        heapq.heapify(queue)
        while queue:
            _, k, a, b, whole = heapq.heappop(queue)
            n = after[k]
            if ids[k] != a or n >= len(ids) or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = whole, -1, after[n]
            if after[k] < len(ids):
                before[after[k]] = k
                if m := found((whole, ids[after[k]])):
                    heapq.heappush(queue, (m[0], k, whole, ids[after[k]], m[1]))
            if (p := before[k]) >= 0 and (m := found((ids[p], whole))):
                heapq.heappush(queue, (m[0], p, ids[p], whole, m[1]))
        return [k for k in ids if k >= 0]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """``merge`` for many words at once: each round merges every word's pair of lowest rank."""
        out: list[list[int]] = [[]] * len(words)
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ids = np.array(self.bytes_id, dtype=np.int64)[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        while len(ids):
            key = np.append(ids[:-1] << 32 | ids[1:], -1)
            key[:-1][word[1:] != word[:-1]] = -1
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[place] == key, self.pair_ranks[place], _NEVER)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(ids)))
            least = np.minimum.reduceat(rank, first)
            done = least == _NEVER
            ended = np.repeat(done, length)
            flat, at = ids[ended].tolist(), 0
            for w, n in zip(word[first[done]].tolist(), length[done].tolist()):
                out[w] = flat[at : at + n]
                at += n
            merging = ~ended & (rank == np.repeat(least, length))
            # In a run of overlapping equal pairs (a a a) every other one merges, from the left.
            start = merging & ~np.append(False, merging[:-1])
            run_start = np.maximum.accumulate(np.where(start, np.arange(len(ids)), 0))
            merging &= (np.arange(len(ids)) - run_start) % 2 == 0
            ids[merging] = self.made_by_rank[rank[merging]]
            left = ~ended & ~np.append(False, merging[:-1])
            ids, word = ids[left], word[left]
        return out

    def split(self, piece: bytes) -> list[bytes]:
        """The words of a piece without special tokens."""
        if max(piece) < _RARE_LETTERS:
            return [w.encode() for w in self.words.findall(piece.decode())]
        # Newer characters: only the tokenizers library says which of them it takes for letters.
        text = piece.decode()
        return [text[a:b].encode() for _, (a, b) in self.library_words.pre_tokenize_str(text)]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of text end to end, and each one's number; special tokens spelled out in it count as such."""
        words: dict[bytes, int] = {}
        spelled: list[list[int]] = []
        special = self.split_special and self.split_special.search(b" ".join(pieces))
        for piece in pieces:
            if not special:
                spelled.append([words.setdefault(w, len(words)) for w in self.split(piece)])
                continue
            row: list[int] = []
            for n, part in enumerate(self.split_special.split(piece)):
                if n % 2:
                    row.append(-1 - self.special[part])
                elif part:
                    row += [words.setdefault(w, len(words)) for w in self.split(part)]
            spelled.append(row)
        flat, count = self.guess_all(list(words))
        of_word = np.repeat(np.arange(len(count)), count)
        borders = np.flatnonzero(of_word[1:] == of_word[:-1])
        pairs, which = np.unique(flat[borders] << 32 | flat[borders + 1], return_inverse=True)
        wrong = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failing = np.unique(of_word[borders[wrong[which]]]).tolist()
        by_place, ends, listed = list(words), np.cumsum(count).tolist(), flat.tolist()
        guesses = [listed[a:b] for a, b in zip([0, *ends], ends)]
        short = [k for k in failing if len(by_place[k]) <= LONG_WORD]
        for k, ids in zip(short, self.merge_all([by_place[k] for k in short])):
            guesses[k] = ids
        for k in failing:
            if len(by_place[k]) > LONG_WORD:
                guesses[k] = self.merge(by_place[k])
        return end_to_end([guesses[row[0]] if len(row) == 1 and row[0] >= 0 else
                           [i for w in row for i in (guesses[w] if w >= 0 else (-1 - w,))] for row in spelled])

    def cuts(self, texts: Texts) -> np.ndarray:
        """Byte positions at which the texts fall into pieces that are encoded apart: after each word.

        White space goes with the word after it. Where a word ends in wide white space, the run of white space
        goes on, so there is no cut.
        """
        ends = texts.end
        wide = np.array([m.end() for m in _WIDE_SPACE.finditer(texts.data.tobytes())], dtype=np.int64)
        cuts = np.sort(np.concatenate((texts.bounds, ends[~np.isin(ends, wide)] if len(wide) else ends)), kind="stable")
        return cuts[np.append(True, cuts[1:] > cuts[:-1])]

    def encode(self, texts: Texts, known: PieceIds) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (and the last one's end)."""
        cuts = self.cuts(texts)
        ids, count = known.look_up(texts, cuts) if len(cuts) > 1 else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        starts = np.concatenate(([0], np.cumsum(count)))
        return ids, starts[np.searchsorted(cuts, texts.bounds)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids in UTF-8, special tokens spelled out; bytes that are no character become U+FFFD."""
        data = take_rows(self.flat_bytes, self.first_byte[ids], self.n_bytes[ids]).tobytes()
        return data.decode(errors="replace").encode()


def read_definition(path: str | None, name: str) -> str:
    """The text of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text and decode it again: the input's columns without ``text``, then the outcome.

    ``token_ids`` (array), ``n_tokens`` and ``decoded``. A null text counts as empty and has no ids. Equal rows
    give equal results. Input columns named like a result column are replaced.
    """
    return _encoded(documents, tokenizer_path, "token_ids array<int>, n_tokens long, decoded string", _full_row)


def _full_row(codec: ByteBpe, ids: np.ndarray) -> tuple:
    return ids.astype(np.int32), len(ids), codec.decode(ids).decode()


def _digest_row(codec: ByteBpe, ids: np.ndarray) -> tuple:
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()


def _encoded(documents: DataFrame, tokenizer_path: str | None, results: str, row) -> DataFrame:
    names = [r.split()[0] for r in results.split(", ")]
    carried = [c for c in documents.columns if c not in (*names, "text")]
    schema = T.StructType(documents.select(*carried).schema.fields + T.StructType.fromDDL(results).fields)
    # One vocabulary file: a few megabytes, whatever the corpus.
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path, "byte_bpe_50k.json"))
    kinds = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    types = [kinds[r.split()[1]] for r in results.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(definition.value)
        known = PieceIds(codec.encode_pieces)
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, starts = codec.encode(texts, known)
                rows = [row(codec, ids[a:b]) for a, b in zip(starts, starts[1:])]
                columns = [batch.column(c).slice(texts.first_row, len(texts)) for c in carried]
                made = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*columns, *made], [*carried, *names])

    return documents.select(*carried, "text").mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return _encoded(documents, None, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest_row)
