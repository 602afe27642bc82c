"""Token ids as packed binary blocks: every id takes the fewest bits that hold the vocabulary.

A token file is a Parquet folder of blocks, so that Spark commits and retries its writes on any shared store. Each
block holds the ids of some documents, bit-packed end to end, with the place of each document's ids in it. Because
all ids have one width, any run of them can be unpacked with array operations without reading what comes before.
Blocks follow each other in ascending order of the documents' ids.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tidewater.llm.bpe import byte_letters
from tidewater.llm.pieces import PieceIds, end_to_end
from tidewater.llm.texts import slices, take_rows
from tidewater.session import run_dir, table_path

END_ID = 1
# The parts of a word that are encoded apart, and line breaks.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n")
# One row a block. ``part`` and ``block`` give the order; ``start`` counts the ids before it in its part.
BLOCK_SCHEMA = (
    "part int, block int, start long, n_tokens long, width int, doc_ids array<long>, ends array<long>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids in ``width`` bits each, lowest bit first, end to end."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """The ids from ``first`` up to, not including, ``last``; only their bytes are read."""
    skip = first * width // 8
    data = np.frombuffer(packed, dtype=np.uint8)[skip : -(-last * width // 8)]
    begin = first * width - 8 * skip
    bits = np.unpackbits(data, bitorder="little")[begin : begin + (last - first) * width].reshape(-1, width)
    wide = np.zeros((len(bits), 32), dtype=np.uint8)
    wide[:, :width] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Encodes words by a lower-casing tokenizer that drops white space and marks the ends of words with ``</w>``.

    Most words differ only in case or punctuation. So they are split here first, and the library merges each part
    once, by the same vocabulary without its own splitting. Words with letters from U+0300 on, which may combine or
    have other lower-case forms in a word, go through the whole tokenizer one by one.
    """

    def __init__(self, definition: str) -> None:
        self.definition, self.whole = definition, None
        self.merging = Tokenizer.from_str(definition)
        self.merging.normalizer = normalizers.Sequence([])
        self.merging.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.special = [t.content for t in self.merging.get_added_tokens_decoder().values()]
        vocabulary = self.merging.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), dtype=bool)
        self.ends_word[[k for t, k in vocabulary.items() if t.endswith("</w>")]] = True
        self.letters = {b: letter for letter, b in byte_letters().items()}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [w.strip() for w in words]
        text = b"\n".join(words).decode()
        if any(s in text for s in self.special) or max(text, default="") >= "\u0300":
            self.whole = self.whole or Tokenizer.from_str(self.definition)
            simple = [max(w, default=0) < 0xCC and b"<|" not in w for w in words]
            rows: list[list[int]] = [[]] * len(words)
            ids, count = self._encode_simple("\n".join(w.decode() for w, s in zip(words, simple) if s), sum(simple))
            ends = np.cumsum(count).tolist()
            found = iter([ids[a:b] for a, b in zip([0, *ends], ends)])
            others = iter(self.whole.encode_batch_fast([w.decode() for w, s in zip(words, simple) if not s], add_special_tokens=False))
            rows = [next(found) if s else next(others).ids for s in simple]
            return end_to_end(rows)
        return self._encode_simple(text, len(words))

    def _encode_simple(self, text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``n`` words, one on each line."""
        parts = _PARTS.findall(text.lower())
        place: dict[str, int] = {"\n": 0}
        which = np.fromiter((place.setdefault(p, len(place)) for p in parts), dtype=np.int64, count=len(parts))
        spelled = " ".join(list(place)[1:]).encode().decode("latin-1").translate(self.letters).replace(self.letters[32], " ")
        ids = np.array(self.merging.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, dtype=np.int64)
        ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        first, count = np.append(0, ends[:-1]), np.append(0, np.diff(ends))
        if len(count) != len(place):
            raise ValueError("the vocabulary does not mark the ends of words")
        line = np.cumsum(which == 0)
        per_word = np.bincount(line, count[which], minlength=n).astype(np.int64)
        return take_rows(ids, first[which], count[which]), per_word[:n]


def write_token_file(documents: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``text`` with a file of the tokenizers library, end each document with ``end_id`` and store all ids.

    The tokenizer has to drop white space, so that words can be encoded apart. A null or empty text has just the
    end id. Rows with equal ``doc_id`` follow each other; a null ``doc_id`` comes first. Other columns are left out.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    width = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length()
    # One vocabulary file: a few megabytes, whatever the corpus.
    shared = documents.sparkSession.sparkContext.broadcast(_plain(definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, part, block, start = PieceIds(WordEncoder(shared.value).encode), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                # Each piece is a word with the white space before it, which yields no id.
                cuts = np.sort(np.concatenate((texts.bounds, texts.end)), kind="stable")
                cuts = cuts[np.append(True, cuts[1:] > cuts[:-1])]
                ids, count = known.look_up(texts, cuts) if len(cuts) > 1 else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
                ends = np.append(0, np.cumsum(count))[np.searchsorted(cuts, texts.bounds[1:])]
                ids = np.insert(ids, ends, np.uint32(end_id))
                ends += np.arange(1, len(texts) + 1)
                doc_ids = batch.column("doc_id").slice(texts.first_row, len(texts)).cast(pa.int64())
                row = [part, block, start, len(ids), width, doc_ids.to_pylist(), ends, pack(ids, width)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK_TYPES)], schema=_BLOCK_TYPES)
                block, start = block + 1, start + len(ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.hash("text"))
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


_BLOCK_TYPES = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
     ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())]
)


def _plain(definition: str) -> str:
    """The tokenizer without truncation and padding."""
    return json.dumps(json.loads(definition) | {"truncation": None, "padding": None})


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row for each stored document: ``doc_id``, ``start`` (ids before it in the file), ``n_tokens``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers) and, with ``with_ids``, ``token_ids``."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row a part: as many rows as the writing job had tasks.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    placed = stored.join(parts.select("part", before.alias("before")), "part").withColumn("start", F.col("start") + F.col("before"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, width, ends, packed = (batch.column(c)[row] for c in ("start", "width", "ends", "packed"))
                ends = ends.values.to_numpy()
                ids = unpack(packed.as_buffer(), width.as_py(), 0, int(ends[-1]))
                begins = np.append(0, ends[:-1])
                raw = memoryview(ids.tobytes())
                columns = [batch.column("doc_ids")[row].values, begins + start.as_py(), ends - begins,
                           pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins, ends)], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), ids.astype(np.int32)))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return placed.select("start", "width", "doc_ids", "ends", "packed").mapInArrow(run, schema)


def document_token_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents' token ids, read the file back and tell each document's place and checksum in it."""
    path = f"{run_dir(spark, 'token-file')}/tokens"
    write_token_file(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return read_token_file(spark, path, with_ids=False)
