"""Registry-framed Avro keys and values for flat records, encoded and decoded as Spark stages.

Wire format of one message value: a zero byte, the writer schema's id as 4 big-endian bytes, then the Avro
binary body. The framing is added, checked and stripped with built-in Spark expressions; only the body
codec runs in Python, inside ``mapInArrow``, vectorized with numpy over whole Arrow batches (no per-row
Python). Spark partitions the work; each task encodes or decodes its own batches.

Supported schemas are what the quote topics use: a record of fields typed ``int``, ``long``, ``double`` or
``string``, each optionally in a union with ``null``; or a bare ``string`` (the message key).
"""

from __future__ import annotations

import sys
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code inside the tasks that run it, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPARK_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
_ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # int, long, double, string, or array (of int or long items)
    null_branch: int | None  # position of "null" in the union, or None for a required field
    item_type: str | None = None
    item_null_branch: int | None = None


def parse_schema(schema: str | dict) -> list[Field]:
    """Flatten an Avro schema (JSON text or dict) into fields; a bare primitive becomes one field ``value``."""
    if isinstance(schema, str):
        schema = json.loads(schema) if schema.strip().startswith(("{", "[", '"')) else schema
    if isinstance(schema, str):
        return [_field("value", schema)]
    if schema.get("type") != "record":
        return [_field("value", schema.get("type"))]
    return [_field(f["name"], f["type"]) for f in schema["fields"]]


def _union(avro_type) -> tuple[object, int | None]:
    """The non-null branch of an optional type and the position of "null", or the type itself."""
    if isinstance(avro_type, list):
        names = [b if isinstance(b, str) else b.get("type") for b in avro_type]
        if len(avro_type) != 2 or "null" not in names:
            raise ValueError("only unions of null and one type are supported")
        return avro_type[1 - names.index("null")], names.index("null")
    return avro_type, None


def _field(name: str, avro_type) -> Field:
    value, null_branch = _union(avro_type)
    if isinstance(value, dict) and value.get("type") == "array":
        item, item_null = _union(value["items"])
        item = item if isinstance(item, str) else item.get("type")
        if item not in ("int", "long"):
            raise ValueError(f"field {name}: arrays of {item!r} are not supported")
        return Field(name, "array", null_branch, item, item_null)
    value_type = value if isinstance(value, str) else value.get("type")
    if value_type not in _SPARK_TYPES:
        raise ValueError(f"field {name}: unsupported Avro type {value_type!r}")
    return Field(name, value_type, null_branch)


def record_schema(name: str, struct: T.StructType, required: tuple[str, ...] = ()) -> dict:
    """An Avro record schema for a flat Spark struct (arrays of int or long allowed): nullable fields and
    array items become unions with null (null first)."""
    avro_of = {T.IntegerType(): "int", T.LongType(): "long", T.DoubleType(): "double", T.StringType(): "string"}
    fields = []
    for f in struct.fields:
        if isinstance(f.dataType, T.ArrayType):
            t = {"type": "array", "items": ["null", avro_of[f.dataType.elementType]]}
        else:
            t = avro_of[f.dataType]
        fields.append({"name": f.name, "type": t} if f.name in required else {"name": f.name, "type": ["null", t], "default": None})
    return {"type": "record", "name": name, "fields": fields}


def _spark_type(f: Field) -> T.DataType:
    if f.type == "array":
        return T.ArrayType(_SPARK_TYPES[f.item_type], containsNull=f.item_null_branch is not None)
    return _SPARK_TYPES[f.type]


def spark_schema(fields: list[Field]) -> T.StructType:
    return T.StructType([T.StructField(f.name, _spark_type(f)) for f in fields])


# ---- framing (Spark expressions) ---------------------------------------------------------------------
def frame_prefix(schema_id: int) -> bytes:
    return b"\x00" + int(schema_id).to_bytes(4, "big")


def add_frame(body: Column, schema_id: int) -> Column:
    """Prefix an Avro body with the zero byte and the schema id."""
    return F.concat(F.lit(frame_prefix(schema_id)), body)


def frame_schema_id(framed: Column) -> Column:
    """The schema id of a framed message, after checking the frame; a bad frame fails the job."""
    too_short = F.octet_length(framed) < 5
    bad_magic = F.substring(framed, 1, 1) != F.lit(b"\x00")
    schema_id = F.conv(F.hex(F.substring(framed, 2, 4)), 16, 10).cast("bigint")
    return (
        F.when(framed.isNull(), F.lit(None).cast("bigint"))
        .when(too_short, F.raise_error(F.lit("Avro frame shorter than 5 bytes")))
        .when(bad_magic, F.raise_error(F.lit("Avro frame does not start with a zero byte")))
        .otherwise(schema_id)
    )


def check_known_id(schema_id: Column, known: list[int]) -> Column:
    return F.when(
        schema_id.isNotNull() & ~schema_id.isin(*known),
        F.raise_error(F.concat(F.lit("unknown Avro schema id "), schema_id.cast("string"))),
    ).otherwise(schema_id)


def frame_body(framed: Column) -> Column:
    """The Avro body after the 5-byte frame."""
    return F.substring(framed, 6, 2**31 - 1)


# ---- numpy body codec --------------------------------------------------------------------------------
def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def _unzigzag(z: np.ndarray) -> np.ndarray:
    return (z >> np.uint64(1)).view(np.int64) ^ -(z & np.uint64(1)).view(np.int64)


def _varint_len(z: np.ndarray) -> np.ndarray:
    n = np.ones(len(z), dtype=np.int64)
    for k in range(1, 10):
        n += z >= (np.uint64(1) << np.uint64(7 * k))
    return n


def _put_varint(out: np.ndarray, pos: np.ndarray, z: np.ndarray) -> None:
    n = _varint_len(z)
    for k in range(10):
        m = n > k
        if not m.any():
            break
        byte = ((z[m] >> np.uint64(7 * k)) & np.uint64(0x7F)) | np.where(n[m] > k + 1, np.uint64(0x80), np.uint64(0))
        out[pos[m] + k] = byte.astype(np.uint8)
    pos += n


def _string_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (rows + 1) and the data buffer of a string array."""
    arr = arr.cast(pa.large_string())
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return offsets, data


def _ragged_copy(dst: np.ndarray, dst_starts: np.ndarray, src: np.ndarray, src_starts: np.ndarray, lens: np.ndarray) -> None:
    total = int(lens.sum())
    if total == 0:
        return
    rel = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(lens) - lens, lens)
    dst[np.repeat(dst_starts, lens) + rel] = src[np.repeat(src_starts, lens) + rel]


def _prepare_array(arr: pa.Array, f: Field, valid: np.ndarray) -> dict:
    """Sizes and values of an array column: one block holding all items, then the zero end marker."""
    arr = arr.cast(pa.large_list(_ARROW_TYPES[f.item_type]))
    rows = len(arr)
    offsets = np.asarray(arr.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
    counts = np.where(valid, np.diff(offsets), 0)
    items = arr.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    item_valid = np.asarray(items.is_valid()) if items.null_count else np.ones(len(items), dtype=bool)
    if f.item_null_branch is None and not item_valid.all():
        raise ValueError(f"Avro encode: array {f.name} holds a null item")
    z = _zigzag(np.asarray(items.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
    item_size = np.where(item_valid, _varint_len(z), 0) + (1 if f.item_null_branch is not None else 0)
    # Items of rows that are null themselves are skipped.
    item_row = np.repeat(np.arange(rows), np.diff(offsets))
    item_size = np.where(valid[item_row], item_size, 0) if len(item_row) else item_size
    per_row = np.zeros(rows, dtype=np.int64)
    np.add.at(per_row, item_row, item_size)
    zc = _zigzag(counts)
    count_size = np.where(counts > 0, _varint_len(zc), 0)
    return {"row_size": count_size + per_row + 1, "counts": counts, "zc": zc, "offsets": offsets - offsets[0],
            "z": z, "item_valid": item_valid, "item_size": item_size, "item_row": item_row}


def _write_array(out: np.ndarray, pos: np.ndarray, idx: np.ndarray, plan: dict, f: Field) -> None:
    """Write the arrays of rows ``idx``: the item count, the items, then the zero end marker."""
    counts = plan["counts"]
    has_items = idx[counts[idx] > 0]
    p = pos[has_items]
    _put_varint(out, p, plan["zc"][has_items])
    pos[has_items] = p
    item_row = plan["item_row"]
    if len(item_row):
        sizes = plan["item_size"]
        row_total = np.bincount(item_row, weights=sizes, minlength=len(pos)).astype(np.int64)
        row_before = np.cumsum(row_total) - row_total
        # Byte offset of each item inside its row's item run (items are stored row after row).
        within = np.cumsum(sizes) - sizes - row_before[item_row]
        start = pos[item_row] + within
        live = np.flatnonzero(sizes > 0)
        if f.item_null_branch is not None:
            branch = np.where(plan["item_valid"], 1 - f.item_null_branch, f.item_null_branch)
            out[start[live]] = (branch[live] * 2).astype(np.uint8)
            start = start + 1
        with_value = live[plan["item_valid"][live]]
        q = start[with_value]
        _put_varint(out, q, plan["z"][with_value])
        pos += row_total
    out[pos[idx]] = 0
    pos[idx] += 1


def encode_bodies(columns: list[pa.Array], fields: list[Field]) -> pa.Array:
    """Avro binary bodies, one per row, for the given columns in schema order."""
    rows = len(columns[0]) if columns else 0
    prepared = []
    size = np.zeros(rows, dtype=np.int64)
    for arr, f in zip(columns, fields):
        valid = np.asarray(arr.is_valid()) if arr.null_count else np.ones(rows, dtype=bool)
        if f.null_branch is None and not valid.all():
            raise ValueError(f"Avro encode: required field {f.name} is null")
        if f.null_branch is not None:
            size += 1
        if f.type in ("int", "long"):
            z = _zigzag(np.asarray(arr.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
            size += np.where(valid, _varint_len(z), 0)
            prepared.append((f, valid, z))
        elif f.type == "double":
            bits = np.asarray(arr.fill_null(0.0).to_numpy(zero_copy_only=False), dtype="<f8").view(np.uint8).reshape(-1, 8)
            size += np.where(valid, 8, 0)
            prepared.append((f, valid, bits))
        elif f.type == "array":
            plan = _prepare_array(arr, f, valid)
            size += np.where(valid, plan["row_size"], 0)
            prepared.append((f, valid, plan))
        else:
            offsets, data = _string_parts(arr)
            lens = np.diff(offsets)
            zl = _zigzag(lens)
            size += np.where(valid, _varint_len(zl) + lens, 0)
            prepared.append((f, valid, (offsets, data, lens, zl)))
    out_offsets = np.zeros(rows + 1, dtype=np.int64)
    np.cumsum(size, out=out_offsets[1:])
    out = np.zeros(int(out_offsets[-1]), dtype=np.uint8)
    pos = out_offsets[:-1].copy()
    for f, valid, payload in prepared:
        if f.null_branch is not None:
            branch = np.where(valid, 1 - f.null_branch, f.null_branch)
            out[pos] = (branch * 2).astype(np.uint8)
            pos += 1
        idx = np.flatnonzero(valid)
        if f.type in ("int", "long"):
            p = pos[idx]
            _put_varint(out, p, payload[idx])
            pos[idx] = p
        elif f.type == "double":
            for k in range(8):
                out[pos[idx] + k] = payload[idx, k]
            pos[idx] += 8
        elif f.type == "array":
            _write_array(out, pos, idx, payload, f)
        else:
            offsets, data, lens, zl = payload
            p = pos[idx]
            _put_varint(out, p, zl[idx])
            _ragged_copy(out, p, data, offsets[:-1][idx], lens[idx])
            pos[idx] = p + lens[idx]
    return pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(out_offsets), pa.py_buffer(out)])


def _read_varint(data: np.ndarray, pos: np.ndarray) -> np.ndarray:
    result = np.zeros(len(pos), dtype=np.uint64)
    n = np.zeros(len(pos), dtype=np.int64)
    active = np.ones(len(pos), dtype=bool)
    for k in range(10):
        b = data[pos + k].astype(np.uint64)
        result |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        n += active
        active &= (b & np.uint64(0x80)) != 0
        if not active.any():
            break
    if active.any():
        raise ValueError("Avro decode: varint longer than 10 bytes")
    pos += n
    return result


def _read_array(data: np.ndarray, pos: np.ndarray, idx: np.ndarray, live: np.ndarray, rows: int,
                mask: np.ndarray, f: Field) -> pa.Array:
    """Decode an array field for the rows ``idx`` (positions into ``pos``), block by block and one item per
    active row per round, all rows of the batch at once."""
    item_rows, item_values, item_valid = [], [], []
    active = idx
    while len(active):
        p = pos[active]
        count = _unzigzag(_read_varint(data, p))
        pos[active] = p
        negative = count < 0
        if negative.any():
            q = pos[active[negative]]
            _read_varint(data, q)  # the block's byte size, not needed to decode it
            pos[active[negative]] = q
            count = np.abs(count)
        block, remaining = active[count > 0], count[count > 0]
        while len(block):
            valid = np.ones(len(block), dtype=bool)
            if f.item_null_branch is not None:
                q = pos[block]
                valid = _unzigzag(_read_varint(data, q)) != f.item_null_branch
                pos[block] = q
            values = np.zeros(len(block), dtype=np.int64)
            has = block[valid]
            q = pos[has]
            values[valid] = _unzigzag(_read_varint(data, q))
            pos[has] = q
            item_rows.append(block)
            item_values.append(values)
            item_valid.append(valid)
            remaining = remaining - 1
            block, remaining = block[remaining > 0], remaining[remaining > 0]
        active = active[count > 0]
    # Items were read in rounds; a stable sort by row restores each row's item order.
    rows_of = np.concatenate(item_rows) if item_rows else np.zeros(0, dtype=np.int64)
    order = np.argsort(rows_of, kind="stable")
    values = np.concatenate(item_values)[order] if item_rows else np.zeros(0, dtype=np.int64)
    valid = np.concatenate(item_valid)[order] if item_rows else np.zeros(0, dtype=bool)
    lengths = np.zeros(rows, dtype=np.int64)
    np.add.at(lengths, live[rows_of], 1)
    offsets = np.zeros(rows + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    items = pa.array(values, type=_ARROW_TYPES[f.item_type], mask=~valid)
    arrays = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), items, mask=pa.array(~mask))
    return arrays.cast(pa.list_(_ARROW_TYPES[f.item_type]))


def decode_bodies(bodies: pa.Array, fields: list[Field]) -> list[pa.Array]:
    """Decode Avro bodies into one Arrow array per field; a null body gives a row of nulls."""
    bodies = bodies.cast(pa.large_binary())
    rows = len(bodies)
    present = np.asarray(bodies.is_valid()) if bodies.null_count else np.ones(rows, dtype=bool)
    bufs = bodies.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[bodies.offset : bodies.offset + rows + 1]
    raw = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    data = np.concatenate([raw, np.zeros(16, dtype=np.uint8)])
    live = np.flatnonzero(present)
    pos = offsets[:-1][live].copy()
    end = offsets[1:][live]
    out = []
    for f in fields:
        valid = np.ones(len(live), dtype=bool)
        if f.null_branch is not None:
            branch = _unzigzag(_read_varint(data, pos))
            if ((branch != 0) & (branch != 1)).any():
                raise ValueError(f"Avro decode: bad union branch in field {f.name}")
            valid = branch != f.null_branch
        idx = np.flatnonzero(valid)
        mask = np.zeros(rows, dtype=bool)
        mask[live[idx]] = True
        if f.type in ("int", "long"):
            p = pos[idx]
            vals = _unzigzag(_read_varint(data, p))
            pos[idx] = p
            if f.type == "int" and ((vals < -(2**31)) | (vals > 2**31 - 1)).any():
                raise ValueError(f"Avro decode: int out of range in field {f.name}")
            full = np.zeros(rows, dtype=np.int64)
            full[live[idx]] = vals
            out.append(pa.array(full, type=_ARROW_TYPES[f.type], mask=~mask))
        elif f.type == "double":
            p = pos[idx]
            gathered = data[(p[:, None] + np.arange(8)[None, :])].reshape(-1).view("<f8") if len(p) else np.zeros(0)
            pos[idx] = p + 8
            full = np.zeros(rows, dtype="<f8")
            full[live[idx]] = gathered
            out.append(pa.array(full, type=pa.float64(), mask=~mask))
        elif f.type == "array":
            out.append(_read_array(data, pos, idx, live, rows, mask, f))
        else:
            p = pos[idx]
            lens = _unzigzag(_read_varint(data, p))
            if (lens < 0).any():
                raise ValueError(f"Avro decode: negative string length in field {f.name}")
            full_lens = np.zeros(rows, dtype=np.int64)
            full_lens[live[idx]] = lens
            str_offsets = np.zeros(rows + 1, dtype=np.int64)
            np.cumsum(full_lens, out=str_offsets[1:])
            buf = np.zeros(int(str_offsets[-1]), dtype=np.uint8)
            _ragged_copy(buf, str_offsets[:-1][live[idx]], data, p, lens)
            pos[idx] = p + lens
            validity = pa.array(mask).buffers()[1] if not mask.all() else None
            arr = pa.Array.from_buffers(pa.large_string(), rows, [validity, pa.py_buffer(str_offsets), pa.py_buffer(buf)])
            arr.validate(full=True)
            out.append(arr.cast(pa.string()))
    if (pos != end).any():
        raise ValueError("Avro decode: body length does not match its schema")
    return out


# ---- Spark stages ------------------------------------------------------------------------------------
def encode_columns(df: DataFrame, outputs: list[tuple[str, list[str], dict | str, int]], keep: list[str]) -> DataFrame:
    """Add framed Avro columns in one pass over the data. Each output is (name, source columns, writer schema,
    schema id); a record schema takes its columns in field order, a bare primitive schema takes one column.
    Only ``keep`` and the outputs are returned."""
    plans = []
    sources = []
    for n, (out, columns, schema, _) in enumerate(outputs):
        fields = parse_schema(schema)
        if len(fields) != len(columns):
            raise ValueError(f"{out}: columns and schema fields differ in number")
        names = [f"_enc_{n}_{i}" for i in range(len(columns))]
        sources += [F.col(c).alias(a) for c, a in zip(columns, names)]
        plans.append((f"_body_{n}", names, fields))
    source = df.select(*keep, *sources)
    out_schema = T.StructType(
        [source.schema[c] for c in keep] + [T.StructField(body, T.BinaryType()) for body, _, _ in plans]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [encode_bodies([batch.column(c) for c in names], fields).cast(pa.binary())
                      for _, names, fields in plans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + bodies, names=[*keep, *[body for body, _, _ in plans]]
            )

    encoded = source.mapInArrow(run, out_schema)
    framed = [add_frame(F.col(body), sid).alias(out) for (body, _, _), (out, _, _, sid) in zip(plans, outputs)]
    return encoded.select(*keep, *framed)


def encode_column(df: DataFrame, columns: list[str], schema: dict | str, schema_id: int, out: str,
                  keep: list[str]) -> DataFrame:
    """Add column ``out``: the framed Avro encoding of ``columns`` (a record, or one column for a bare
    primitive schema). Only ``keep`` and ``out`` are returned."""
    return encode_columns(df, [(out, columns, schema, schema_id)], keep)


def decode_columns(df: DataFrame, inputs: list[tuple[str, dict[int, dict | str], str]], keep: list[str]) -> DataFrame:
    """Decode framed Avro columns in one pass over the data. Each input is (column, registry of writer
    schemas by id, prefix for the decoded fields).

    Frames are checked first (zero byte, at least 5 bytes, a known schema id) and a bad frame fails the job.
    Fields are matched by name; the schemas of one registry must share one field list.
    """
    plans = []
    bodies = []
    for n, (column, registry, prefix) in enumerate(inputs):
        schemas = {int(k): parse_schema(v) for k, v in registry.items()}
        field_lists = {tuple(schemas[k]) for k in schemas}
        if len(field_lists) != 1:
            raise ValueError(f"{column}: writer schemas with different fields")
        fields = list(next(iter(field_lists)))
        sid = check_known_id(frame_schema_id(F.col(column)), sorted(schemas))
        # The body is taken only through the checked id, so every frame is checked before it is decoded.
        bodies.append(F.when(sid.isNotNull(), frame_body(F.col(column))).alias(f"_body_{n}"))
        plans.append((f"_body_{n}", prefix, fields))
    framed = df.select(*keep, *bodies)
    decoded_fields = [T.StructField(prefix + f.name, _spark_type(f)) for _, prefix, fields in plans for f in fields]
    out_schema = T.StructType([framed.schema[c] for c in keep] + decoded_fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = []
            for body, _, fields in plans:
                cols += decode_bodies(batch.column(body), fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + cols, names=[*keep, *[f.name for f in decoded_fields]]
            )

    return framed.mapInArrow(run, out_schema)


def decode_column(df: DataFrame, column: str, registry: dict[int, dict | str], keep: list[str],
                  prefix: str = "") -> DataFrame:
    """Decode the framed Avro column ``column`` under the writer schema its frame names."""
    return decode_columns(df, [(column, registry, prefix)], keep)
