"""JSON payload decoding and encoding as built-in Spark expressions.

Decoding classifies every payload first: ``null``, ``empty`` (only white space), ``malformed`` (not valid
JSON) or ``not_object`` (valid JSON, but not one object). Only objects decode. Text fields come out as the
JSON string's text with escapes resolved; a number or boolean gives its JSON text; a repeated key keeps its
last value. The strict form used for typed records also rejects unknown (or differently cased) keys and ids
that are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import SYSLOG_FIELDS

_END = "_end"
_TEXT_FIELDS = ["message_timestamp", "hostname", "app", "ip_address", "description"]
# Fields of the log object; "ID" is the upper-case spelling some producers use for "id".
_PARSED_AS = "struct<" + ", ".join(f"`{c}`: STRING" for c in _TEXT_FIELDS + ["id", "ID", _END]) + ">"
# The same struct with the two id spellings renamed apart, so that case-insensitive analysis can address them.
_PARSED_TYPE = "struct<" + ", ".join(f"`{c}`: STRING" for c in _TEXT_FIELDS + ["id_lower", "id_upper", _END]) + ">"
# Standard JSON only: no single quotes, no NaN or Infinity literals, no leading zeros.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _with_end(payload: Column) -> Column:
    """An array of the payload and an end mark."""
    return F.concat(F.lit("["), payload, F.lit(f',{{"{_END}":"1"}}]'))


def parse_log_object(payload: Column) -> Column:
    """Parse a payload into a struct of the log fields (as text), or null if it is not one JSON object.

    The parser stops at the end of the first value. So the payload is parsed as the first of two elements of an
    array: only if it is exactly one object does the array have two elements, with the end mark second.
    """
    both = F.from_json(_with_end(payload), f"array<{_PARSED_AS}>", _PARSE_OPTIONS)
    one = (F.size(both) == 2) & both[0].isNotNull() & (both[1][_END] == "1")
    return F.when(one, both[0].cast(_PARSED_TYPE))


def payload_reason(payload: Column, parsed: Column) -> Column:
    """Why a payload does not decode, or null when it is one JSON object (white space around it allowed)."""
    values = F.from_json(_with_end(payload), "array<string>", _PARSE_OPTIONS)
    first = F.regexp_extract(payload, r"\A\s*(\S?)", 1)
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(first == "", F.lit("empty"))
        .when((first != "{") & (F.size(values) == 2), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def int_from_text(text: Column) -> Column:
    """An INT from JSON text that holds only an integer (optionally negative) within INT range, else null."""
    as_long = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
    return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int")).cast("int")


def decoded_fields(parsed: Column) -> list[Column]:
    """The six log fields from a parsed payload; ``id`` falls back to the ``ID`` spelling."""
    id_text = F.coalesce(parsed.getField("id_lower"), parsed.getField("id_upper"))
    cols = {c: parsed.getField(c).alias(c) for c in _TEXT_FIELDS}
    cols["id"] = int_from_text(id_text).alias("id")
    return [cols[c] for c in SYSLOG_FIELDS]


def strict_reason(payload: Column, parsed: Column) -> Column:
    """Why a payload is rejected as a typed log record, or null when it is accepted.

    On top of the payload reasons: any key other than the six record fields (case-sensitive) gives
    ``unknown_field``; an id that is present but not an integer in INT range gives ``bad_id``.
    """
    base = payload_reason(payload, parsed)
    allowed = F.array(*[F.lit(c) for c in SYSLOG_FIELDS])
    unknown = F.size(F.array_except(F.json_object_keys(payload), allowed)) > 0
    raw_id = parsed.getField("id_lower")
    bad_id = raw_id.isNotNull() & int_from_text(raw_id).isNull()
    return (
        F.when(base.isNotNull(), base)
        .when(unknown, F.lit("unknown_field"))
        .when(bad_id, F.lit("bad_id"))
    )


def encode_json(columns: list[str], names: list[str] | None = None) -> Column:
    """A JSON object of the given columns (renamed to ``names``), writing null fields rather than dropping
    them."""
    names = names or columns
    obj = F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)])
    return F.to_json(obj, {"ignoreNullFields": "false"})
