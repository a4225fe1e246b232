"""Lossless field extraction from JSON strings.

Spark's built-in JSON functions parse numbers as doubles (0.2400 becomes 0.24) and ignore trailing content after the
first value. Neither is acceptable for a lossless landing table, so flat payloads are validated and parsed with regexes
in the JVM, and only the rest fall back to a Python UDF.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.shipping import pickle_by_value

_SEPARATORS = re.compile(r"[\s,:]*")

# The fast path matches a single flat object without escapes. Members are capped at 101 to limit regex stack usage.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\\x00-\x1f]*+"'
_VALUE = rf"(?:{_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
_MEMBER = f"{_SPACE}{_STRING}{_SPACE}:{_SPACE}{_VALUE}{_SPACE}"
_FLAT_OBJECT_PATTERN = rf"\A{_SPACE}\{{{_MEMBER}(?:,{_MEMBER}){{0,100}}+\}}{_SPACE}\z"


def with_json_fields(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Add a `fields` array of the named top-level fields, or null unless `column` is exactly one JSON object.

    Strings are unquoted, null or missing fields become null, and all other values keep their raw text. For duplicate
    keys, the last value is used. `df` is scanned twice.
    """

    @F.arrow_udf("array<string>")
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_json_fields(text, names) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def extract_field(name: str) -> Column:
        values = F.regexp_extract_all(
            column, F.lit(rf'"\Q{name}\E"{_SPACE}:{_SPACE}({_VALUE})')
        )
        return F.btrim(
            F.nullif(F.try_element_at(values, F.lit(-1)), F.lit("null")), F.lit('"')
        )

    # Split and union, because wrapping the UDF in a conditional would still send every row to Python.
    flat_df = df.filter(is_flat_json_object(F.col(column))).withColumn(
        "fields", F.array(*map(extract_field, names))
    )
    return flat_df.union(
        df.filter(~is_flat_json_object(F.col(column))).withColumn(
            "fields", parse(column)
        )
    )


def is_flat_json_object(text: Column) -> Column:
    """Return whether a payload qualifies for the JVM fast path. Never null."""
    return text.isNotNull() & text.rlike(_FLAT_OBJECT_PATTERN)


@pickle_by_value
def parse_json_fields(
    text: str | None, names: Sequence[str]
) -> list[bytes | None] | None:
    """Extract the named fields from a JSON string as UTF-8 bytes. Unpaired surrogates become question marks."""
    try:
        members = json.loads(
            text or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, dict):
        return None
    fields = []
    for name in names:
        value = members.get(name)
        if isinstance(value, bool | list | dict):
            value = _extract_raw_members(text)[name]
        fields.append(None if value is None else value.encode(errors="replace"))
    return fields


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_raw_members(text: str) -> dict[str, str]:
    decoder = json.JSONDecoder(parse_int=str)
    members = {}
    start = _SEPARATORS.match(text, text.index("{") + 1).end()
    while text[start] != "}":
        name, end = decoder.raw_decode(text, start)
        start = _SEPARATORS.match(text, end).end()
        _, end = decoder.raw_decode(text, start)
        members[name] = text[start:end]
        start = _SEPARATORS.match(text, end).end()
    return members
