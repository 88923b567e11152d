"""Strict, lossless parsing of JSON objects.

On its own ``from_json`` is too permissive for financial data. It ignores trailing content after the first value,
parses numbers as doubles, and converts fields of the wrong type to null. These expressions address all three
issues without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from revledger.schemas import build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_FIELD = "_seal"

# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,\]}}])'
_TOKEN = rf'{_STRING}(?:\s*+:)?|[\[\]{{}}]|[^"\[\]{{}}]++'

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:[0-5]\d"


def parse_object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given JSON fields into a struct of strings; null unless ``text`` is exactly one object.

    Numbers keep their original digits, and duplicate keys resolve to the last value. Nested objects and arrays
    are reformatted; use ``extract_raw_nested`` to get their raw text.

    The text is parsed as the first element of an array, followed by a sentinel holding the text's hash. The
    sentinel is parsed as the second element only if the text is one complete value with no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    numbers_quoted = F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    wrapped = F.concat(
        F.lit('{"values":['),
        numbers_quoted,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        F.lit('"}]}'),
    )
    schema = build_schema(
        **dict.fromkeys([*field_names, _SENTINEL_FIELD], StringType())
    )
    parsed = F.from_json(
        wrapped,
        build_schema(values=ArrayType(schema), error=StringType()),
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        return result["error"].isNull() & (
            F.get(result["values"], 1)[_SENTINEL_FIELD] == sentinel
        )

    # Filter a one-element array to validate and return the value while parsing it only once.
    return F.get(F.get(F.filter(F.array(parsed), is_valid), 0)["values"], 0)


def extract_raw_nested(text: Column, field_name: str, value: Column) -> Column:
    """Return ``value``, a field from ``parse_object_fields``, restoring its raw text if it is an object or array.

    Scans the tokens once, tracking only the nesting depth and the offsets of the field's last value.
    """

    def update_state(state: Column, token: Column) -> Column:
        depth = state["depth"]
        in_target = state["named"]
        offset = state["offset"] + F.length(token)
        is_open = token.isin("{", "[")
        is_close = token.isin("}", "]")
        is_key = (depth == 1) & token.endswith(":")
        is_target_key = is_key & (
            F.get(F.json_object_keys(F.concat(F.lit("{"), token, F.lit("0}"))), 0)
            == field_name
        )
        return F.struct(
            (depth + is_open.cast("int") - is_close.cast("int")).alias("depth"),
            offset.alias("offset"),
            (is_target_key | in_target & ~is_key).alias("named"),
            F.when(is_target_key, 0)
            .when(in_target & is_open & (depth == 1), offset)
            .otherwise(state["first"])
            .alias("first"),
            F.when(in_target & is_close & (depth == 2), offset)
            .otherwise(state["last"])
            .alias("last"),
        )

    def extract_span(state: Column) -> Column:
        return F.when(
            state["first"] > 0,
            F.substring(text, state["first"], state["last"] - state["first"] + 1),
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'offset', 0, 'named', false, 'first', 0, 'last', 0)"
    )
    raw_value = F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0),
        initial_state,
        update_state,
        extract_span,
    )
    return F.coalesce(F.when(F.substring(value, 1, 1).isin("{", "["), raw_value), value)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``; null unless it matches the type's expected format and is in range.

    A plain cast would also trim whitespace, lose a third decimal place and accept ``2023-7`` as a date.
    """
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A{_pattern_for_type(data_type)}\z"), text.try_cast(data_type)
    )


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"-?\d+"
    if isinstance(data_type, DecimalType):
        return rf"-?\d+(?:\.\d{{1,{data_type.scale}}})?"
    if isinstance(data_type, DateType):
        return _DATE
    if isinstance(data_type, TimestampNTZType):
        return f"{_DATE} {_TIME}"
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")
