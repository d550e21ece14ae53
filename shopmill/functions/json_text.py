"""Strict parsing of text that must contain exactly one JSON object.

``from_json`` stops after the first value and ignores the rest. To detect trailing text, the record
is parsed as the first element of an array, followed by a sentinel. The sentinel is parsed as the
second element only if the record spans the entire input.

``from_json`` also reformats numbers that it reads as strings. To preserve their original digits and
distinguish them from quoted numbers, they can be converted to marker-prefixed strings beforehand.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_ITEMS_FIELD = "_sealed_items"
_SENTINEL_FIELD = "_end_of_record"
_CORRUPT_RECORD_FIELD = "_fault"
# Used as the sentinel value and the number prefix. Random per process, so producers cannot forge it.
_RANDOM_MARKER = f"x{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

# Possessive quantifiers avoid backtracking and stack overflows on long records.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)"


def parse_json_strict(text: Column, record_type: StructType | MapType) -> Column:
    """Parse ``text``; pass the result to :func:`extract_record` to get the object."""
    if isinstance(record_type, StructType):
        record_type = StructType(
            [*record_type, StructField(_SENTINEL_FIELD, StringType())]
        )
    wrapper_schema = (
        StructType()
        .add(_ITEMS_FIELD, ArrayType(record_type))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_ITEMS_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":"{_RANDOM_MARKER}"}}]}}'),
    )
    return F.from_json(
        F.when(F.is_valid_utf8(text), wrapped_json),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def extract_record(parsed: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one JSON object."""
    items = parsed[_ITEMS_FIELD]
    is_valid = (
        parsed[_CORRUPT_RECORD_FIELD].isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)[_SENTINEL_FIELD] == _RANDOM_MARKER)
    )
    return F.when(is_valid, F.get(items, 0))


def may_be_reformatted(value: Column) -> Column:
    """Return true if a field parsed as a string may have been a float, zero or nested value."""
    return value.rlike(r'\A(?:[\[{"]|0\z|-?[0-9]++\.)')


def mark_numbers(text: Column) -> Column:
    """Quote and mark numbers, except numeric keys: quoting those would make invalid JSON valid."""
    marked_json = F.regexp_replace(
        text, rf"{_UP_TO_NUMBER}{_NUMBER}(?!\s*+:)", f'$1"{_RANDOM_MARKER}$2"'
    )
    return F.when(F.is_valid_utf8(text), marked_json)


def extract_number_text(value: Column) -> Column:
    """Return the original text of a marked number, or null for any other value."""
    return F.when(
        value.startswith(_RANDOM_MARKER),
        F.substr(value, F.lit(len(_RANDOM_MARKER) + 1)),
    )


def extract_value_text(value: Column) -> Column:
    """Strip number markers from a field, returning strings as is and other values as JSON text."""
    nested_json = F.regexp_replace(value, f'"{_RANDOM_MARKER}([^"]*+)"', "$1")
    return F.when(
        value.contains(_RANDOM_MARKER),
        F.coalesce(extract_number_text(value), nested_json),
    ).otherwise(value)
