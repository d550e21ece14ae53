"""Strict parsing of numbers and dates from strings.

Spark's casts accept padding, exponents and partial dates. To detect such format drift in a feed,
values must match the expected pattern before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# One bit per inferable type, narrowest first.
_TYPE_BITS = {
    type_name: 1 << position for position, type_name in enumerate(_TYPE_PATTERNS)
}


def try_parse_as(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given type, returning null for invalid values."""
    if type_name == "string":
        return text
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(
            f"Cannot read text as {type_name}; use string or one of {list(_TYPE_PATTERNS)}."
        )
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types ``text`` parses as. Aggregate across rows with ``bit_and``."""
    type_mask = sum(
        F.when(try_parse_as(text, type_name).isNotNull(), bit).otherwise(0)
        for type_name, bit in _TYPE_BITS.items()
    )
    # Every parseable value starts with a minus sign or a digit, both of which sort before ":".
    return F.when(text < ":", type_mask).otherwise(0)


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, or 'string' if it is zero or null."""
    candidates = [
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
