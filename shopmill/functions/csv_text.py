"""Column expressions for splitting a CSV line into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?:"{_INSIDE_QUOTES})?+[^,]*+)'
_QUOTED_AND_REST = f'(?s)"({_INSIDE_QUOTES})"?(.*)'


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes.

    A field that starts with a quote may contain commas up to its closing quote, or to the end of
    the line if it is unterminated. Quotes anywhere else are treated as literal characters.
    """
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
