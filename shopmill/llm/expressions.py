"""Column expressions shared by the text operators.

*Spans* are an array of sorted, non-overlapping byte ranges in UTF-8 text. Each has a zero-based,
inclusive ``start`` and an exclusive ``stop``.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using ``inline`` stops the optimizer from re-evaluating the struct for a filter. The array is
    built inside the call because the optimizer would infer such a filter for an array column.
    """
    tmp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(tmp_col, struct)
    field_names = with_struct.schema[tmp_col].dataType.names
    return (
        with_struct.drop(*field_names)
        .select("*", F.inline(F.array(tmp_col)))
        .drop(tmp_col)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def span(start: Column, stop: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def total_span_bytes(spans: Column) -> Column:
    return total(F.transform(spans, lambda s: s.stop - s.start))


def bytes_inside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``text`` inside ``spans``. Null text gives an empty result."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            spans, lambda s: F.substring(data, s.start + 1, s.stop - s.start)
        )

    return F.concat_ws(
        "", let(text.cast("binary"), extract_spans).cast("array<string>")
    ).cast("binary")


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``text`` outside ``spans``. Null text gives an empty result."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.octet_length(text))
    return bytes_inside_spans(text, F.zip_with(starts, stops, span))


def remove_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Remove the spans in ``spans_col`` from ``text``, then drop ``spans_col``.

    Only fully covered characters are removed, so the text stays valid UTF-8. Nulls are preserved.
    """

    def align_offset(data: Column, offset: Column, step: int) -> Column:
        aligned = offset + 3 * step
        for distance in (2, 1, 0):
            byte = F.substring(data, offset + distance * step + 1, 1)
            is_continuation = byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))
            aligned = F.when(is_continuation, aligned).otherwise(
                offset + distance * step
            )
        return aligned

    def align_to_char_boundaries(data: Column) -> Column:
        narrowed = F.transform(
            spans_col,
            lambda s: span(
                align_offset(data, s.start, 1), align_offset(data, s.stop, -1)
            ),
        )
        return F.filter(narrowed, lambda s: s.start < s.stop)

    text = F.col("text")
    aligned_spans = let(text.cast("binary"), align_to_char_boundaries)
    cleaned = let(aligned_spans, lambda spans: bytes_outside_spans(text, spans)).cast(
        "string"
    )
    return docs.withColumn(
        "text", F.when(F.size(spans_col) > 0, cleaned).otherwise(text)
    ).drop(spans_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
