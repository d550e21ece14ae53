"""Decode CSV lines and JSON records into typed columns without dropping rows.

Each decoder keeps the input columns, adds the schema's columns (null where parsing fails)
and records the row's error code, if any, in ``_fault``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from shopmill.functions.columns import any_null, any_of, concat_matching_names, quoted
from shopmill.functions.csv_text import field_text, split_fields
from shopmill.functions.json_text import (
    may_be_reformatted,
    extract_number_text,
    parse_json_strict,
    extract_record,
    extract_value_text,
    mark_numbers,
)
from shopmill.functions.text_values import try_parse_as
from shopmill.sources.landing import LINE
from shopmill.tables import TableSpec

ERROR_COLUMN = "_fault"
BAD_FIELDS_COLUMN = "_bad_fields"
PAYLOAD_COLUMN = "_payload"


def file_layouts(headers: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    """Derive expected column ``_positions`` and field count ``_width`` from each file's ``_names``.

    A header with unexpected columns gets width 0. No line matches that, so the extra values are
    rescued rather than silently dropped.
    """
    names = F.col("_names")
    expected = F.lit(list(expected_names))
    positions = F.transform(
        expected, lambda name: (F.array_position(names, name) - 1).cast("int")
    )
    all_expected = F.size(F.array_intersect(names, expected)) == F.size(names)
    field_count = F.when(all_expected, F.size(names)).otherwise(0)
    return headers.withColumns({"_positions": positions, "_width": field_count}).drop(
        "_names"
    )


def decode_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Decode the CSV fields in ``_line`` by position; errors are 'field_count' or 'bad_value'."""
    split_df = lines.withColumn("_fields", split_fields(F.col(LINE)))
    raw_values = [
        field_text(F.get("_fields", position)) for position in range(len(schema))
    ]
    split_df = evaluate_once(split_df, "_texts", F.array(*raw_values))

    values, parse_errors = {}, []
    for position, field in enumerate(schema):
        text = F.col("_texts")[position]
        values[field.name] = try_parse_as(text, field.dataType.simpleString())
        if not isinstance(field.dataType, StringType):
            parse_errors.append(text.isNotNull() & F.isnull(quoted(field.name)))
    error = _csv_error(F.lit(len(schema)), parse_errors)
    return (
        split_df.withColumns(values)
        .withColumn(ERROR_COLUMN, error)
        .drop("_fields", "_texts")
    )


def decode_csv_by_layout(lines: DataFrame, schema: StructType) -> DataFrame:
    """Decode like :func:`decode_csv`, using the field positions from :func:`file_layouts`.

    Columns of the same type are parsed as one array, so this scales to thousands of columns.
    """
    indices_by_type: dict[str, list[int]] = defaultdict(list)
    columns = []
    for index, field in enumerate(schema):
        dtype = field.dataType.simpleString()
        columns.append(
            f"_as_{dtype}[{len(indices_by_type[dtype])}] AS {quoted(field.name)}"
        )
        indices_by_type[dtype].append(index)

    split_df = lines.withColumn("_fields", split_fields(F.col(LINE)))
    parse_errors = []
    for dtype, indices in indices_by_type.items():
        index_array = F.from_json(F.lit(str(indices)), "array<int>")
        raw_values = F.transform(
            index_array, lambda i: field_text(F.get("_fields", F.col("_positions")[i]))
        )
        split_df = evaluate_once(split_df, f"_texts_{dtype}", raw_values)
        values = F.transform(f"_texts_{dtype}", lambda text: try_parse_as(text, dtype))
        split_df = evaluate_once(split_df, f"_as_{dtype}", values)
        n_raw, n_parsed = (
            F.size(F.array_compact(f"_{name}_{dtype}")) for name in ("texts", "as")
        )
        parse_errors.append(n_parsed < n_raw)
    validated = split_df.withColumn(
        ERROR_COLUMN, _csv_error(F.col("_width"), parse_errors)
    )
    return validated.selectExpr(*map(quoted, lines.columns), *columns, ERROR_COLUMN)


def _csv_error(width: Column, parse_errors: Sequence[Column]) -> Column:
    return F.when(F.size("_fields") != width, "field_count").when(
        any_of(parse_errors), "bad_value"
    )


def decode_json(records: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Decode one JSON object from ``text``; errors are 'malformed' or 'bad_field'.

    For 'bad_field', ``_bad_fields`` lists the unparseable fields and the others keep their values.
    """
    parsed = records.withColumn(
        "_parsed", parse_json_strict(text, _build_parse_schema(schema, numbers=True))
    )
    parsed = evaluate_once(parsed, "_typed", extract_record(F.col("_parsed")))
    # A type mismatch in a numeric field fails the typed parse, and a number in a string field loses
    # its formatting. Reparse only those records as all strings, which is slower but per field.
    str_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    needs_reparse = F.isnull("_typed") | any_of(
        may_be_reformatted(F.col("_typed")[n]) for n in str_cols
    )
    parsed = evaluate_once(parsed, "_text", F.when(needs_reparse, mark_numbers(text)))
    parsed = parsed.withColumn(
        "_parsed", parse_json_strict(F.col("_text"), _build_parse_schema(schema))
    )
    parsed = evaluate_once(parsed, "_marked", extract_record(F.col("_parsed")))

    values, parse_errors = {}, {}
    for field in schema:
        typed = F.col("_typed")[field.name]
        marked = F.col("_marked")[field.name]
        if field.name in str_cols:
            values[field.name] = F.coalesce(extract_value_text(marked), typed)
            continue
        if isinstance(field.dataType, NumericType):
            values[field.name] = F.coalesce(
                typed, extract_number_text(marked).try_cast(field.dataType)
            )
        else:
            values[field.name] = try_parse_as(
                F.coalesce(typed, marked), field.dataType.simpleString()
            )
        is_present = typed.isNotNull() | marked.isNotNull()
        parse_errors[field.name] = is_present & F.isnull(quoted(field.name))

    is_well_formed = F.isnotnull("_typed") | F.isnotnull("_marked")
    error = F.when(~is_well_formed, "malformed").when(
        any_of(parse_errors.values()), "bad_field"
    )
    error_cols = {
        ERROR_COLUMN: error,
        BAD_FIELDS_COLUMN: concat_matching_names(parse_errors),
    }
    decoded = parsed.withColumns(values).withColumns(error_cols)
    return decoded.drop("_parsed", "_typed", "_text", "_marked")


def decode_messages(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Decode the binary ``value`` of topic messages, keeping the raw bytes as ``_payload``.

    The error is the first that applies of 'no_payload', 'malformed', 'bad_field' and 'null_key'.
    """
    payloads = messages.withColumnRenamed("value", PAYLOAD_COLUMN)
    decoded = decode_json(payloads, F.col(PAYLOAD_COLUMN).cast("string"), table.schema)
    is_empty = F.isnull(PAYLOAD_COLUMN) | (F.length(PAYLOAD_COLUMN) == 0)
    return decoded.withColumn(
        ERROR_COLUMN, F.when(is_empty, "no_payload").otherwise(reject_reason(table))
    )


def accepted_messages(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return the valid messages with their topic position and schema columns."""
    decoded = decode_messages(messages, table)
    return decoded.where(F.isnull(ERROR_COLUMN)).drop(
        PAYLOAD_COLUMN, ERROR_COLUMN, BAD_FIELDS_COLUMN
    )


def reject_reason(table: TableSpec) -> Column:
    """Return the row's decoding error, falling back to 'null_key' if any key column is null."""
    return F.coalesce(ERROR_COLUMN, F.when(any_null(table.keys), "null_key"))


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column in a way that blocks predicate pushdown.

    A pushed-down filter would re-evaluate the expression for every reference to the column.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _build_parse_schema(schema: StructType, numbers: bool = False) -> StructType:
    """Build a string schema for later strict conversion; ``numbers`` keeps numeric fields typed."""
    parse_schema = StructType()
    for field in schema:
        is_typed = numbers and isinstance(field.dataType, NumericType)
        parse_schema.add(field.name, field.dataType if is_typed else StringType())
    return parse_schema
