"""Data quality metrics. These are informational and never fail a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType

from shopmill.functions.columns import any_null, concat_matching_names
from shopmill.functions.json_text import parse_json_strict, extract_record
from shopmill.operators.joins import find_hot_keys, is_hot_key
from shopmill.tables import RESCUED_DATA, SOURCE_FILE, TableSpec, build_schema

NULL_COUNTS = "null_counts"
DUPLICATE_KEYS = "duplicate_primary_keys"
ROW_COUNT = "row_count"

METRIC_SCHEMA = build_schema(
    metric=StringType(), column_name=StringType(), metric_value=LongType()
)

_DUPLICATE_KEYS_METRIC = (DUPLICATE_KEYS, "", "count_if(_rows > 1)")


def compute_quality_metrics(df: DataFrame, table: TableSpec) -> DataFrame:
    """Compute null counts per declared column, the duplicate key count and the row count.

    Each column is scanned once, and only the key columns are shuffled.
    """
    metrics = [
        (NULL_COUNTS, name, f"count_if({name} IS NULL)") for name in table.values
    ]
    value_metrics = _aggregate_metrics(df, [*metrics, (ROW_COUNT, "", "count(*)")])
    if not table.keys:
        return value_metrics
    key_counts = df.groupBy(*table.keys).agg(F.count("*").alias("_rows"))
    metrics = [
        (NULL_COUNTS, name, f"sum(if({name} IS NULL, _rows, 0))") for name in table.keys
    ]
    return _aggregate_metrics(key_counts, [*metrics, _DUPLICATE_KEYS_METRIC]).union(
        value_metrics
    )


def count_rows_and_nulls_by_key(
    df: DataFrame, table: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows and nulls per key. The counts are additive across batches."""
    null_counts = [
        F.expr(f"count_if({name} IS NULL) AS _nulls_{name}") for name in table.columns
    ]
    return df.groupBy(*group_cols, *table.keys).agg(
        F.count("*").alias("_rows"), *null_counts
    )


def sum_quality_counts(
    counts_df: DataFrame, table: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    count_cols = ["_rows", *(f"_nulls_{name}" for name in table.columns)]
    return counts_df.groupBy(*group_cols, *table.keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def metrics_from_counts(
    counts_df: DataFrame, table: TableSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert per-key counts to ``METRIC_SCHEMA`` rows per group. Null keys count as one key."""
    metrics = [(NULL_COUNTS, name, f"sum(_nulls_{name})") for name in table.columns]
    if table.keys:
        metrics.append(_DUPLICATE_KEYS_METRIC)
    return _aggregate_metrics(
        counts_df, [*metrics, (ROW_COUNT, "", "sum(_rows)")], group_cols
    )


def _aggregate_metrics(
    df: DataFrame,
    metrics: Sequence[tuple[str, str, str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group for each (metric, column name, SQL aggregate) tuple."""
    metric_structs = ", ".join(
        f"struct('{metric}', nullif('{column}', ''), coalesce({agg_expr}, 0))"
        for metric, column, agg_expr in metrics
    )
    totals = df.groupBy(*group_cols).agg(F.expr(f"array({metric_structs}) AS metrics"))
    return totals.select(*group_cols, F.inline("metrics").alias(*METRIC_SCHEMA.names))


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count checked rows and violations for each named SQL condition.

    Rows where a condition evaluates to null because of a missing value are skipped for that rule.
    """
    rule_structs = [
        f"struct('{rule}', count({condition}), count_if(NOT ({condition})))"
        for rule, condition in rules.items()
    ]
    totals = df.selectExpr(f"array({', '.join(rule_structs)}) AS counts")
    return totals.select(F.inline("counts").alias("rule", "checked_rows", "violations"))


def find_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return rows that contain nulls, listing the affected columns in ``null_columns``."""
    null_columns = concat_matching_names({name: F.isnull(name) for name in df.columns})
    return df.where(any_null(df.columns)).withColumn("null_columns", null_columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return keys that occur more than once, treating null as a regular value.

    ``distinct_rows`` is 1 for exact duplicates, and ``distinct_ids`` counts the distinct non-null
    values of ``id_col``. Non-hot keys are shuffled once, and unique ones are filtered out early.
    Hot keys use multi-stage aggregation instead, which spreads each key across all tasks.
    """

    def aggregate_by_key(subset_df: DataFrame) -> DataFrame:
        row_counts = subset_df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
        id_counts = row_counts.groupBy(*keys, id_col).agg(
            F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows")
        )
        return id_counts.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count(id_col).alias("distinct_ids"),
        )

    is_hot = is_hot_key(keys, find_hot_keys(df, keys))
    occurrences = F.count("*").over(Window.partitionBy(*keys))
    non_hot_df = (
        df.where(~is_hot)
        .withColumn("_occurrences", occurrences)
        .where("_occurrences > 1")
    )
    return (
        aggregate_by_key(non_hot_df)
        .unionByName(aggregate_by_key(df.where(is_hot)))
        .where("row_count > 1")
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting child rows whose foreign ``key`` is null or has no parent."""
    key_counts = child_df.groupBy(key).count()
    parent_keys = parent_df.select(key).distinct().withColumn("known", F.lit(True))
    is_orphan = F.isnotnull(key) & F.isnull("known")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return key_counts.join(parent_keys, key, "left").agg(
        count_rows_where(F.lit(True)).alias("child_rows"),
        count_rows_where(F.isnull(key)).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def count_rescued_fields(bronze: DataFrame, table: TableSpec) -> DataFrame:
    """Count rows with rescued data per source file and field.

    Rescued data other than a non-empty JSON object, such as a raw CSV line, is counted under a
    null ``field_name``.
    """
    parsed = parse_json_strict(F.col(RESCUED_DATA), MapType(StringType(), StringType()))
    field_names = F.array_distinct(F.map_keys(extract_record(F.col("parsed"))))
    rescued_counts = (
        bronze.where(F.isnotnull(RESCUED_DATA))
        .select(SOURCE_FILE, parsed.alias("parsed"))
        .select(SOURCE_FILE, F.explode_outer(field_names).alias("field_name"))
        .groupBy(SOURCE_FILE, "field_name")
        .agg(F.count("*").alias("rescued_rows"))
    )
    file_row_counts = bronze.groupBy(SOURCE_FILE).agg(F.count("*").alias("file_rows"))
    return rescued_counts.join(file_row_counts, SOURCE_FILE).select(
        F.col(SOURCE_FILE).alias("source_file"),
        "field_name",
        F.coalesce(F.col("field_name").isin(table.columns), F.lit(False)).alias(
            "is_declared"
        ),
        "rescued_rows",
        "file_rows",
    )
