"""Reports built on the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.operators.rows import with_nearest_time
from shopmill.sources.audit_log import FAILED, SUCCESS

MIN_DAYS_TO_COMPARE = 7


def summarize_daily_runs(audit_log: DataFrame) -> DataFrame:
    """Summarize runs, failures, records loaded and final status per table and day.

    If several runs share the latest timestamp, the minimum status is used so failures are reported.
    """
    status = F.col("status")
    latest_first_key = F.struct(
        F.expr("TIMESTAMP_NTZ '1970-01-01' - audit_time"), status
    )
    records_loaded = F.when(status == SUCCESS, F.col("record_count")).otherwise(0)
    return audit_log.groupBy(
        "table_name", F.col("audit_time").cast("date").alias("run_date")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(status == FAILED).alias("failed_runs"),
        F.sum(records_loaded).alias("records_loaded"),
        F.max("audit_time").alias("last_time"),
        F.min(latest_first_key)["status"].alias("last_status"),
    )


def detect_volume_anomalies(audit_log: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Return the days on which a table's load volume is an outlier relative to previous days.

    The expected range extends 1.5 IQR beyond the quartiles of the previous ``lookback_days`` days
    with records, on a log scale, so it is narrow for stable tables and wide for volatile ones.
    This catches loads that succeed on empty, truncated or duplicated input. Days without a
    successful run are excluded and reported by :func:`find_outages` instead.
    """
    has_records = F.col("records_loaded") > 0
    rolling_window = Window.partitionBy("table_name", has_records).orderBy("run_date")
    rolling_window = rolling_window.rowsBetween(1 - lookback_days, Window.currentRow)
    q1, q3 = (
        F.percentile("records_loaded", q).over(rolling_window) for q in (0.25, 0.75)
    )
    iqr_factor = F.pow(F.try_divide(q3, q1), 1.5)
    expected_range = F.when(
        has_records & (F.count("*").over(rolling_window) >= MIN_DAYS_TO_COMPARE),
        F.struct(
            (q1 / iqr_factor).alias("least_expected"),
            (q3 * iqr_factor).alias("most_expected"),
        ),
    )
    preceding_window = Window.partitionBy("table_name").orderBy("run_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        summarize_daily_runs(audit_log)
        .where("runs > failed_runs")
        .withColumn("expected_next", expected_range)
        .withColumn(
            "expected", F.last("expected_next", ignorenulls=True).over(preceding_window)
        )
        .select("table_name", "run_date", "records_loaded", "expected.*")
        .where("records_loaded NOT BETWEEN least_expected AND most_expected")
    )


def find_outages(audit_log: DataFrame) -> DataFrame:
    """Return each table's periods of consecutive failed runs, with the recovery time if any."""
    status = F.col("status")
    status_by_time = audit_log.groupBy("table_name", "audit_time").agg(
        F.count_if(status == FAILED).alias("failures"),
        F.bool_or(status == SUCCESS).alias("ok"),
    )
    recoveries = with_nearest_time(
        status_by_time,
        ["table_name"],
        "audit_time",
        "recovered_at",
        later=True,
        among=F.col("ok"),
    )
    return (
        recoveries.where("failures > 0")
        .groupBy("table_name", "recovered_at")
        .agg(
            F.min("audit_time").alias("started_at"),
            F.max("audit_time").alias("last_failed_at"),
            F.sum("failures").alias("failed_runs"),
        )
        .select(
            "table_name", "started_at", "last_failed_at", "recovered_at", "failed_runs"
        )
    )
