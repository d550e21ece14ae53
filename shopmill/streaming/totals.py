"""Running aggregates over the transaction stream.

None of these jobs uses a watermark. Their state grows with the time range covered, not with the
message count, so they can afford to update any earlier date when late data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from shopmill.functions.dates import hour_start
from shopmill.functions.money import line_total
from shopmill.plans.star import Star
from shopmill.sources.catalog import empty_table
from shopmill.streaming.consumer import Consumer
from shopmill.streaming.runner import SMALL_STATE_SETTINGS
from shopmill.tables import TRANSACTIONS, build_schema


class LowCardinalityAggregate(Consumer):
    """A low-cardinality streaming aggregate that overwrites its gold table on every micro-batch."""

    output_mode = "complete"

    def settings(self) -> dict[str, str]:
        return SMALL_STATE_SETTINGS

    def report(self, totals_df: DataFrame) -> DataFrame:
        """Build the gold table's rows from the running totals."""
        return totals_df

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.lake.snapshots("gold", self.name).replace(self.report(batch_df), label)

    def read(self) -> DataFrame:
        table = self.lake.snapshots("gold", self.name)
        if table.exists():
            return table.read()
        return self.report(empty_table(self.lake.spark, self.job.rows.schema))


class DailyRevenue(LowCardinalityAggregate):
    """Message count, total quantity and revenue per transaction date."""

    name = "live_daily_revenue"

    def rows(self) -> DataFrame:
        grouped_by_date = self.accepted(TRANSACTIONS).groupBy("transaction_date")
        return grouped_by_date.agg(
            F.count("*").alias("transactions_per_day"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(line_total()).alias("daily_revenue"),
        )


class LateArrivals(LowCardinalityAggregate):
    """Late transaction count, number of affected dates and maximum lateness per arrival date."""

    name = "late_arrivals"

    def rows(self) -> DataFrame:
        arrival_date = F.col("msg_time").cast("date").alias("arrival_date")
        return (
            self.accepted(TRANSACTIONS)
            .groupBy(arrival_date, "transaction_date")
            .count()
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        days_late = F.greatest(F.datediff("arrival_date", "transaction_date"), F.lit(0))
        return totals_df.groupBy("arrival_date").agg(
            F.sum("count").alias("message_count"),
            F.sum(F.when(days_late > 0, F.col("count")).otherwise(0)).alias(
                "late_messages"
            ),
            F.count_if(days_late > 0).alias("dates_touched"),
            F.max(days_late).alias("max_days_late"),
        )


class HourlyCategoryRevenue(Consumer):
    """Message count and revenue per hourly window and current product category.

    Each micro-batch is pre-aggregated by product before it is joined to the product dimension. A
    streaming aggregation cannot precede that join, so the running totals are maintained in the
    gold table itself. The product dimension is reloaded for every micro-batch.
    """

    name = "hourly_category_revenue"
    schema = build_schema(
        window_start=TimestampNTZType(),
        category=StringType(),
        message_count=LongType(),
        revenue=DoubleType(),
    )

    def rows(self) -> DataFrame:
        return self.accepted(TRANSACTIONS).select(
            hour_start("msg_time").alias("window_start"),
            "product_id",
            F.lit(1).alias("message_count"),
            line_total().alias("revenue"),
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        products_df = Star(self.lake.silver).catalogue
        sales_df = _aggregate_hourly(batch_df, "product_id").join(
            products_df, "product_id", "left"
        )

        def merge_batch(totals_df: DataFrame) -> DataFrame:
            return _aggregate_hourly(
                totals_df.unionByName(sales_df.select(*totals_df.columns)), "category"
            )

        self.lake.snapshots("gold", self.name).update(merge_batch, self.schema, label)

    def read(self) -> DataFrame:
        return self.lake.snapshots("gold", self.name).read(if_missing=self.schema)


def _aggregate_hourly(df: DataFrame, group_key: str) -> DataFrame:
    return df.groupBy("window_start", group_key).agg(
        F.sum("message_count").alias("message_count"), F.sum("revenue").alias("revenue")
    )
