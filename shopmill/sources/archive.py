"""Read a shop's archive: a folder of Parquet tables, each a file or folder named ``NAME.parquet``.

=================================================  ==============================================
``customer_csv``, ``product_csv``, ``order_jsonl`` landing files, one row per line
``order_messages``, ``transaction_messages``       topics, one row per message
``bronze_customers``, ``bronze_products``          declared columns and lineage
``silver_customers``, ``silver_products``,         declared columns; products also have
``silver_orders``, ``silver_transactions``         ``is_current`` and ``updated_at``
``audit_log``                                      results of previous loads
=================================================  ==============================================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructType

from shopmill.sources.audit_log import AUDIT_SCHEMA
from shopmill.sources.topics import MESSAGE_SCHEMA
from shopmill.tables import TableSpec, build_schema

LINE_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
_LINE_DATASETS = {
    "customers": "customer_csv",
    "products": "product_csv",
    "orders": "order_jsonl",
}
_MESSAGE_DATASETS = {"orders": "order_messages", "transactions": "transaction_messages"}


@dataclass(frozen=True)
class Archive:
    """Read-only access to an archive. Explicit schemas avoid opening files for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, layer: str, table: TableSpec) -> str:
        return self._path(f"{layer}_{table.name}")

    def lines(self, table: TableSpec) -> DataFrame:
        return self._read(_LINE_DATASETS[table.name], LINE_SCHEMA)

    def messages(self, table: TableSpec) -> DataFrame:
        return self._read(_MESSAGE_DATASETS[table.name], MESSAGE_SCHEMA)

    def bronze(self, table: TableSpec) -> DataFrame:
        return self._read(f"bronze_{table.name}", table.bronze_schema)

    def silver(self, table: TableSpec) -> DataFrame:
        return self._read(f"silver_{table.name}", table.silver_schema)

    def audit_log(self) -> DataFrame:
        return self._read("audit_log", AUDIT_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
