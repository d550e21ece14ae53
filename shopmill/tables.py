"""Table definitions for the shop: schemas, keys and silver load strategies."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Lineage columns added to every row in the bronze layer.
RESCUED_DATA = "_rescued_data"
INGEST_TIME = "_ingest_time"
SOURCE_FILE = "_source_file"

# Order statuses in ascending precedence: a later status supersedes an earlier one.
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")


class LoadStrategy(Enum):
    """How a load handles a key that already exists in the silver table."""

    APPEND = "append"
    SCD1 = "SCD1"
    SCD2 = "SCD2"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and load strategy. Fact tables also specify a business date column."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    strategy: LoadStrategy = LoadStrategy.APPEND
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [column for column in self.columns if column not in self.keys]

    @property
    def bronze_schema(self) -> StructType:
        """The declared schema plus the lineage columns."""
        lineage_columns = {
            RESCUED_DATA: StringType(),
            INGEST_TIME: TimestampNTZType(),
            SOURCE_FILE: StringType(),
        }
        return extend_schema(self.schema, **lineage_columns)

    @property
    def silver_schema(self) -> StructType:
        """The declared schema, plus version-tracking columns for SCD2 tables."""
        if self.strategy is LoadStrategy.SCD2:
            return extend_schema(
                self.schema, is_current=BooleanType(), updated_at=TimestampNTZType()
            )
        return self.schema

    def widened(self, **columns: DataType) -> TableSpec:
        """Return a copy of this spec with ``columns`` appended to its schema."""
        return replace(self, schema=extend_schema(self.schema, **columns))


CUSTOMERS = TableSpec(
    "customers",
    build_schema(
        customer_id=StringType(),
        name=StringType(),
        email=StringType(),
        join_date=DateType(),
    ),
    keys=("customer_id",),
    strategy=LoadStrategy.SCD1,
)

PRODUCTS = TableSpec(
    "products",
    build_schema(
        product_id=StringType(),
        product_name=StringType(),
        category=StringType(),
        price=DoubleType(),
    ),
    keys=("product_id",),
    strategy=LoadStrategy.SCD2,
)

ORDERS = TableSpec(
    "orders",
    build_schema(
        order_id=StringType(),
        customer_id=StringType(),
        product_id=StringType(),
        order_date=DateType(),
        status=StringType(),
    ),
    keys=("order_id",),
    date_column="order_date",
)

TRANSACTIONS = TableSpec(
    "transactions",
    build_schema(
        transaction_id=StringType(),
        order_id=StringType(),
        product_id=StringType(),
        quantity=IntegerType(),
        price=DoubleType(),
        transaction_date=DateType(),
    ),
    keys=("transaction_id",),
    date_column="transaction_date",
)

TABLES = {table.name: table for table in (CUSTOMERS, PRODUCTS, ORDERS, TRANSACTIONS)}
