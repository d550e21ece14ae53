"""Star schema over the four silver tables, used by KPIs and reports."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.money import line_total
from shopmill.operators.picking import get_top_row_per_key
from shopmill.session import materialize
from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TRANSACTIONS, TableSpec


class Star:
    """Lazily loaded silver tables. ``read_table`` is called once per table, on first access."""

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]) -> None:
        self._read = read_table

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Build a star schema from existing DataFrames, keyed by table name."""
        return cls(lambda table: tables[table.name])

    @cached_property
    def customers(self) -> DataFrame:
        return self._read(CUSTOMERS)

    @cached_property
    def product_history(self) -> DataFrame:
        return self._read(PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        return self._read(ORDERS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read(TRANSACTIONS)

    @property
    def current_products(self) -> DataFrame:
        """All current product versions. A corrupt SCD2 history may have several per product."""
        return self.product_history.where("is_current")

    @property
    def catalogue(self) -> DataFrame:
        """One row per product: the ``category`` and ``list_price`` of its latest current version."""
        versions = self.current_products.where(F.isnotnull("product_id")).select(
            "product_id", "updated_at", "category", F.col("price").alias("list_price")
        )
        return get_top_row_per_key(versions, ["product_id"], ["updated_at"]).drop(
            "updated_at"
        )

    @property
    def lines(self) -> DataFrame:
        """The transactions with additive measures: ``revenue``, ``quantity``, ``transactions``,
        ``price`` and ``prices`` (the non-null price count)."""
        count_cols = {"transactions": "transaction_id", "prices": "price"}
        counts = {
            name: F.isnotnull(column).cast("long")
            for name, column in count_cols.items()
        }
        return self.transactions.withColumns({"revenue": line_total(), **counts})

    @property
    def sales(self) -> DataFrame:
        """Additive measures with their transaction date, at line-item or daily grain."""
        return self.lines

    def sales_by(self, key: str) -> DataFrame:
        """Sum the measures by transaction date, or by product or order id without price measures."""
        measures = ["revenue", "quantity", "transactions"]
        measures += ["price", "prices"] if key == "transaction_date" else []
        sums = [F.sum(name).alias(name) for name in measures]
        return self._summary(key, lambda: self.lines.groupBy(key).agg(*sums))

    @property
    def orders_by_customer(self) -> DataFrame:
        """The ``order_rows`` count and ``first_order_date`` per customer."""
        row_count = F.count("order_id").alias("order_rows")
        first_date = F.min("order_date").alias("first_order_date")
        return self._summary(
            "orders",
            lambda: self.orders.groupBy("customer_id").agg(row_count, first_date),
        )

    def _summary(self, name: str, build_summary: Callable[[], DataFrame]) -> DataFrame:
        return build_summary()


class SharedStar(Star):
    """Star schema that caches aggregates so KPIs at the same grain share a scan and a shuffle.

    The first thread to request an aggregate materializes it to scratch storage.
    """

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]) -> None:
        super().__init__(read_table)
        self._summaries: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @property
    def sales(self) -> DataFrame:
        return self.sales_by("transaction_date")

    def _summary(self, name: str, build_summary: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._summaries:
                self._summaries[name] = materialize(build_summary())
        return self._summaries[name]
