"""Monetary calculations for transaction line items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(decimals: int | None = None) -> Column:
    """Return unit price times quantity: negative for refunds, null if either is null.

    If ``decimals`` is set, round each line total as on an invoice, with ties away from zero.
    """
    total = F.col("price") * F.col("quantity")
    return total if decimals is None else F.round(total, decimals)
