"""Currency helpers. Amounts are summed in micros and divided once, so row order has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1e6


def to_units(micros: Column) -> Column:
    """Convert micros to currency units, preserving nulls."""
    return micros / MICROS_PER_UNIT


def sum_in_units(micros: Column | str) -> Column:
    """Sum micros across rows and convert to currency units. Returns null if all are null."""
    return to_units(F.sum(micros))


def declared_revenue_micros() -> Column:
    """Return the session-level revenue total, which may differ from the sum of its line items."""
    return F.col("totals.totalTransactionRevenue")
