"""Numeric helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_GUARD_DIGITS = 7


def round_aggregate(aggregate: Column, digits: int) -> Column:
    """Round a computed sum or mean, with ties rounded away from zero.

    A mean that is an exact tie in decimal can fall slightly to either side in floating point,
    depending on the order in which partitions are summed. Rounding off that error first keeps
    reports deterministic across runs.
    """
    return F.round(F.round(aggregate, digits + _GUARD_DIGITS), digits)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
