"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    pmod,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def floor_to(number: Column, step: Column | int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return number - pmod(number, step)


def ceil_to(number: Column, step: Column | int) -> Column:
    """Round the integer ``number`` up to a multiple of ``step``."""
    return number + pmod(-number, step)


def inclusive_sequence(start: Column, end: Column, step: int) -> Column:
    """Return the array ``start, start + step, ...`` through ``end``, or null if ``end < start``."""
    return when(start <= end, sequence(start, end, lit(step).cast("bigint")))


def estimate_distinct_count(value: Column | str) -> Column:
    """Return an aggregate that estimates the distinct count of non-null values in bounded memory.

    Uses a theta sketch, which is exact up to 4,096 values and within about 1.6% beyond that. Row
    order and duplicates do not affect the result.
    """
    return theta_sketch_estimate(theta_sketch_agg(value, 12))
