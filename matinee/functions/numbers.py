"""Numeric helpers with the rounding and null handling that the reports depend on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnan, lit, nullif, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Needed before comparing scores, as Spark sorts NaN above every number."""
    return when(~isnan(value), value)


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide an integer or decimal by a count and round once, half away from zero.

    Decimal division implicitly rounds to a few places, so double rounding would turn 7.00499975 into
    7.01. Integer division avoids this. Returns null if the denominator is zero.
    """
    scale = 10**decimals
    doubled = F.abs(numerator).cast("decimal(28,4)") * (2 * scale)
    scaled_ratio = call_function(
        "div", doubled + denominator, nullif(denominator * 2, lit(0))
    )
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(part * 100, total, 1)
