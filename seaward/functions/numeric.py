"""Exact numeric expressions.

Risk scores carry 4 decimals and latencies 2, so the reports compute on integers
(basis points, centiseconds) and round once at the end.  Sums of doubles depend on
the order rows meet in a shuffle; integer sums do not, so every run and every engine
gives the same rounded figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def risk_bp(score: Column) -> Column:
    """A 4-decimal risk score as whole basis points (``0.5005 -> 5005``)."""
    return F.round(score * F.lit(10000)).cast("long")


def cents(seconds: Column) -> Column:
    """A 2-decimal duration in seconds as whole hundredths."""
    return F.round(seconds * F.lit(100)).cast("long")


def round_bp_to_3(bp: Column) -> Column:
    """Basis points rounded half away from zero to 3 decimals, as a double."""
    magnitude = int_div(F.abs(bp) + F.lit(5), F.lit(10))
    signed = F.when(bp < 0, -magnitude).otherwise(magnitude)
    return (signed / F.lit(1000.0)).cast("double")


def mean_bp_to_3(bp_sum: Column, n: Column) -> Column:
    """Mean of ``n`` basis-point values with sum ``bp_sum``, rounded half away from zero
    to 3 decimals; null when ``n`` is 0."""
    n_long = n.cast("long")
    magnitude = int_div(F.lit(2) * F.abs(bp_sum) + F.lit(10) * n_long, F.lit(20) * n_long)
    signed = F.when(bp_sum < 0, -magnitude).otherwise(magnitude)
    return F.when(n_long > 0, (signed / F.lit(1000.0)).cast("double"))


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward negative infinity, for a positive divisor."""
    return F.when(a >= 0, int_div(a, b)).otherwise(-int_div(-a + b - F.lit(1), b))


def round_half_up_1(x: Column) -> Column:
    """Round half up (toward +infinity on ties) to 1 decimal, computed on the decimal
    value the double prints as, so 0.25 gives 0.3 and -0.25 gives -0.2."""
    exact = x.cast("decimal(24,6)")
    return (F.floor(exact * F.lit(10) + F.lit(0.5)) / F.lit(10)).cast("double")


def ratio_half_up_1(numerator_cents: Column, denominator_cents: Column) -> Column:
    """``numerator / denominator`` rounded half up to 1 decimal, exactly, for whole
    hundredths and a positive denominator: floor((20a + b) / 2b) / 10."""
    a, b = numerator_cents, denominator_cents
    return (floor_div(F.lit(20) * a + b, F.lit(2) * b) / F.lit(10.0)).cast("double")
