"""Exact money and ratio arithmetic as Spark column expressions.

Amounts arrive as doubles with at most two decimals. They are carried as
integer cents (``bigint``), so sums are exact, stay on Spark's fast hash
aggregation path and never depend on the order rows are added in. Ratios
are rounded half up with integer arithmetic: ``round(n * k / d)`` is
``(2 * n * k + d) div (2 * d)`` for non-negative values, computed without
any floating-point step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """Amount in whole cents, rounded half up (exact for two-decimal amounts)."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.round(col * F.lit(100)).cast("long")


def cents_to_double(c: Column) -> Column:
    """Cents back to a dollar double; the division is exact to the nearest double."""
    return c.cast("double") / F.lit(100.0)


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for a >= 0 and b > 0, exact on longs."""
    return F.call_function("div", a, b)


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``round_half_up(num * scale / den)`` as a long; null if den is 0 or null.

    Rounding is half away from zero, so negative numerators mirror positive ones.
    """
    n = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    mag = int_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -mag).otherwise(mag))


def ratio_2dp(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up to 2 decimals, as a double."""
    return rounded_ratio(num, den, 100 * factor).cast("double") / F.lit(100.0)


def percent_2dp(part: Column, whole: Column) -> Column:
    """Percentage of two counts, half up to 2 decimals, as a double."""
    return ratio_2dp(part, whole, 100)


def avg_cents(total_cents: Column, n: Column) -> Column:
    """Average amount in dollars, half up to cents."""
    return rounded_ratio(total_cents, n, 1).cast("double") / F.lit(100.0)


def currency_text(c: Column) -> Column:
    """Cents as ``$1,234.50``; negatives as ``$-1.00``; null stays null."""
    dollars = (c.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    return F.concat(F.lit("$"), F.format_number(dollars, 2))


def hundredths_text(h: Column) -> Column:
    """A count of hundredths as plain text with exactly two decimals, e.g. ``0.58``."""
    return (h.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")
