"""Division with IEEE-754 results, written so it stays inside whole-stage codegen.

Spark's ``/`` raises on a zero divisor under ANSI mode and ``try_divide`` turns
it into null; feature ratios instead need the floating-point answer with NaN
folded to 0.0: ``0/0 -> 0.0``, ``n/0 -> +-inf``, null operand -> null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def ieee_ratio(num: Column, den: Column) -> Column:
    n = num.cast("double")
    d = den.cast("double")
    by_zero = (F.when(F.isnan(n) | (n == 0), F.lit(0.0))
               .when(n > 0, F.lit(POS_INF))
               .otherwise(F.lit(NEG_INF)))
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d == 0, by_zero)
            .otherwise(F.nanvl(n / d, F.lit(0.0))))


def is_finite(x: Column) -> Column:
    """True when ``x`` is neither NaN nor an infinity (null stays null)."""
    d = x.cast("double")
    return ~F.isnan(d) & (d != F.lit(POS_INF)) & (d != F.lit(NEG_INF))
