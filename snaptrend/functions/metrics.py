"""Snapshot-comparison measures: changes, growth rates, ratios, display values, tiers and directions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_percent(numer: Column, denom: Column) -> Column:
    """``round(numer * 100 / denom, 2)`` rounded half away from zero on the exact quotient, as a double.

    Integer division of decimals keeps the quotient exact for counts of any size: twice the scaled numerator plus
    the divisor, divided by twice the divisor, is the half-away rounding of the absolute value.
    NULL when ``denom`` is 0 or either side is NULL.
    """
    n, d = (F.abs(side.cast("decimal(20,0)")) for side in (numer, denom))
    whole = F.call_function("div", n * 20000 + d, F.nullif(d * 2, F.lit(0)))
    return F.signum(numer) * F.signum(denom) * whole / F.lit(100.0)


def growth_rate(increase: Column, current: Column) -> Column:
    """Growth since the previous snapshot: 0 when the increase is NULL or 0, NULL when nothing was there before."""
    previous = current - increase
    return (
        F.when(increase.isNull() | (increase == 0), F.lit(0.0))
        .when(previous == 0, F.lit(None).cast("double"))
        .otherwise(rounded_percent(increase, previous))
    )


def positive_growth_rate(change: Column, current: Column) -> Column:
    """Growth counted only when ``current > change > 0``; falling or unknown changes give 0."""
    return F.when((current > change) & (change > 0), rounded_percent(change, current - change)).otherwise(F.lit(0.0))


def change_percent(change: Column, previous: Column) -> Column:
    """Change as a percent of the previous value: 0 for no change, NULL when the previous value is 0."""
    return (
        F.when(change.isNull() | (change == 0), F.lit(0.0))
        .when(previous == 0, F.lit(None).cast("double"))
        .otherwise(rounded_percent(change, previous))
    )


def percent_of(part: Column, total: Column) -> Column:
    """``part / total * 100`` in double, in that operation order; 0 unless ``total > 0``."""
    return F.when(total > 0, F.try_divide(part.cast("double"), total.cast("double")) * 100).otherwise(F.lit(0.0))


def signed_change_text(current: Column, previous: Column) -> Column:
    """The change as ``+1,234`` / ``-10`` / ``+0``; ``+0`` when either count is NULL."""
    change = current - previous
    return F.when(change.isNull(), F.lit("+0")).otherwise(F.format_string("%+,d", change))


def parse_signed_text(text: Column) -> Column:
    """Inverse of :func:`signed_change_text`: drop every ``+`` and ``,`` and read the integer."""
    return F.regexp_replace(text, r"[+,]", "").try_cast("long")


def display_percent(pct: Column) -> Column:
    """Percent truncated toward zero, with 0 shown as 100; NULL stays NULL."""
    whole = F.when(pct.isNotNull(), F.when(pct >= 0, F.floor(pct)).otherwise(F.ceil(pct))).cast("int")
    return F.when(whole == 0, F.lit(100)).otherwise(whole)


def direction(value: Column) -> Column:
    return F.when(value > 0, F.lit("up")).when(value < 0, F.lit("down")).otherwise(F.lit("flat"))


def band(value: Column, cuts: Sequence[float], inclusive: bool = True) -> Column:
    """1-based tier: 1 when ``value`` reaches ``cuts[0]``, 2 for ``cuts[1]``, ...; last tier otherwise (NULL too)."""
    expr = None
    for tier, cut in enumerate(cuts, start=1):
        cond = value >= cut if inclusive else value > cut
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(len(cuts) + 1))


def round_half_away(value: Column, digits: int = 2) -> Column:
    """Rounding half away from zero of the value's shortest decimal form, as a double."""
    return F.round(value, digits)
