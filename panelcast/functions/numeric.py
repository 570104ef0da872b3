"""Exact percentage changes and rounding half away from zero.

Growth figures are ratios of integer counters.  Doubles would round 1.005 the
wrong way, so ratios are computed in integer or decimal arithmetic and rounded
half away from zero (``HALF_UP`` on a decimal) at the documented places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precise type for unrounded ratios: 20 integer digits and 18 decimals.
RATIO = "decimal(38,18)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_ratio(num, den, places: int = 2, scale: int = 100) -> Column:
    """``round(scale * num / den, places)`` half away from zero, exactly, as a decimal.

    Computed in integers: q = (2*|n|*S*10^p + |d|) div (2*|d|), signed like n*d.
    Null when ``den`` is 0 or null.
    """
    n, d = _c(num).cast("decimal(20,0)"), _c(den).cast("decimal(20,0)")
    unit = F.lit(2 * scale * 10 ** places).cast("decimal(20,0)")
    top = (F.abs(n) * unit + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * 2).cast("decimal(38,0)")
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    rounded = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d == 0, F.lit(None).cast(f"decimal(38,{places})")).otherwise(rounded)


def pct_change(new, old, places: int = 2) -> Column:
    """``round(100 * (new - old) / old, places)``; null when ``old`` is 0 or null."""
    return round_ratio(_c(new) - _c(old), old, places)


def exact_ratio(num, den, scale: int = 1) -> Column:
    """``scale * num / den`` as ``decimal(38,18)`` (unrounded), null when ``den`` is 0."""
    n = (_c(num).cast("decimal(20,0)") * F.lit(scale)).cast(RATIO)
    d = _c(den).cast("decimal(19,0)")
    return F.when(d == 0, F.lit(None).cast(RATIO)).otherwise((n / d).cast(RATIO))


def round_half_up(col, places: int) -> Column:
    """Round a decimal (or exact integer) half away from zero; returns a double."""
    return F.round(_c(col).cast(RATIO), places).cast("double")


def exact_mean(col) -> Column:
    """Mean of a decimal column as ``sum / count`` in high precision (``avg`` adds only
    four places, which would round twice before a final ``round``)."""
    c = _c(col).cast(RATIO)
    return (F.sum(c) / F.count(c).cast("decimal(20,0)")).cast(RATIO)
