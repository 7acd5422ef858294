"""Numeric helpers: NaN as null, rounding half away from zero, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so averages and null checks treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def to_whole_millions(c) -> Column:
    """Dollars to whole millions, halves away from zero, as bigint."""
    return F.round(_col(c) / F.lit(1_000_000.0), 0).cast("bigint")


def ratio(num, den) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct_change(old, new) -> Column:
    """(new - old) / old * 100, null when old is 0."""
    return F.try_divide(_col(new) - _col(old), _col(old)) * F.lit(100.0)
