"""Ratios of the reports, as fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den)


def prorate(amount: Column | str, days: int = 30) -> Column:
    """A monthly amount spread over ``days`` days, 0 when the amount is missing."""
    return F.coalesce(_col(amount).cast("double") / F.lit(float(days)), F.lit(0.0))
