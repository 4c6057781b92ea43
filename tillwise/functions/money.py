"""Sums of money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_total(revenue: str = "revenue") -> Column:
    """Sum of revenue that does not depend on the order rows are added in: each value below
    1e15 is taken to six decimals and added exactly, then shown as a double (0 when none).
    Larger values, which only mistyped amounts reach, are added as doubles.

    Shares and whole-dollar totals rounded from it are then the same on every run.
    """
    usual = F.abs(F.col(revenue)) < 1e15
    exact = F.sum(F.when(usual, F.col(revenue)).cast("decimal(28,6)")).cast("double")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(~usual, F.col(revenue))), F.lit(0.0))
