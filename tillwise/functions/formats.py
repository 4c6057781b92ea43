"""Display formats of the dashboards: money in thousands or millions, percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(amount: Column, unit: str) -> Column:
    """'$2.53M' / '$453.63K' style label; negative amounts in parentheses ('($1.20K)').

    `unit` is 'M' (millions) or 'K' (thousands); two decimals, half to even.
    """
    divisor = {"M": 1_000_000.0, "K": 1_000.0}[unit]
    body = F.concat(F.lit("$"), F.format_number(F.bround(F.abs(amount) / divisor, 2), 2), F.lit(unit))
    return F.when(amount < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)


def percent_label(pct: Column) -> Column:
    """A 0-100 share as '33.40%'."""
    return F.concat(F.format_number(F.bround(pct, 2), 2), F.lit("%"))
