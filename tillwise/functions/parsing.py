"""Lenient readers for numbers and purchase times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.text import unicode_trim

# A plain decimal number: optional sign, digits, optional point and digits, optional exponent.
_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# The six purchase-time layouts the tills write, with the name reported for each.
# Month, day and hour may have one or two digits.
TIME_LAYOUTS = [
    ("mdy_hms", "M/d/yyyy H:mm:ss"),
    ("mdy_hm", "M/d/yyyy H:mm"),
    ("mdy", "M/d/yyyy"),
    ("ymd_hms", "yyyy-M-d H:mm:ss"),
    ("ymd_hm", "yyyy-M-d H:mm"),
    ("ymd", "yyyy-M-d"),
]


def parse_number(raw: Column) -> Column:
    """The text as a double when it is a plain decimal number after trimming, else null.

    '41.0' reads as 41; 'NA', 'two', '1,5', '$52,000' and empty text are null.
    """
    t = unicode_trim(raw)
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))


def _layout_of_shape(raw: Column) -> Column:
    """Index into TIME_LAYOUTS chosen by the separators in the text: '/' for month-first,
    '-' for year-first, and the number of ':' for the time part. Every layout needs its
    own separators, so only the chosen one can read the text."""
    colons = F.length(raw) - F.length(F.replace(raw, F.lit(":"), F.lit("")))
    slash = F.contains(raw, F.lit("/"))
    dash = F.contains(raw, F.lit("-"))

    def by_colons(first: int) -> Column:
        return F.when(colons == 2, F.lit(first)).when(colons == 1, F.lit(first + 1)).when(colons == 0, F.lit(first + 2))

    return F.when(slash & ~dash, by_colons(0)).when(dash & ~slash, by_colons(3))


def _parse_as(raw: Column, index: Column) -> Column:
    expr = None
    for i, (_, fmt) in enumerate(TIME_LAYOUTS):
        parsed = F.try_to_timestamp(raw, F.lit(fmt))
        expr = F.when(index == i, parsed) if expr is None else expr.when(index == i, parsed)
    return expr


def parse_purchase_time(raw: Column) -> Column:
    """Timestamp from any of the six layouts (session time zone UTC), null if none reads it.

    Impossible dates such as 13/45/2024 or 2024-02-30 give null. Only the layout that the
    text's shape allows is tried, so each row is parsed once.
    """
    return _parse_as(raw, _layout_of_shape(raw))


def purchase_time_layout(raw: Column) -> Column:
    """Name of the layout that reads the text, or null."""
    index = _layout_of_shape(raw)
    names = F.array(*[F.lit(n) for n, _ in TIME_LAYOUTS])
    return F.when(_parse_as(raw, index).isNotNull(), F.element_at(names, index + 1))


def is_blank(raw: Column) -> Column:
    """Null, or nothing but white space."""
    return raw.isNull() | (unicode_trim(raw) == "")
