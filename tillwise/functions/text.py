"""Column expressions that normalise free text typed at the till."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair space
# (U+2000-U+200A), line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Java regex: a run of Unicode white space (\s with UNICODE_CHARACTER_CLASS is White_Space).
_INNER_RUN = r"(?U)\s+"

MALE = "Male"
FEMALE = "Female"
OTHER_GENDER = "Other/Unknown"

BOGO = "BOGO"
PERCENTAGE_DISCOUNT = "Percentage Discount"
NO_PROMOTION = "None"
# Lower-case spellings that name the two discount promotions.
BOGO_SPELLINGS = ["bogo", "buy one get one"]
PERCENTAGE_SPELLINGS = ["percentage discount", "percent discount", "% discount"]

UNKNOWN_STORE = "Unknown"


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's `trim` only strips spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def squish(c: Column) -> Column:
    """Trim Unicode white space and collapse each inner run of it to one space."""
    return F.regexp_replace(unicode_trim(c), _INNER_RUN, " ")


def normalise_gender(raw: Column) -> Column:
    """Title-case the text word by word, then map M/Male and F/Female; anything else is Other/Unknown."""
    titled = F.initcap(raw)
    return (
        F.when(titled.isin("M", MALE), F.lit(MALE))
        .when(titled.isin("F", FEMALE), F.lit(FEMALE))
        .otherwise(F.lit(OTHER_GENDER))
    )


def normalise_promotion_type(raw: Column) -> Column:
    """Map promotion labels to BOGO / Percentage Discount / None, else keep the trimmed label."""
    t = unicode_trim(raw)
    low = F.lower(t)
    return (
        F.when(raw.isNull() | (t == "") | (low == "none"), F.lit(NO_PROMOTION))
        .when(low.isin(*BOGO_SPELLINGS), F.lit(BOGO))
        .when(low.isin(*PERCENTAGE_SPELLINGS), F.lit(PERCENTAGE_DISCOUNT))
        .otherwise(t)
    )


def clean_label(raw: Column) -> Column:
    """Squished label text; blank becomes null."""
    s = squish(raw)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def normalise_store_location(raw: Column) -> Column:
    """Squished store text; blank becomes null."""
    return clean_label(raw)


def store_or_unknown(store: Column) -> Column:
    """Display form of a cleaned store: null is shown as 'Unknown'."""
    return F.coalesce(store, F.lit(UNKNOWN_STORE))


def is_promotion_purchase(promotion_type: Column) -> Column:
    """True for the two discount promotions; other labels and None do not count."""
    return F.coalesce(promotion_type.isin(BOGO, PERCENTAGE_DISCOUNT), F.lit(False))
