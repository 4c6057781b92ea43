"""From the landed log to one typed purchase table, plus load checks.

Rows that share a transaction_id are copies of one landed row (files land twice),
so a purchase is one distinct transaction_id. Cleaning is deterministic per row,
so rows are cleaned first (narrower rows to shuffle) and deduplicated after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import parsing, text

PURCHASE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_ts",
    "quantity",
    "unit_price",
    "revenue",
    "store_location",
    "customer_age",
    "customer_income",
    "gender",
    "promotion_type",
    "loaded_at",
]


def cleaned_columns() -> dict:
    """Typed, normalised columns of the purchase table, by name, computed from a landed row."""
    quantity = parsing.parse_number(F.col("quantity_sold"))
    price = parsing.parse_number(F.col("unit_price"))
    return {
        "transaction_id": F.col("transaction_id"),
        "customer_id": F.col("customer_id"),
        "transaction_ts": parsing.parse_purchase_time(F.col("transaction_date")),
        "quantity": quantity,
        "unit_price": price,
        "revenue": quantity * price,
        "store_location": text.normalise_store_location(F.col("store_location")),
        "customer_age": parsing.parse_number(F.col("customer_age")),
        "customer_income": parsing.parse_number(F.col("customer_income")),
        "gender": text.normalise_gender(F.col("customer_gender")),
        "promotion_type": text.normalise_promotion_type(F.col("promotion_type")),
        "loaded_at": F.col("loaded_at"),
        "product_id": F.col("product_id"),
        "category": text.clean_label(F.col("category")),
        "loyalty_level": text.clean_label(F.col("customer_loyalty_level")),
    }


def cleaned(raw: DataFrame, names: list[str] = PURCHASE_COLUMNS) -> DataFrame:
    """The named cleaned columns of each landed row (no deduplication)."""
    cols = cleaned_columns()
    return raw.select(*[cols[n].alias(n) for n in names])


# Cleaned columns that only some analyses read (product, its category, loyalty level at the till).
EXTRA_COLUMNS = ["product_id", "category", "loyalty_level"]


def clean_purchases(log: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One cleaned row per distinct transaction_id of the landed log, with `extra` columns
    from EXTRA_COLUMNS after the standard ones."""
    return cleaned(log, PURCHASE_COLUMNS + list(extra)).dropDuplicates(["transaction_id"])


def distinct_rows(log: DataFrame, *columns: str) -> DataFrame:
    """The named raw columns, one row per transaction_id."""
    return log.select("transaction_id", *columns).dropDuplicates(["transaction_id"])


def normalised_gender(log: DataFrame) -> DataFrame:
    rows = distinct_rows(log, "customer_gender")
    return rows.select(
        "transaction_id",
        F.col("customer_gender").alias("raw"),
        text.normalise_gender(F.col("customer_gender")).alias("gender"),
    )


def normalised_promotion_type(log: DataFrame) -> DataFrame:
    rows = distinct_rows(log, "promotion_type")
    return rows.select(
        "transaction_id",
        F.col("promotion_type").alias("raw"),
        text.normalise_promotion_type(F.col("promotion_type")).alias("promotion_type"),
    )


def normalised_store_location(log: DataFrame) -> DataFrame:
    rows = distinct_rows(log, "store_location")
    return rows.select(
        "transaction_id",
        F.col("store_location").alias("raw"),
        text.normalise_store_location(F.col("store_location")).alias("store_location"),
    )


def parsed_purchase_time(log: DataFrame) -> DataFrame:
    rows = distinct_rows(log, "transaction_date")
    raw = F.col("transaction_date")
    return rows.select(
        "transaction_id",
        raw.alias("raw"),
        parsing.parse_purchase_time(raw).alias("transaction_ts"),
        parsing.purchase_time_layout(raw).alias("layout"),
    )


def purchase_amounts(log: DataFrame) -> DataFrame:
    rows = distinct_rows(log, "quantity_sold", "unit_price")
    quantity = parsing.parse_number(F.col("quantity_sold"))
    price = parsing.parse_number(F.col("unit_price"))
    return rows.select(
        "transaction_id",
        quantity.alias("quantity"),
        price.alias("unit_price"),
        (quantity * price).alias("revenue"),
    )


# Raw columns checked after load, with the reader that must accept a present value.
_CHECKED = [
    ("transaction_date", parsing.parse_purchase_time),
    ("quantity_sold", parsing.parse_number),
    ("unit_price", parsing.parse_number),
    ("customer_age", parsing.parse_number),
    ("customer_income", parsing.parse_number),
]


def load_validation_report(log: DataFrame) -> DataFrame:
    """Per checked raw column: purchases, values missing, values present but unreadable.

    One aggregation pass over the distinct purchases; the single result row is then
    unpivoted into one row per column.
    """
    checks = {}
    for name, reader in _CHECKED:
        raw = F.col(name)
        missing = parsing.is_blank(raw)
        checks |= {f"{name}__missing": missing, f"{name}__unreadable": ~missing & reader(raw).isNull()}
    checks |= {"customer_id__missing": F.col("customer_id").isNull(), "customer_id__unreadable": F.lit(False)}
    # Texts are checked before copies are dropped, so that only flags are shuffled.
    rows = log.select("transaction_id", *[flag.alias(c) for c, flag in checks.items()]).dropDuplicates(["transaction_id"])
    aggs = [F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in checks]]
    totals = rows.agg(*aggs)
    names = [c for c, _ in _CHECKED] + ["customer_id"]
    stacked = ", ".join(f"'{n}', `{n}__missing`, `{n}__unreadable`" for n in names)
    return totals.selectExpr(
        "rows", f"stack({len(names)}, {stacked}) as (column_name, missing, unreadable)"
    ).select("column_name", "rows", "missing", "unreadable")


def quarantined_purchases(log: DataFrame) -> DataFrame:
    """Purchases that customer analyses leave out: no customer, or no readable purchase time."""
    ts = parsing.parse_purchase_time(F.col("transaction_date"))
    reason = F.when(F.col("customer_id").isNull(), F.lit("no_customer")).when(ts.isNull(), F.lit("bad_date"))
    rows = log.select("transaction_id", reason.alias("reason"), F.col("transaction_date").alias("raw_date"))
    return rows.where(F.col("reason").isNotNull()).dropDuplicates(["transaction_id"])


def load_audit_by_file(log: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per landing file: rows, distinct purchases, repeats, load window and late rows."""
    ts = parsing.parse_purchase_time(F.col("transaction_date"))
    loaded = F.col("loaded_at").cast("timestamp")
    late = ts.isNotNull() & (ts < loaded - F.expr(f"INTERVAL {int(late_hours)} HOURS"))
    return (
        log.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("transaction_id").alias("distinct_transactions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            F.count_if(late).alias("late_rows"),
        )
        .select(
            "source_file",
            "rows",
            "distinct_transactions",
            (F.col("rows") - F.col("distinct_transactions")).alias("repeated_rows"),
            "first_loaded",
            "last_loaded",
            "late_rows",
        )
    )
