"""Customer-level attributes and descriptive breakdowns.

Every purchase counts here, also those without a readable time; purchases without a
customer form one customer of their own (the null id), as a group-by does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import text
from tillwise.session import saved

UNKNOWN_AGE = "Unknown age"
EN_DASH = "–"


def latest_known(value: str) -> Column:
    """Value of the latest purchase where it is present.

    Purchases sort by time, undated ones after all dated ones, then by transaction_id.
    max_by keeps one candidate per partial aggregate, so a customer with very many
    purchases still aggregates map-side.
    """
    order_key = F.when(
        F.col(value).isNotNull(),
        F.struct(
            F.col("transaction_ts").isNull().alias("undated"),
            F.coalesce(F.col("transaction_ts"), F.lit(0).cast("timestamp")).alias("ts"),
            F.col("transaction_id").alias("id"),
        ),
    )
    return F.max_by(F.col(value), order_key)


def customer_profile(purchases: DataFrame) -> DataFrame:
    """Per customer: modal gender (ties to the alphabetically first), last known age, purchases."""
    return purchases.groupBy("customer_id").agg(
        F.mode("gender", deterministic=True).alias("gender"),
        latest_known("customer_age").alias("age"),
        F.count(F.lit(1)).alias("purchases"),
    )


def age_decade(age: Column) -> Column:
    """Decade index of an age; null for a missing or negative age."""
    return F.when(age >= 0, F.floor(age / 10)).cast("int")


def customer_attributes(purchases: DataFrame) -> DataFrame:
    """Per customer: modal gender, last age, decade bin with its sort order, modal store."""
    per_customer = purchases.groupBy("customer_id").agg(
        F.mode("gender", deterministic=True).alias("gender"),
        latest_known("customer_age").alias("age"),
        F.mode("store_location", deterministic=True).alias("store_location"),
    )
    # One row per customer, read twice (highest decade, then every row): materialise it once.
    with_decade = saved(per_customer.withColumn("_decade", age_decade(F.col("age"))))
    top = F.lit(with_decade.agg(F.max("_decade")).collect()[0][0]).cast("int")
    label = F.concat(
        (F.col("_decade") * 10).cast("string"), F.lit(EN_DASH), (F.col("_decade") * 10 + 9).cast("string")
    )
    return with_decade.select(
        "customer_id",
        F.coalesce(F.col("gender"), F.lit(text.OTHER_GENDER)).alias("gender"),
        "age",
        F.when(F.col("_decade").isNull(), F.lit(UNKNOWN_AGE)).otherwise(label).alias("age_bin"),
        F.when(F.col("_decade").isNull(), F.coalesce(top, F.lit(-1)) + 1).otherwise(F.col("_decade")).cast("int").alias(
            "bin_order"
        ),
        text.store_or_unknown(F.col("store_location")).alias("store_location"),
    )


def share_pct(count: Column, digits: int | None = 2) -> Column:
    """100 * count / total over the (small) aggregated table, rounded half to even."""
    total = F.sum(count).over(Window.partitionBy())
    pct = F.try_divide(count * F.lit(100.0), total)
    return F.bround(pct, digits) if digits is not None else pct


def gender_summary(profile: DataFrame) -> DataFrame:
    counts = profile.groupBy(
        F.coalesce(F.col("gender"), F.lit(text.OTHER_GENDER)).alias("gender")
    ).agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.select("gender", "n_customers", share_pct(F.col("n_customers")).alias("pct_customers"))


def age_bin_summary(attributes: DataFrame) -> DataFrame:
    counts = attributes.groupBy("age_bin", "bin_order").agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.select(
        "age_bin", "bin_order", "n_customers", share_pct(F.col("n_customers")).alias("pct_customers")
    )


# Loyalty levels typed at the till, lowest first.
LOYALTY_LEVELS = ["Bronze", "Silver", "Gold", "Platinum"]
UNKNOWN_LOYALTY = "Unknown"


def level_order(level: Column) -> Column:
    """Sort position of a loyalty level: 1 for Bronze up to 4 for Platinum, 5 for anything else."""
    order = F.lit(len(LOYALTY_LEVELS) + 1)
    for i, name in reversed(list(enumerate(LOYALTY_LEVELS, start=1))):
        order = F.when(level == F.lit(name), F.lit(i)).otherwise(order)
    return order.cast("int")


def customer_loyalty(purchases: DataFrame) -> DataFrame:
    """Per customer: the loyalty level of the latest purchase that records one (Unknown if none)
    and its sort position."""
    per_customer = purchases.groupBy("customer_id").agg(latest_known("loyalty_level").alias("loyalty_level"))
    level = F.coalesce(F.col("loyalty_level"), F.lit(UNKNOWN_LOYALTY))
    return per_customer.select("customer_id", level.alias("loyalty_level"), level_order(level).alias("level_order"))
