"""How groups of customers develop: cohorts, promotion uplift, and what corrections change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import money_total
from tillwise.plans import churn, rfm

OFFERS = ["BOGO", "Percentage Discount"]
NO_OFFER = "None"


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since then: customers who bought and what they spent.

    A customer's purchases are first summed per month, so customers with very many purchases weigh
    no more than any other from there on.
    """
    month = F.trunc("transaction_ts", "month").alias("month")
    monthly = rfm.rfm_base(purchases).groupBy("customer_id", month).agg(money_total().alias("revenue"))
    dated = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    groups = dated.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active"), F.sum("revenue").alias("revenue")
    )
    # Everybody buys in the first month; one row per cohort and month is left here.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return groups.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active",
        (F.col("active") * 100.0 / F.col("cohort_size")).alias("retention_pct"), "revenue",
    )


def promotion_uplift(purchases: DataFrame, scores: DataFrame) -> DataFrame:
    """Per RFM segment and offer: how much more the same customers spend on a purchase with the offer.

    Every customer with purchases both with the offer and without any counts once, with the
    difference of the two mean revenues; the standard error is null for a single customer.
    """
    known = rfm.rfm_base(purchases).where(F.col("revenue").isNotNull() & F.col("promotion_type").isin(*OFFERS, NO_OFFER))
    mean = lambda kind: F.avg(F.when(F.col("promotion_type") == kind, F.col("revenue")))
    means = known.groupBy("customer_id").agg(mean(NO_OFFER).alias("usual"), F.array(*[mean(o) for o in OFFERS]).alias("offers"))
    names = F.array(*[F.lit(o) for o in OFFERS])
    each = means.select("customer_id", "usual", F.explode(F.arrays_zip(names.alias("promotion_type"), F.col("offers").alias("mean"))).alias("o"))
    differences = each.select("customer_id", "o.promotion_type", (F.col("o.mean") - F.col("usual")).alias("difference")).dropna()
    return differences.join(scores.select("customer_id", "segment"), "customer_id").groupBy("segment", "promotion_type").agg(
        F.count("*").alias("customers"), F.avg("difference").alias("mean_difference"),
        (F.stddev_samp("difference") / F.sqrt(F.count("*"))).alias("std_error"),
    )


def scored_state(purchases: DataFrame) -> DataFrame:
    """Spend, segment and churn flag of every customer of a purchase table."""
    scores = rfm.rfm_scores(rfm.customer_rfm(purchases))
    return scores.select("customer_id", "monetary", "segment", (F.col("recency_days") > churn.FIXED_DAYS).alias("churn"))


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two scored states side by side; a customer missing on one side has changed."""

    def named(state: DataFrame, side: str) -> DataFrame:
        return state.select("customer_id", *[F.col(c).alias(f"{c}_{side}") for c in ("monetary", "segment", "churn")])

    both = named(before, "before").join(named(after, "after"), "customer_id", "full")

    def differs(name: str) -> Column:
        return ~F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))

    return both.select(
        "customer_id", "monetary_before", "monetary_after", "segment_before", "segment_after", "churn_before", "churn_after",
        (differs("segment") | differs("churn")).alias("changed"),
    )
