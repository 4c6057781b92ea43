"""Churn flags under a fixed or a mean-recency threshold, and churn breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIXED_DAYS = 90
RULE_FIXED = "fixed_90"
RULE_MEAN = "mean"


def _flags(rfm: DataFrame, threshold: Column) -> list[Column]:
    over = F.col("recency_days") - threshold
    return [
        (F.col("recency_days") > threshold).alias("churn_flag"),
        F.greatest(over.cast("double"), F.lit(0.0)).alias("days_over_churn"),
        F.date_add(F.col("last_purchase"), F.floor(threshold).cast("int")).alias("est_churn_date"),
    ]


def mean_recency(rfm: DataFrame) -> Column:
    """Mean recency over all customers (one aggregation over the customer table), as a literal."""
    value = rfm.agg(F.avg("recency_days").cast("double")).collect()[0][0]
    return F.lit(value).cast("double")


def churn_flags(rfm: DataFrame, days: int = FIXED_DAYS) -> DataFrame:
    """Churned = more than `days` days since the last purchase."""
    t = F.lit(days)
    return rfm.select("customer_id", "last_purchase", "recency_days", *_flags(rfm, t))


def churn_flags_mean(rfm: DataFrame) -> DataFrame:
    """Churned = recency above the mean recency of all customers."""
    t = mean_recency(rfm)
    return rfm.select(
        "customer_id", "last_purchase", "recency_days", t.alias("threshold"), *_flags(rfm, F.col("threshold"))
    )


def churn_overall(rfm: DataFrame) -> DataFrame:
    """Customers, churned and churn percentage under both thresholds (two rows)."""
    t_mean = mean_recency(rfm)
    one = rfm.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("recency_days") > FIXED_DAYS).alias("churned_fixed"),
        F.count_if(F.col("recency_days") > t_mean).alias("churned_mean"),
        F.first(t_mean).alias("t_mean"),
    )
    stacked = one.selectExpr(
        "customers",
        f"stack(2, '{RULE_FIXED}', CAST({FIXED_DAYS} AS DOUBLE), churned_fixed, "
        f"'{RULE_MEAN}', t_mean, churned_mean) as (rule, threshold, churned)",
    )
    return stacked.select(
        "rule",
        "threshold",
        "customers",
        "churned",
        F.try_divide(F.col("churned") * 100.0, F.col("customers")).alias("churn_pct"),
    )


def churn_by_segment(scores: DataFrame) -> DataFrame:
    """Customers and churned per (threshold rule, RFM segment).

    Flags of both rules are computed on the scored table itself (one row per customer),
    so no join is needed.
    """
    t_mean = mean_recency(scores)
    per_segment = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("recency_days") > FIXED_DAYS).alias("c_fixed"),
        F.count_if(F.col("recency_days") > t_mean).alias("c_mean"),
    )
    stacked = per_segment.selectExpr(
        "segment", "n", f"stack(2, '{RULE_FIXED}', c_fixed, '{RULE_MEAN}', c_mean) as (rule, churned)"
    )
    return stacked.select(
        "rule", "segment", "n", "churned", F.bround(F.try_divide(F.col("churned") * 100.0, F.col("n")), 2).alias("churn_pct")
    )


def churn_breakdown(flags: DataFrame, attributes: DataFrame, key: str, default: str | None, extra: list[str] = ()) -> DataFrame:
    """Churn rate per value of a customer attribute, and each value's share of all churned.

    `flags` and `attributes` hold one row per customer; attributes missing for a customer
    fall back to `default`.
    """
    attrs = attributes.select("customer_id", key, *extra)
    joined = flags.select("customer_id", "churn_flag").join(attrs, "customer_id", "left")
    group = F.coalesce(F.col(key), F.lit(default)).alias(key) if default is not None else F.col(key)
    per_value = joined.groupBy(group, *extra).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("churn_flag")).alias("churned")
    )
    total = F.sum("churned").over(Window.partitionBy())
    return per_value.select(
        key,
        *extra,
        "n",
        "churned",
        (F.col("churned") * 100.0 / F.col("n")).alias("churn_rate"),
        F.try_divide(F.col("churned") * 100.0, F.when(total > 0, total)).alias("churn_pct"),
    )


def churn_by_cluster(clusters: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers, churn under the fixed threshold and revenue per cluster label."""
    per_cluster = clusters.select("customer_id", "cluster").join(rfm, "customer_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("recency_days") > FIXED_DAYS).alias("churned"),
        F.sum("monetary").alias("total_revenue"),
    )
    everyone = F.sum("churned").over(Window.partitionBy())  # one row per cluster
    return per_cluster.select(
        "cluster", "n", "churned", (F.col("churned") * 100.0 / F.col("n")).alias("churn_rate"),
        F.try_divide(F.col("churned") * 100.0, everyone).alias("churn_pct"), "total_revenue",
    )
