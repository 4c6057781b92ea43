"""Dashboard tables: fixed column names, percents as 0-100 with two decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.formats import money_label, percent_label


def mart_age_group(age_bins: DataFrame) -> DataFrame:
    return age_bins.select(
        F.col("age_bin").alias("age_bin_descriptive"),
        F.col("n_customers").alias("age_bin_customers_number"),
        F.col("pct_customers").alias("age_bin_customers_pct"),
        "bin_order",
    )


def _ring_total(count_col: str):
    return F.sum(count_col).over(Window.partitionBy()).cast("long")


def mart_gender(genders: DataFrame) -> DataFrame:
    return genders.select(
        F.col("gender").alias("gender_descriptive"),
        F.col("n_customers").alias("gender_customers_number"),
        F.col("pct_customers").alias("gender_customers_pct"),
        _ring_total("n_customers").alias("total_customers"),
    )


def whole_dollars(total: str):
    """A total in whole dollars; null if it exceeds a long, which only mistyped amounts reach."""
    return F.bround(total, 0).try_cast("long")


def mart_promotion(summary: DataFrame) -> DataFrame:
    return summary.select(
        "promotion_type",
        F.col("txns").alias("total_transactions"),
        whole_dollars("total_revenue").alias("total_revenue"),
        F.col("pct_txns").alias("total_transactions_pct"),
        F.col("pct_revenue").alias("total_revenue_pct"),
    )


def mart_store_promotion(by_store: DataFrame) -> DataFrame:
    return by_store.select(
        "store_location",
        "promotion_type",
        F.col("txns").alias("total_transactions"),
        whole_dollars("total_revenue").alias("total_revenue"),
        F.col("pct_txns_in_store").alias("total_transactions_pct"),
        F.col("pct_revenue_in_store").alias("total_revenue_pct"),
    )


def mart_promo_segment(tier_summary: DataFrame) -> DataFrame:
    return tier_summary.select(
        F.col("promo_segment").alias("promotion_segmentation"),
        F.col("n_customers").alias("promotion_number_of_customers"),
        F.col("pct_customers").alias("promotion_customers_pct"),
    )


def mart_rfm_segment(segment_summary: DataFrame) -> DataFrame:
    return segment_summary.select(
        F.col("segment").alias("rfm_segmentation"),
        F.col("n_customers").alias("rfm_number_of_customers"),
        F.col("pct_customers").alias("rfm_customers_pct"),
        _ring_total("n_customers").alias("total_customers"),
    )


def mart_segment_churn(by_segment: DataFrame) -> DataFrame:
    return by_segment.where(F.col("rule") == "fixed_90").select(
        F.col("segment").alias("rfm_churn_segmentation"),
        F.col("n").alias("number_of_customers"),
        "churned",
        "churn_pct",
    )


def mart_store_churn(by_store: DataFrame) -> DataFrame:
    return by_store.select(
        "store_location",
        F.col("n").alias("number_of_customers"),
        "churned",
        F.bround("churn_rate", 2).alias("churn_pct"),
        F.bround("churn_pct", 2).alias("total_churn_pct"),
    )


def mart_age_churn(by_age: DataFrame) -> DataFrame:
    return by_age.select(
        "age_bin",
        "bin_order",
        F.col("n").alias("number_of_customers"),
        "churned",
        F.bround("churn_rate", 2).alias("churn_pct"),
        F.bround("churn_pct", 2).alias("total_churn_pct"),
    )


def mart_revenue_labels(summary: DataFrame, by_store: DataFrame) -> DataFrame:
    """Money and percent labels as the dashboards show them: stores in K, overall in M."""
    stores = by_store.select(
        F.lit("store").alias("scope"),
        "store_location",
        "promotion_type",
        money_label(F.col("total_revenue"), "K").alias("revenue_label"),
        percent_label(F.col("pct_txns_in_store")).alias("txns_pct_label"),
    )
    overall = summary.select(
        F.lit("all").alias("scope"),
        F.lit("All").alias("store_location"),
        "promotion_type",
        money_label(F.col("total_revenue"), "M").alias("revenue_label"),
        percent_label(F.col("pct_txns")).alias("txns_pct_label"),
    )
    return stores.unionByName(overall)
