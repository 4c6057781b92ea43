"""One table of customers, churn and revenue for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import money_total
from tillwise.plans.churn import FIXED_DAYS

DIMENSIONS = ["store_location", "gender", "age_bin", "segment", "promo_segment"]


def customer_cube(scores: DataFrame, attributes: DataFrame, tiers: DataFrame) -> DataFrame:
    """Customers, churned ones and revenue for all subsets of the dimensions; null means all values.

    Customers are added up by their full combination first, so that the subtotals are made from
    the combinations that occur and not from every customer.
    """
    described = scores.join(attributes.select("customer_id", *DIMENSIONS[:3]), "customer_id").join(
        tiers.select("customer_id", "promo_segment"), "customer_id"
    )
    combinations = described.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("customers"), F.count_if(F.col("recency_days") > FIXED_DAYS).alias("churned"), money_total("monetary").alias("revenue")
    )
    return combinations.cube(*DIMENSIONS).agg(
        F.sum("customers").alias("customers"), F.sum("churned").alias("churned"), money_total().alias("revenue")
    )
