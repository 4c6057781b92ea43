"""Promotion use: summaries by type and store, customer tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import text
from tillwise.functions.money import money_total
from tillwise.operators.ranking import with_tiles
from tillwise.plans.customers import share_pct

HEAVY = "Heavy Promotion User"
MEDIUM = "Medium Promotion User"
LIGHT = "Light Promotion User"
TERTILE_NAMES = {1: "Light", 2: "Medium", 3: "Heavy"}


def promo_summary(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per cleaned promotion type, with shares of all purchases and revenue."""
    per_type = purchases.groupBy("promotion_type").agg(F.count(F.lit(1)).alias("txns"), money_total().alias("total_revenue"))
    return per_type.select(
        "promotion_type",
        "txns",
        "total_revenue",
        share_pct(F.col("txns")).alias("pct_txns"),
        share_pct(F.col("total_revenue")).alias("pct_revenue"),
    )


def promo_by_store(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per (store, promotion type), with shares within the store."""
    per_pair = purchases.groupBy(
        text.store_or_unknown(F.col("store_location")).alias("store_location"), "promotion_type"
    ).agg(F.count(F.lit(1)).alias("txns"), money_total().alias("total_revenue"))
    store = Window.partitionBy("store_location")
    return per_pair.select(
        "store_location",
        "promotion_type",
        "txns",
        "total_revenue",
        F.bround(F.try_divide(F.col("txns") * 100.0, F.sum("txns").over(store)), 2).alias("pct_txns_in_store"),
        F.bround(
            F.try_divide(F.col("total_revenue") * 100.0, F.sum("total_revenue").over(store)), 2
        ).alias("pct_revenue_in_store"),
    )


def tier_of(rate) -> F.Column:
    return F.when(rate >= 0.60, F.lit(HEAVY)).when(rate >= 0.20, F.lit(MEDIUM)).otherwise(F.lit(LIGHT))


def customer_promo_tier(purchases: DataFrame) -> DataFrame:
    """Per customer (null id included): purchases, discount purchases, their share and tier."""
    per_customer = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_txn"),
        F.count_if(text.is_promotion_purchase(F.col("promotion_type"))).alias("promo_txn"),
    )
    rate = F.try_divide(F.col("promo_txn").cast("double"), F.col("total_txn"))
    return per_customer.select(
        "customer_id", "total_txn", "promo_txn", rate.alias("promo_txn_rate"), tier_of(rate).alias("promo_segment")
    )


def promo_tier_summary(tiers: DataFrame) -> DataFrame:
    counts = tiers.groupBy("promo_segment").agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.select("promo_segment", "n_customers", share_pct(F.col("n_customers")).alias("pct_customers"))


def promo_tertile_tiers(tiers: DataFrame) -> DataFrame:
    """Three equal-sized tiers by promotion rate (ties by customer_id, null id first)."""
    cut, _ = with_tiles(tiers, "promo_txn_rate", [F.col("customer_id").asc_nulls_first()], 3, "tertile")
    name = F.element_at(F.create_map(*[F.lit(x) for kv in TERTILE_NAMES.items() for x in kv]), F.col("tertile"))
    return cut.select("customer_id", "promo_txn_rate", "tertile", name.alias("tier"))


def segment_promo_crosstab(scores: DataFrame, tiers: DataFrame) -> DataFrame:
    """Customers and revenue per (RFM segment, promotion tier), with share of the segment."""
    joined = scores.select("customer_id", "segment", "monetary").join(
        tiers.select("customer_id", "promo_segment"), "customer_id"
    )
    per_pair = joined.groupBy("segment", "promo_segment").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("monetary").alias("monetary")
    )
    seg = Window.partitionBy("segment")
    return per_pair.select(
        "segment",
        "promo_segment",
        "n_customers",
        "monetary",
        (F.col("n_customers") * 100.0 / F.sum("n_customers").over(seg)).alias("pct_of_segment"),
    )
