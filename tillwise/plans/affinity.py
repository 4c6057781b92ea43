"""Products that many customers both buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import saved

MIN_SHARE_PCT = 1


def product_affinity(log: DataFrame, min_share_pct: int = MIN_SHARE_PCT) -> DataFrame:
    """Pairs of products that at least `min_share_pct` percent of all customers both bought.

    Rarer products cannot be in such a pair and go before any pairs are made. What is left has at
    most (100 / min_share_pct) times as many products as a customer has on average, so even an
    account that bought everything adds a bounded number of pairs, which are counted
    where they arise.
    """
    bought = log.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    bought = saved(bought)
    everyone = bought.select("customer_id").distinct().count()
    enough = lambda n: F.col(n) * 100 >= min_share_pct * everyone
    sold = saved(bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(enough("customers")))
    baskets = bought.join(sold.select("product_id"), "product_id").groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    first = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both")).where(enough("customers_both"))
    side = lambda s: sold.select(F.col("product_id").alias(f"product_{s}"), F.col("customers").alias(f"customers_{s}"))
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    return counted.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both",
        (F.col("customers_both") * float(everyone) / expected).alias("lift"),
    )
