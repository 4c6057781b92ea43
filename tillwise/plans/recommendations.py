"""Products each customer is likely to buy next and has not bought yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import maybe_broadcast
from tillwise.operators.ranking import ordered_prefix
from tillwise.plans import rfm
from tillwise.session import saved

TEST_DAYS = 90
PER_CUSTOMER = 10
# A customer's taste counts as if this many products had been bought in the usual mix of categories.
USUAL_PRODUCTS = 20.0
# Products are sent to every task up to this number of places: three numbers each.
SHARED_PLACES = 2_000_000
# Bought products whose customers are ranked in one task.
PER_TASK = 500_000


def bought_products(purchases: DataFrame) -> DataFrame:
    """Products of each customer with the first and last day they were bought, per category they were
    sold under. Rows without a product stay, for their days; repeated purchases change nothing.

    `purchases` has the columns `customer_id`, `transaction_ts`, `product_id` and `category`.
    """
    day = F.to_date("transaction_ts")
    category = F.coalesce("category", F.lit("")).alias("category")
    return rfm.rfm_base(purchases).groupBy("customer_id", "product_id", category).agg(F.min(day).alias("first"), F.max(day).alias("last"))


def recommended_products(bought: DataFrame, per_customer: int = PER_CUSTOMER) -> DataFrame:
    """The `per_customer` likeliest new products of every customer in `bought` (rows of customer, product
    and `category`): `customer_id`, `rank`, `product_id`.

    A product's chance is its share of the buyers in its category times the share of that category in
    what the customer bought. So the best new products of a category that the customer knows are the
    most bought ones of it, and the best of all other categories are among the most bought new products
    overall: the first `per_customer` new ones of each list are enough. The work grows with the
    purchases, not with customers times products, and all rows of a customer stay in one task.
    """
    pairs = bought.select("customer_id", "product_id")
    # A product sold under several categories belongs to the alphabetically first one.
    categories = bought.select("product_id", "category").distinct().groupBy("product_id").agg(F.min("category").alias("category"))
    sold = saved(pairs.distinct().groupBy("product_id").agg(F.count("*").alias("buyers")).join(categories, "product_id"))
    total, products = sold.agg(F.coalesce(F.sum("buyers"), F.lit(1)), F.count("*")).first()
    # Every product stands in the list of its category and, after all of these, in that of all products.
    in_category = sold.select(F.lit(False).alias("all"), F.col("category").alias("list"), "product_id", "buyers")
    both = in_category.unionByName(in_category.withColumns({"all": F.lit(True), "list": F.lit("")}))
    placed, _ = ordered_prefix(both, ["all", "list", F.desc("buyers"), "product_id"], out="place")
    placed = saved(placed)
    lists = placed.where("not all").groupBy("list").agg(F.min("place").alias("start"), F.count("*").alias("products"), F.sum("buyers").alias("sold"))
    own_place, shared_place = placed.where("not all"), placed.where("all")
    places = own_place.select("product_id", "list", F.col("place").alias("here")).join(
        shared_place.select("product_id", F.col("place").alias("overall")), "product_id"
    )

    def first_new(start: Column, products: Column, known: Column) -> Column:
        """The first places of a list that are not among the `known` ones."""
        top = F.sequence(start, start + F.least(products, F.size(known) + per_customer) - 1)
        return F.slice(F.array_except(top, known), 1, per_customer)

    def wanted(new: Column, taste: Column) -> Column:
        return F.transform(new, lambda place: F.struct(place.alias("place"), taste.alias("taste")))

    usual = F.lit(USUAL_PRODUCTS / total)
    tasks = max(int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // PER_TASK)
    known = pairs.repartition(tasks, "customer_id").distinct().join(maybe_broadcast(places, SHARED_PLACES), "product_id")
    own = known.groupBy("customer_id", "list").agg(F.collect_list("here").alias("here"), F.collect_list("overall").alias("overall"))
    own = own.join(maybe_broadcast(lists), "list").withColumn("taste", F.size("here") / F.col("sold") + usual)
    own = own.withColumn("wanted", wanted(first_new(F.col("start"), F.col("products"), F.col("here")), F.col("taste")))
    each = own.groupBy("customer_id").agg(
        F.flatten(F.collect_list("wanted")).alias("wanted"), F.flatten(F.collect_list("overall")).alias("overall")
    )
    others = wanted(first_new(F.lit(products), F.lit(products), F.col("overall")), usual)
    listed = maybe_broadcast(placed.select("place", "product_id", "buyers"), SHARED_PLACES)
    candidates = each.select("customer_id", F.inline(F.concat("wanted", others))).join(listed, "place")
    new = candidates.groupBy("customer_id", "product_id").agg(F.max(F.col("taste") * F.col("buyers")).alias("chance"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("chance"), "product_id"))
    return new.select("customer_id", rank.alias("rank"), "product_id").where(F.col("rank") <= per_customer)


def product_recommendations(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recommendations made 90 days before the analysis date, with whether each was `bought` since, and
    those made today. Purchases of those 90 days do not shape the first."""
    days = saved(bought_products(purchases))
    newest = days.agg(F.max("last")).first()[0] or dt.date(1970, 1, 1)
    cut = F.lit(newest + dt.timedelta(days=1 - TEST_DAYS))
    bought = days.where("product_id is not null")
    tested = recommended_products(bought.where(F.col("first") < cut))
    later = bought.where(F.col("last") >= cut).select("customer_id", "product_id").distinct().withColumn("bought", F.lit(True))
    return tested.join(later, ["customer_id", "product_id"], "left").select(
        "customer_id", "rank", "product_id", F.coalesce("bought", F.lit(False)).alias("bought")
    ), recommended_products(bought)
