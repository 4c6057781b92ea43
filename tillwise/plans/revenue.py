"""How revenue develops: by kind of customer from quarter to quarter, and as it was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import money_total
from tillwise.plans import rfm
from tillwise.plans.cleaning import cleaned_columns
from tillwise.session import saved


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Per quarter: revenue of new, returning, kept and lost customers, beside that of the quarter before.

    A customer who bought in one quarter and not in the next one is lost there; buying again later
    makes them returned. Purchases are summed per customer and quarter first, which
    leaves every customer a few rows.
    """
    quarter = F.trunc("transaction_ts", "quarter").alias("quarter")
    bought = saved(rfm.rfm_base(purchases).groupBy("customer_id", quarter).agg(money_total().alias("revenue")))
    last = bought.agg(F.max("quarter")).first()[0]
    own = Window.partitionBy("customer_id").orderBy("quarter")
    following = F.add_months("quarter", 3)
    dated = bought.select(
        "quarter", "revenue", following.alias("next"), F.lead("quarter").over(own).alias("bought_next"),
        F.lag(following).over(own).alias("left"), F.lag("revenue").over(own).alias("earlier"),
    )
    kept = F.col("left") == F.col("quarter")
    present = dated.select(
        "quarter",
        F.when(F.col("left").isNull(), "new").when(kept, "kept").otherwise("returned").alias("customer_group"),
        F.when(kept, F.col("earlier")).otherwise(0.0).alias("before"), F.col("revenue").alias("now"),
    )
    gone = dated.where((F.col("next") <= F.lit(last)) & ~F.col("next").eqNullSafe(F.col("bought_next"))).select(
        F.col("next").alias("quarter"), F.lit("lost").alias("customer_group"), F.col("revenue").alias("before"), F.lit(0.0).alias("now")
    )
    groups = present.unionByName(gone).groupBy("quarter", "customer_group").agg(
        F.count("*").alias("customers"), money_total("before").alias("revenue_before"), money_total("now").alias("revenue_now")
    )
    return groups.withColumn("change", F.col("revenue_now") - F.col("revenue_before"))


def revenue_as_reported(log: DataFrame, resend_feed: DataFrame) -> DataFrame:
    """Per month of purchase: purchases and revenue as known at the end of every month with loaded rows.

    A revision counts from the month it was loaded until a higher one arrives. Revisions are added up
    by that span before the months are laid out, so only a small table is repeated per month.
    """
    cleaned = cleaned_columns()

    def revisions(rows: DataFrame, revision: str, is_void: str) -> DataFrame:
        return rows.where("loaded_at is not null").select(
            "transaction_id", F.expr(revision).cast("int").alias("revision"), F.expr(is_void).alias("is_void"),
            F.trunc("loaded_at", "month").alias("since"),
            F.trunc(cleaned["transaction_ts"], "month").alias("purchase_month"), cleaned["revenue"].alias("revenue"),
        )

    both = revisions(log, "0", "false").unionByName(revisions(resend_feed, "revision", "is_void")).distinct()
    newer = Window.partitionBy("transaction_id").orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    known = both.withColumn("until", F.min("since").over(newer))
    spans = saved(
        known.groupBy("since", "until", "purchase_month", "is_void").agg(F.count("*").alias("purchases"), money_total().alias("revenue"))
    )
    # Every month with a loaded row is the start of a span, also if a newer revision came in the same month.
    months = spans.select(F.col("since").alias("as_of_month")).distinct()
    newest = F.lit(spans.agg(F.max("since")).first()[0])
    end = F.coalesce(F.add_months("until", -1), newest)
    counted = spans.where(~F.col("is_void") & F.col("purchase_month").isNotNull() & (F.col("since") <= end))
    each = counted.withColumn("as_of_month", F.explode(F.sequence("since", end, F.expr("interval 1 month"))))
    return each.join(months, "as_of_month", "left_semi").groupBy("purchase_month", "as_of_month").agg(
        F.sum("purchases").alias("purchases"), money_total().alias("revenue")
    )
