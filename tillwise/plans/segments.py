"""What RFM segments buy, and how customers move between segments over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_many_tiles
from tillwise.plans.rfm import rfm_base, rfm_from_totals, rfm_scores, segment_of
from tillwise.session import saved

UNKNOWN_CATEGORY = "Unknown"
FIRST_PERIOD = "First purchase"


def category_totals(purchases: DataFrame) -> DataFrame:
    """Per (customer, product category) of the purchases RFM scores use: last purchase day,
    purchases and revenue (null when every revenue is missing). Partial aggregation keeps
    a customer with a large share of all purchases to one row per category and task."""
    category = F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)).alias("category")
    return rfm_base(purchases).groupBy("customer_id", category).agg(
        F.max(F.to_date("transaction_ts")).alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )


def category_revenue_by_segment(totals: DataFrame) -> DataFrame:
    """Per (RFM segment, product category): buying customers, purchases, revenue and the
    category's share of the segment's revenue.

    `totals` comes from `category_totals`. The RFM scores are derived from the same table
    (per-customer sums of the category rows), so the purchases are read and deduplicated
    once; the join is between one row per customer and a few rows per customer.
    """
    totals = saved(totals)
    per_customer = totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchases").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monetary"),
    )
    scores = rfm_scores(rfm_from_totals(per_customer))
    joined = totals.join(scores.select("customer_id", "segment"), "customer_id")
    cells = joined.groupBy("segment", "category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    segment_total = F.sum("revenue").over(Window.partitionBy("segment"))
    return cells.select(
        "segment",
        "category",
        "customers",
        "purchases",
        "revenue",
        F.bround(F.try_divide(F.col("revenue") * 100.0, segment_total), 2).alias("pct_of_segment"),
    )


def _quarter_index(ts) -> F.Column:
    return F.year(ts) * 4 + F.quarter(ts) - 1


def _quarter_label(index: F.Column) -> F.Column:
    year = F.floor(index / 4).cast("int")
    q = (index - year * 4 + 1).cast("int")
    return F.concat(year.cast("string"), F.lit("-Q"), q.cast("string"))


def quarterly_segments(purchases: DataFrame) -> DataFrame:
    """RFM segment of every customer at the end of every calendar quarter since their first purchase.

    A quarter's snapshot uses all purchases up to the end of that quarter: recency counts
    days from the first day of the next quarter to the last purchase, frequency and
    monetary value are cumulative. Quintile scores are cut within each quarter's
    snapshot, ties broken by customer_id, with the same segment rules as the whole-history
    scores. One row per (customer, quarter); a customer with no purchase in a quarter
    keeps the previous totals.
    """
    base = rfm_base(purchases).withColumn("_q", _quarter_index(F.col("transaction_ts")))
    per_quarter = base.groupBy("customer_id", "_q").agg(
        F.max(F.to_date("transaction_ts")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("_rev"),
    )
    last_q = per_quarter.agg(F.max("_q")).collect()[0][0]
    if last_q is None:
        last_q = 0
    firsts = per_quarter.groupBy("customer_id").agg(F.min("_q").alias("_first"))
    # Each customer is present from the first quarter with a purchase to the newest quarter.
    grid = firsts.select("customer_id", F.explode(F.sequence(F.col("_first"), F.lit(last_q))).alias("_q"))
    filled = grid.join(per_quarter, ["customer_id", "_q"], "left")
    upto = Window.partitionBy("customer_id").orderBy("_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = F.floor(F.col("_q") / 4).cast("int")
    next_start = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), ((F.col("_q") - year * 4 + 1) * 3).cast("int"))
    snap = filled.select(
        "customer_id",
        F.col("_q").alias("quarter_index"),
        F.datediff(next_start, F.max("_last").over(upto)).cast("int").alias("recency_days"),
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(upto).alias("frequency"),
        F.sum(F.coalesce(F.col("_rev"), F.lit(0.0))).over(upto).alias("monetary"),
    )
    snap = saved(snap)
    tiles = {"_r_tile": "recency_days", "f_score": "frequency", "m_score": "monetary"}
    scored = with_many_tiles(snap, tiles, ["customer_id", "quarter_index"], ["customer_id"], 5, groups=["quarter_index"])
    r, f, m = (6 - F.col("_r_tile")).cast("int"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id",
        "quarter_index",
        _quarter_label(F.col("quarter_index")).alias("quarter"),
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        segment_of(r, f, m).alias("segment"),
    )


def segment_migration(quarterly: DataFrame) -> DataFrame:
    """Customers per (quarter, segment a quarter earlier, segment now), with each move's
    share of the customers who started the quarter in that segment.

    The previous segment comes from a window over each customer's own quarters (at most
    one row per quarter), so no join is needed; a customer's first quarter shows
    'First purchase' as the earlier segment.
    """
    prev = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("quarter_index"))
    moves = quarterly.select(
        "quarter_index",
        "quarter",
        F.coalesce(prev, F.lit(FIRST_PERIOD)).alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    counts = moves.groupBy("quarter_index", "quarter", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    start_total = F.sum("customers").over(Window.partitionBy("quarter_index", "from_segment"))
    return counts.select(
        "quarter",
        "quarter_index",
        "from_segment",
        "to_segment",
        "customers",
        F.bround(F.try_divide(F.col("customers") * 100.0, start_total), 2).alias("pct_of_from"),
    )


def purchase_interval_by_segment(purchases: DataFrame) -> DataFrame:
    """Per RFM segment: customers, customers who bought on at least two days, their share,
    and the mean over those customers of their average days between purchase days.

    The average gap between consecutive purchase days telescopes to
    (last day - first day) / (purchase days - 1), so no per-customer window is needed:
    purchases collapse to one row per (customer, day) by partial aggregation, and a customer
    with a large share of all purchases adds at most one row per day to the shuffle.
    """
    days = (
        rfm_base(purchases)
        .groupBy("customer_id", F.to_date("transaction_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    totals = days.groupBy("customer_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("purchases").alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monetary"),
    )
    per_customer = saved(totals)
    scores = rfm_scores(rfm_from_totals(per_customer.select("customer_id", "last_purchase", "frequency", "monetary")))
    interval = F.when(
        F.col("purchase_days") >= 2,
        F.datediff("last_purchase", "first_day") / (F.col("purchase_days") - 1),
    )
    joined = per_customer.join(scores.select("customer_id", "segment"), "customer_id").select(
        "segment", interval.alias("interval")
    )
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("interval").alias("repeat_customers"),
        F.bround(F.count("interval") * 100.0 / F.count(F.lit(1)), 2).alias("pct_repeat"),
        F.bround(F.avg("interval"), 2).alias("mean_days_between"),
    )
