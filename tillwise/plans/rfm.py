"""Recency, frequency and monetary value per customer; quintile scores and segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import money_total
from tillwise.operators.ranking import with_many_tiles
from tillwise.plans.customers import share_pct
from tillwise.session import saved

SEGMENTS = ["Loyal", "New Customers", "Promising", "Hibernating", "Mixed"]


def rfm_base(purchases: DataFrame, positive_only: bool = False) -> DataFrame:
    """Purchases that customer scores use: known customer and readable time.

    With `positive_only`, also only purchases whose revenue is above zero.
    """
    base = purchases.where(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    if positive_only:
        base = base.where(F.col("revenue") > 0)
    return base


def customer_rfm(purchases: DataFrame, positive_only: bool = False) -> DataFrame:
    """Per customer: last purchase day, days since it (from the day after the newest purchase),
    purchase count and total revenue (null revenue counts 0)."""
    base = rfm_base(purchases, positive_only)
    per_customer = base.groupBy("customer_id").agg(
        F.max(F.to_date("transaction_ts")).alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        money_total().alias("monetary"),
    )
    return rfm_from_totals(per_customer)


def rfm_from_totals(per_customer: DataFrame) -> DataFrame:
    """The customer RFM table from one row per customer with last_purchase, frequency and
    monetary; recency counts from the day after the newest last_purchase."""
    # One row per customer, read twice (newest day, then every row): materialise it once.
    per_customer = saved(per_customer)
    newest = per_customer.agg(F.max("last_purchase")).collect()[0][0]
    analysis_date = F.date_add(F.lit(newest), 1)
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(analysis_date, F.col("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment from the three scores; the first rule that holds wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Loyal"))
        .when((r >= 4) & (f <= 2) & (m <= 2), F.lit("New Customers"))
        .when((r == 3) & (f >= 3) & (m >= 3), F.lit("Promising"))
        .when((r <= 2) & (f <= 2) & (m <= 2), F.lit("Hibernating"))
        .otherwise(F.lit("Mixed"))
    )


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores 1..5 (recency reversed: recent is 5), score text, total and segment.

    Ties on a measure are broken by customer_id. Tiles come from exact global positions
    computed without a single-partition window.
    """
    tiles = {"_r_tile": "recency_days", "f_score": "frequency", "m_score": "monetary"}
    scored = with_many_tiles(rfm, tiles, ["customer_id"], ["customer_id"], 5)
    r, f, m = (6 - F.col("_r_tile")).cast("int"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        (r + f + m).cast("int").alias("rfm_total"),
        segment_of(r, f, m).alias("segment"),
    )


def rfm_segment_summary(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))
    return counts.select("segment", "n_customers", share_pct(F.col("n_customers")).alias("pct_customers"))


def _approx_tile(value: Column, cuts: list[float]) -> Column:
    """1 + number of cut points strictly below the value."""
    t = F.lit(1)
    for c in cuts:
        t = t + F.when(value > F.lit(c), 1).otherwise(0)
    return t.cast("int")


def rfm_scores_approx(rfm: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Quintile scores from approximate cut points (one pass, no global sort).

    Integer measures are cut on (measure, customer_id) packed into one number, so ties
    are split by id as in the exact scores; revenue is cut on its value. Only customers
    ranked near a quintile boundary can get a neighbouring score.
    """
    accuracy = max(1, int(1.0 / relative_error))
    probs = [0.2, 0.4, 0.6, 0.8]
    # Pack (measure, id) into one double: the id scaled into [0, 1) by the id range.
    lo, hi = rfm.agg(F.min("customer_id"), F.max("customer_id")).collect()[0]
    span = float((hi - lo + 1) if lo is not None else 1)
    id_frac = (F.col("customer_id") - F.lit(lo or 0)).cast("double") / F.lit(span)
    keyed = rfm.withColumns(
        {
            "_r_key": F.col("recency_days").cast("double") + id_frac,
            "_f_key": F.col("frequency").cast("double") + id_frac,
        }
    )
    cut_row = keyed.agg(
        F.percentile_approx("_r_key", probs, accuracy).alias("r"),
        F.percentile_approx("_f_key", probs, accuracy).alias("f"),
        F.percentile_approx("monetary", probs, accuracy).alias("m"),
    ).collect()[0]
    r_tile = _approx_tile(F.col("_r_key"), list(cut_row["r"] or []))
    f = _approx_tile(F.col("_f_key"), list(cut_row["f"] or []))
    m = _approx_tile(F.col("monetary"), list(cut_row["m"] or []))
    r = (6 - r_tile).cast("int")
    return keyed.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        segment_of(r, f, m).alias("segment"),
    )
