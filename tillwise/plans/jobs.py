"""Whole runs: clean the log once, write the purchase table, derive and write results.

Each run reads the landed log a single time. The cleaned purchase table is written
and read back, which cuts lineage (a lost executor recomputes from the table, not
from the raw log) and makes every result of the run come from the same snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans import (
    churn,
    churn_model,
    cleaning,
    clustering,
    customers,
    hypothesis,
    marts,
    promo,
    recommendations,
    resend,
    retention,
    rfm,
    spend_model,
    stores,
)
from tillwise.session import saved
from tillwise.sources import landing
from tillwise.sources.tables import read_table, replace_table, write_table, write_tables

PURCHASES = "purchases"


def write_clean_purchases(spark: SparkSession, source_dir: str, out_dir: str, replace: bool = False) -> DataFrame:
    """Clean the log, write the purchase table, the quarantine list and the load report;
    return the written purchase table."""
    return write_cleaned_log(spark, landing.read_txn_log(spark, source_dir), out_dir, replace)


def write_cleaned_log(spark: SparkSession, log: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """`write_clean_purchases` for a log that is read already."""
    write_tables(
        {
            PURCHASES: cleaning.clean_purchases(log),
            "quarantined_purchases": cleaning.quarantined_purchases(log),
            "load_validation_report": cleaning.load_validation_report(log),
        },
        out_dir,
        replace=replace,
    )
    return read_table(spark, out_dir, PURCHASES)


def _write_and_read(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    write_table(df, out_dir, name)
    return read_table(spark, out_dir, name)


def segmentation_run(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Scores, segments and churn flags per customer, plus segment and churn summaries."""
    purchases = write_clean_purchases(spark, source_dir, out_dir)
    customer_table = _write_and_read(spark, rfm.customer_rfm(purchases), out_dir, "customer_rfm")
    scores = _write_and_read(spark, rfm.rfm_scores(customer_table), out_dir, "rfm_scores")
    flags = churn.churn_flags(customer_table)
    customers_out = scores.join(flags.select("customer_id", "churn_flag", "days_over_churn", "est_churn_date"), "customer_id")
    summaries = {
        "rfm_segment_summary": rfm.rfm_segment_summary(scores),
        "churn_overall": churn.churn_overall(scores),
        "churn_by_segment": churn.churn_by_segment(scores),
    }
    result = _write_and_read(spark, customers_out, out_dir, "scored_customers")
    write_tables(summaries, out_dir)
    return result


def promotion_run(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Promotion summaries and customer tiers from one read of the log."""
    purchases = write_clean_purchases(spark, source_dir, out_dir)
    write_table(promo.promo_summary(purchases), out_dir, "promo_summary")
    write_table(promo.promo_by_store(purchases), out_dir, "promo_by_store")
    tiers = _write_and_read(spark, promo.customer_promo_tier(purchases), out_dir, "customer_promo_tier")
    return _write_and_read(spark, promo.promo_tier_summary(tiers), out_dir, "promo_tier_summary")


def hypothesis_run(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """The customer income table, both regression summaries and the tidy table of all tests."""
    purchases = write_clean_purchases(spark, source_dir, out_dir)
    income = _write_and_read(spark, hypothesis.customer_income(purchases), out_dir, "customer_income")
    write_table(hypothesis.ols_model_summary(income), out_dir, "ols_model_summary")
    return _write_and_read(spark, hypothesis.hypothesis_tidy(income), out_dir, "hypothesis_tidy")


class DashboardTables:
    """The dashboard tables of one purchase table, each built on first use.

    Intermediate customer tables are built once and shared by the tables that need them,
    so asking for one table computes only its own inputs.
    """

    NAMES = [
        "mart_age_group",
        "mart_gender",
        "mart_promotion",
        "mart_store_promotion",
        "mart_promo_segment",
        "mart_rfm_segment",
        "mart_segment_churn",
        "mart_store_churn",
        "mart_age_churn",
        "mart_revenue_labels",
    ]

    def __init__(self, purchases: DataFrame):
        self.purchases = purchases

    @cached_property
    def attributes(self) -> DataFrame:
        return customers.customer_attributes(self.purchases)

    @cached_property
    def customer_table(self) -> DataFrame:
        return rfm.customer_rfm(self.purchases)

    @cached_property
    def scores(self) -> DataFrame:
        return rfm.rfm_scores(self.customer_table)

    @cached_property
    def flags(self) -> DataFrame:
        return churn.churn_flags(self.customer_table)

    @cached_property
    def summary(self) -> DataFrame:
        return promo.promo_summary(self.purchases)

    @cached_property
    def by_store(self) -> DataFrame:
        return promo.promo_by_store(self.purchases)

    def build(self, name: str) -> DataFrame:
        if name == "mart_age_group":
            return marts.mart_age_group(customers.age_bin_summary(self.attributes))
        if name == "mart_gender":
            return marts.mart_gender(customers.gender_summary(customers.customer_profile(self.purchases)))
        if name == "mart_promotion":
            return marts.mart_promotion(self.summary)
        if name == "mart_store_promotion":
            return marts.mart_store_promotion(self.by_store)
        if name == "mart_promo_segment":
            return marts.mart_promo_segment(promo.promo_tier_summary(promo.customer_promo_tier(self.purchases)))
        if name == "mart_rfm_segment":
            return marts.mart_rfm_segment(rfm.rfm_segment_summary(self.scores))
        if name == "mart_segment_churn":
            return marts.mart_segment_churn(churn.churn_by_segment(self.scores))
        if name == "mart_store_churn":
            return marts.mart_store_churn(churn.churn_breakdown(self.flags, self.attributes, "store_location", "Unknown"))
        if name == "mart_age_churn":
            return marts.mart_age_churn(
                churn.churn_breakdown(self.flags, self.attributes, "age_bin", customers.UNKNOWN_AGE, extra=["bin_order"])
            )
        if name == "mart_revenue_labels":
            return marts.mart_revenue_labels(self.summary, self.by_store)
        raise KeyError(name)


def dashboard_tables(purchases: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard table, derived from one purchase table."""
    tables = DashboardTables(purchases)
    return {name: tables.build(name) for name in DashboardTables.NAMES}


def dashboard_refresh(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Rebuild every dashboard table from the raw log, in place of earlier ones; returns (table, rows)
    per table written."""
    purchases = write_clean_purchases(spark, source_dir, out_dir, replace=True)
    count = lambda name: read_table(spark, out_dir, name).count()
    rows = write_tables(dashboard_tables(purchases), out_dir, count, replace=True)
    return spark.createDataFrame(list(rows.items()), "table string, rows bigint")


# Published dashboard tables, each with the column that counts its customers or transactions.
COUNT_COLUMNS = {
    "mart_age_group": "age_bin_customers_number",
    "mart_gender": "gender_customers_number",
    "mart_promotion": "total_transactions",
    "mart_store_promotion": "total_transactions",
    "mart_promo_segment": "promotion_number_of_customers",
    "mart_rfm_segment": "rfm_number_of_customers",
    "mart_segment_churn": "number_of_customers",
    "mart_store_churn": "number_of_customers",
    "mart_age_churn": "number_of_customers",
}


def dashboard_totals(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Publish the dashboard tables, then read them back: rows and total count of each."""
    dashboard_refresh(spark, source_dir, out_dir)
    totals = [
        read_table(spark, out_dir, name).agg(
            F.lit(name).alias("mart"), F.count("*").alias("rows"), F.coalesce(F.sum(count), F.lit(0)).cast("long").alias("total")
        )
        for name, count in COUNT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def churn_prediction_run(purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write today's churn probabilities and the model's quality; return the tested probabilities."""
    tested, today = churn_model.churn_predictions(purchases)
    tested = replace_table(tested, out_dir, "tested_churn_probabilities")
    replace_table(today, out_dir, "churn_probabilities")
    quality = [(s, churn_model.ranking_quality(tested, s)) for s in ("churn_probability", "days_since_last")]
    replace_table(tested.sparkSession.createDataFrame(quality, "score string, ranking_quality double"), out_dir, "churn_model_quality")
    return tested


def spend_forecast_run(purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write today's spend forecasts and the model's error; return the tested forecasts."""
    tested, today = spend_model.spend_forecasts(purchases)
    tested = replace_table(tested, out_dir, "tested_spend_forecasts")
    replace_table(today, out_dir, "spend_forecasts")
    errors = [(f, *spend_model.forecast_error(tested, f)) for f in ("predicted_spend", "recent_spend")]
    schema = "forecast string, buyers_ranked_higher double, total_error double"
    replace_table(tested.sparkSession.createDataFrame(errors, schema), out_dir, "spend_forecast_error")
    return tested


def product_recommendation_run(purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write today's recommendations and the share of the tested ones that were bought; return the tested ones."""
    tested, today = recommendations.product_recommendations(purchases)
    tested = replace_table(tested, out_dir, "tested_recommendations")
    replace_table(today, out_dir, "recommendations")
    share = F.count_if("bought") / F.nullif(F.count("*"), F.lit(0))
    replace_table(tested.agg(F.count("*").alias("recommendations"), share.alias("share_bought")), out_dir, "recommendation_quality")
    return tested


def cluster_migration_run(purchases: DataFrame, out_dir: str, days: int = 90) -> DataFrame:
    """Cluster the customers of `days` days ago, keep that model, and place today's customers in it.

    Returns the cluster before and now per customer; also writes the customers per pair of clusters.
    """
    base = saved(rfm.rfm_base(purchases).select("customer_id", "transaction_ts", "revenue", "promotion_type"))
    spark = base.sparkSession

    def features(rows: DataFrame) -> DataFrame:
        return saved(clustering.cluster_features(rfm.rfm_scores(rfm.customer_rfm(rows)), promo.customer_promo_tier(rows)))

    newest = base.agg(F.max(F.to_date("transaction_ts"))).first()[0] or dt.date(1970, 1, 1)
    earlier = features(base.where(F.to_date("transaction_ts") < F.lit(newest + dt.timedelta(days=1 - days))))
    if earlier.isEmpty():
        before = earlier.select("customer_id", F.lit(None).cast("int").alias("cluster"))
        means = spark.createDataFrame([], "cluster int, " + ", ".join(f"{z} double" for z in clustering.Z_FEATURES))
    else:
        run = clustering.ClusterRun(spark, earlier)
        before = saved(run.customer_clusters().select("customer_id", "cluster"))
        means = clustering.cluster_means(before, run.scaled)
    moments = replace_table(clustering.feature_moments(earlier), out_dir, "model_features")
    now = clustering.nearest_clusters(features(base), moments, replace_table(means, out_dir, "model_clusters"))
    moved = now.withColumnRenamed("cluster", "cluster_now").join(before.withColumnRenamed("cluster", "cluster_before"), "customer_id", "left")
    moved = replace_table(moved.select("customer_id", "cluster_before", "cluster_now"), out_dir, "customers")
    replace_table(moved.groupBy("cluster_before", "cluster_now").agg(F.count("*").alias("customers")), out_dir, "migrations")
    return moved


def corrected_segmentation_run(log: DataFrame, resend_feed: DataFrame, out_dir: str) -> DataFrame:
    """Score customers before and after corrections; write and return both states side by side."""
    corrected = resend.latest_candidates(log, resend_feed).where(~F.col("is_void"))
    before = retention.scored_state(cleaning.clean_purchases(log))
    return replace_table(retention.changed_customers(before, retention.scored_state(corrected)), out_dir, "corrected_customers")


def full_analysis_run(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Every analysis over one state of the log; returns the customer table.

    The purchase table is written first and everything else derives from it; all tables that
    name clusters use the labels of one clustering run. Earlier tables in `out_dir` are replaced.
    """
    purchases = write_clean_purchases(spark, source_dir, out_dir, replace=True)
    attributes, tiers = saved(customers.customer_attributes(purchases)), saved(promo.customer_promo_tier(purchases))
    customer_table = saved(rfm.customer_rfm(purchases))
    scores, flags = saved(rfm.rfm_scores(customer_table)), churn.churn_flags(customer_table)
    income = saved(hypothesis.customer_income(purchases))
    run = clustering.ClusterRun(spark, clustering.cluster_features(scores, tiers))
    labelled = saved(run.customer_clusters())
    pca = saved(run.customer_pca(labelled))

    mean_flags = churn.churn_flags_mean(customer_table).select("customer_id", "churn_flag", "days_over_churn", "est_churn_date")
    everyone = (
        scores.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "segment")
        .join(tiers.select("customer_id", "promo_txn_rate", "promo_segment"), "customer_id", "left")
        .join(mean_flags, "customer_id", "left")
        .join(attributes.select("customer_id", "gender", "age_bin", "store_location"), "customer_id", "left")
        .join(income.select("customer_id", "customer_income"), "customer_id", "left")
        .join(labelled.select("customer_id", "cluster"), "customer_id", "left")
    )
    breakdown = lambda key, default, *extra: churn.churn_breakdown(flags, attributes, key, default, extra=list(extra))
    results = {
        "customers": everyone,
        "gender_summary": customers.gender_summary(attributes),
        "age_bin_summary": customers.age_bin_summary(attributes),
        "store_revenue": stores.store_revenue(purchases),
        "promo_summary": promo.promo_summary(purchases),
        "promo_by_store": promo.promo_by_store(purchases),
        "promo_tier_summary": promo.promo_tier_summary(tiers),
        "rfm_segment_summary": rfm.rfm_segment_summary(scores),
        "churn_overall": churn.churn_overall(scores),
        "churn_by_segment": churn.churn_by_segment(scores),
        "churn_by_store": breakdown("store_location", "Unknown"),
        "churn_by_gender": breakdown("gender", "Other/Unknown"),
        "churn_by_age_bin": breakdown("age_bin", customers.UNKNOWN_AGE, "bin_order"),
        "churn_by_promo_tier": churn.churn_breakdown(flags, tiers, "promo_segment", None),
        "churn_by_cluster": churn.churn_by_cluster(labelled, customer_table),
        "hypothesis_tidy": hypothesis.hypothesis_tidy(income),
        "k_curve": spark.createDataFrame(run.k_curve()),
        "gap_statistic": spark.createDataFrame(run.gap_statistic()),
        "k_decision": spark.createDataFrame([run.k_decision()]),
        "customer_pca": pca,
        "pca_variance": run.pca_variance(),
        "cluster_profile_raw": clustering.cluster_profile_raw(labelled),
        "cluster_profile_z": clustering.cluster_profile_z(labelled, run.scaled),
        "cluster_centroids": clustering.named_cluster_centroids(pca, scores),
        "cluster_hulls": clustering.cluster_hulls(pca),
    }
    write_tables(results, out_dir, replace=True)
    return read_table(spark, out_dir, "customers")


def clustering_run(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Features, K curves, gap statistic, K decision, final labels, projection and profiles."""
    purchases = write_clean_purchases(spark, source_dir, out_dir)
    scores = _write_and_read(spark, rfm.rfm_scores(rfm.customer_rfm(purchases)), out_dir, "rfm_scores")
    tiers = promo.customer_promo_tier(purchases)
    run = clustering.ClusterRun(spark, clustering.cluster_features(scores, tiers))
    labelled = _write_and_read(spark, run.customer_clusters(), out_dir, "customer_clusters")
    write_table(spark.createDataFrame(run.k_curve()), out_dir, "k_curve")
    write_table(spark.createDataFrame(run.gap_statistic()), out_dir, "gap_statistic")
    write_table(spark.createDataFrame([run.k_decision()]), out_dir, "k_decision")
    pca = _write_and_read(spark, run.customer_pca(labelled), out_dir, "customer_pca")
    write_table(run.pca_variance(), out_dir, "pca_variance")
    write_table(clustering.cluster_centroids(pca), out_dir, "cluster_centroids")
    write_table(clustering.cluster_profile_raw(labelled), out_dir, "cluster_profile_raw")
    write_table(clustering.cluster_profile_z(labelled, run.scaled), out_dir, "cluster_profile_z")
    return labelled
