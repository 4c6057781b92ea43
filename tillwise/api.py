"""Named results over a folder of landed tables.

Each function takes a SparkSession and the folder holding `txn_log.parquet`
(and, where named, `txn_resend.parquet`, `store_ref.parquet`) and returns a
DataFrame. Those that also write tables put them into the lasting folder of their input
(`tillwise.session.tables_dir`), where the next call replaces them; jobs live in `tillwise.plans.jobs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans import (
    affinity,
    churn,
    cleaning,
    clustering,
    cube,
    customers,
    hypothesis,
    jobs,
    promo,
    report,
    resend,
    retention,
    revenue,
    rfm,
    segments,
    stores,
)
from tillwise.session import run_dir, saved, tables_dir
from tillwise.sources import landing
from tillwise.sources.csv_exports import read_csv_exports
from tillwise.sources.tables import replace_table
from tillwise.streaming import purchases as live


def _purchases(spark: SparkSession, source_dir: str, extra: list[str] = ()) -> DataFrame:
    return cleaning.clean_purchases(landing.read_txn_log(spark, source_dir), extra)


# --- cleaning and load checks -------------------------------------------------------


def clean_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned purchase table, the quarantine list and the load report; return the purchases."""
    return jobs.write_clean_purchases(spark, source_dir, tables_dir(spark, source_dir), replace=True)


def load_csv_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Like `clean_purchases`, for a folder of CSV exports."""
    return jobs.write_cleaned_log(spark, read_csv_exports(spark, csv_dir), tables_dir(spark, csv_dir), replace=True)


def normalise_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalised_gender(landing.read_txn_log(spark, source_dir))


def normalise_promotion_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalised_promotion_type(landing.read_txn_log(spark, source_dir))


def normalise_store_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.normalised_store_location(landing.read_txn_log(spark, source_dir))


def parse_purchase_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.parsed_purchase_time(landing.read_txn_log(spark, source_dir))


def purchase_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.purchase_amounts(landing.read_txn_log(spark, source_dir))


def load_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.load_validation_report(landing.read_txn_log(spark, source_dir))


def quarantined_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    found = cleaning.quarantined_purchases(landing.read_txn_log(spark, source_dir))
    return replace_table(found, tables_dir(spark, source_dir), "quarantined_purchases")


def load_audit_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.load_audit_by_file(landing.read_txn_log(spark, source_dir))


# --- stores -------------------------------------------------------------------------


def store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.store_revenue(_purchases(spark, source_dir))


def store_list_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.store_list_check(landing.read_txn_log(spark, source_dir), landing.read_store_ref(spark, source_dir))


def store_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return stores.store_region_revenue(_purchases(spark, source_dir), landing.read_store_ref(spark, source_dir))


# --- customers ----------------------------------------------------------------------


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_profile(_purchases(spark, source_dir))


def customer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_attributes(_purchases(spark, source_dir))


def gender_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.gender_summary(customers.customer_profile(_purchases(spark, source_dir)))


def age_bin_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.age_bin_summary(customers.customer_attributes(_purchases(spark, source_dir)))


# --- RFM ----------------------------------------------------------------------------


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.customer_rfm(_purchases(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.customer_rfm(_purchases(spark, source_dir)))


def rfm_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_scores(spark, source_dir))


def rfm_scores_positive_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.customer_rfm(_purchases(spark, source_dir), positive_only=True))


def rfm_scores_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_scores_approx(rfm.customer_rfm(_purchases(spark, source_dir)))


# --- promotions ---------------------------------------------------------------------


def promo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return promo.promo_summary(_purchases(spark, source_dir))


def promo_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return promo.promo_by_store(_purchases(spark, source_dir))


def customer_promo_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return promo.customer_promo_tier(_purchases(spark, source_dir))


def promo_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return promo.promo_tier_summary(customer_promo_tier(spark, source_dir))


def promo_tertile_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return promo.promo_tertile_tiers(customer_promo_tier(spark, source_dir))


def segment_promo_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases = _purchases(spark, source_dir)
    return promo.segment_promo_crosstab(rfm.rfm_scores(rfm.customer_rfm(purchases)), promo.customer_promo_tier(purchases))


# --- churn --------------------------------------------------------------------------


def churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_flags(customer_rfm(spark, source_dir))


def churn_flags_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_flags_mean(customer_rfm(spark, source_dir))


def churn_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_overall(customer_rfm(spark, source_dir))


def churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn.churn_by_segment(rfm_scores(spark, source_dir))


def _churn_with_attributes(spark: SparkSession, source_dir: str):
    purchases = _purchases(spark, source_dir)
    return churn.churn_flags(rfm.customer_rfm(purchases)), customers.customer_attributes(purchases)


def churn_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    flags, attrs = _churn_with_attributes(spark, source_dir)
    return churn.churn_breakdown(flags, attrs, "store_location", "Unknown")


def churn_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    flags, attrs = _churn_with_attributes(spark, source_dir)
    return churn.churn_breakdown(flags, attrs, "gender", "Other/Unknown")


def churn_by_age_bin(spark: SparkSession, source_dir: str) -> DataFrame:
    flags, attrs = _churn_with_attributes(spark, source_dir)
    out = churn.churn_breakdown(flags, attrs, "age_bin", customers.UNKNOWN_AGE, extra=["bin_order"])
    return out.select("age_bin", "bin_order", "n", "churned", "churn_rate", "churn_pct")


def churn_by_promo_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases = _purchases(spark, source_dir)
    flags = churn.churn_flags(rfm.customer_rfm(purchases))
    return churn.churn_breakdown(flags, promo.customer_promo_tier(purchases), "promo_segment", None)


def churn_by_loyalty_level(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases = _purchases(spark, source_dir, ["loyalty_level"])
    flags = churn.churn_flags(rfm.customer_rfm(purchases))
    out = churn.churn_breakdown(
        flags, customers.customer_loyalty(purchases), "loyalty_level", customers.UNKNOWN_LOYALTY, extra=["level_order"]
    )
    return out.select("loyalty_level", "level_order", "n", "churned", "churn_rate", "churn_pct")


# --- what segments buy and how they change ------------------------------------------


def category_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.category_revenue_by_segment(segments.category_totals(_purchases(spark, source_dir, ["category"])))


def purchase_interval_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.purchase_interval_by_segment(_purchases(spark, source_dir))


def quarterly_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.quarterly_segments(_purchases(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.cohort_retention(_purchases(spark, source_dir))


def promotion_uplift_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.promotion_uplift(_purchases(spark, source_dir), rfm_scores(spark, source_dir))


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return affinity.product_affinity(landing.read_txn_log(spark, source_dir))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_bridge(_purchases(spark, source_dir))


def revenue_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.revenue_as_reported(landing.read_txn_log(spark, source_dir), landing.read_txn_resend(spark, source_dir))


def customer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases = saved(_purchases(spark, source_dir))
    scores = rfm.rfm_scores(rfm.customer_rfm(purchases))
    return cube.customer_cube(scores, customers.customer_attributes(purchases), promo.customer_promo_tier(purchases))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_migration(quarterly_segments(spark, source_dir))


# --- income hypothesis tests --------------------------------------------------------


def customer_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.customer_income(_purchases(spark, source_dir))


def _income(spark: SparkSession, source_dir: str) -> DataFrame:
    """The income table, checkpointed: the tests below make several passes over it."""
    return saved(customer_income(spark, source_dir))


def income_quartile_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.income_quartile_groups(_income(spark, source_dir))


def income_quartiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.income_quartiles_approx(_income(spark, source_dir))


def winsorised_monetary(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.winsorised_monetary(_income(spark, source_dir))


def spearman_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.spearman_income(_income(spark, source_dir))


def welch_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.welch_income(income_quartile_groups(spark, source_dir))


def ranksum_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.ranksum_income(income_quartile_groups(spark, source_dir))


def ols_income(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.ols_table(_income(spark, source_dir), "income")


def ols_income_freq(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.ols_table(_income(spark, source_dir), "income_freq")


def ols_model_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.ols_model_summary(_income(spark, source_dir))


def hypothesis_tidy(spark: SparkSession, source_dir: str) -> DataFrame:
    return hypothesis.hypothesis_tidy(_income(spark, source_dir))


# --- whole runs and dashboard tables ------------------------------------------------


def segmentation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.segmentation_run(spark, source_dir, run_dir(spark, "segmentation", source_dir))


def promotion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.promotion_run(spark, source_dir, run_dir(spark, "promotion", source_dir))


def hypothesis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.hypothesis_run(spark, source_dir, run_dir(spark, "hypothesis", source_dir))


def full_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.full_analysis_run(spark, source_dir, _lasting(spark, source_dir, "full_analysis"))


def churn_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.churn_prediction_run(_purchases(spark, source_dir), _lasting(spark, source_dir, "churn_prediction"))


def spend_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.spend_forecast_run(_purchases(spark, source_dir), _lasting(spark, source_dir, "spend_forecast"))


def product_recommendation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # Repeated rows of the log can stay: only the days on which a customer bought a product count.
    log = landing.read_txn_log(spark, source_dir)
    purchases = cleaning.cleaned(log, ["customer_id", "transaction_ts", "product_id", "category"])
    return jobs.product_recommendation_run(purchases, _lasting(spark, source_dir, "product_recommendation"))


def cluster_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.cluster_migration_run(_purchases(spark, source_dir), _lasting(spark, source_dir, "cluster_migration"))


def corrected_segmentation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log, feed = landing.read_txn_log(spark, source_dir), landing.read_txn_resend(spark, source_dir)
    return jobs.corrected_segmentation_run(log, feed, tables_dir(spark, source_dir))


def _lasting(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder of its own among the lasting tables of an input."""
    return os.path.join(tables_dir(spark, source_dir), name)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.dashboard_refresh(spark, source_dir, _lasting(spark, source_dir, "dashboard"))


def dashboard_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.dashboard_totals(spark, source_dir, _lasting(spark, source_dir, "dashboard"))


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    table = jobs.DashboardTables(_purchases(spark, source_dir)).build(name)
    return replace_table(table, _lasting(spark, source_dir, "dashboard"), name)


def mart_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_age_group")


def mart_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_gender")


def mart_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_promotion")


def mart_store_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_store_promotion")


def mart_promo_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_promo_segment")


def mart_rfm_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_rfm_segment")


def mart_segment_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_segment_churn")


def mart_store_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_store_churn")


def mart_age_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_age_churn")


def mart_revenue_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "mart_revenue_labels")


def analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All headline summaries in reading order, from one read of the log."""
    purchases = saved(_purchases(spark, source_dir))
    attributes, tiers = saved(customers.customer_attributes(purchases)), saved(promo.customer_promo_tier(purchases))
    scores = saved(rfm.rfm_scores(rfm.customer_rfm(purchases)))
    flags = scores.select("customer_id", (F.col("recency_days") > churn.FIXED_DAYS).alias("churn_flag"))
    return report.analysis_report(
        {
            "gender_summary": customers.gender_summary(attributes),
            "age_bin_summary": customers.age_bin_summary(attributes),
            "store_revenue": stores.store_revenue(purchases),
            "rfm_segment_summary": rfm.rfm_segment_summary(scores),
            "promo_summary": promo.promo_summary(purchases),
            "promo_tier_summary": promo.promo_tier_summary(tiers),
            "churn_by_segment": churn.churn_by_segment(scores),
            "churn_by_store": churn.churn_breakdown(flags, attributes, "store_location", "Unknown"),
            "churn_by_gender": churn.churn_breakdown(flags, attributes, "gender", "Other/Unknown"),
            "churn_by_age_bin": churn.churn_breakdown(flags, attributes, "age_bin", customers.UNKNOWN_AGE, extra=["bin_order"]),
        }
    )


# --- resend feed --------------------------------------------------------------------


def merge_resend_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    log, feed = landing.read_txn_log(spark, source_dir), landing.read_txn_resend(spark, source_dir)
    return resend.merged_purchases(log, feed, tables_dir(spark, source_dir))


def voided_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return resend.voided_purchases(landing.read_txn_log(spark, source_dir), landing.read_txn_resend(spark, source_dir))


# --- clustering ---------------------------------------------------------------------


def cluster_features(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases = _purchases(spark, source_dir)
    return clustering.cluster_features(rfm.rfm_scores(rfm.customer_rfm(purchases)), promo.customer_promo_tier(purchases))


def cluster_features_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.scale_features(cluster_features(spark, source_dir))


def cluster_run(spark: SparkSession, source_dir: str, **options) -> clustering.ClusterRun:
    """A clustering run over the customers of the log in `source_dir`."""
    return clustering.ClusterRun(spark, cluster_features(spark, source_dir), **options)


def _cluster_run_with_scores(spark: SparkSession, source_dir: str) -> tuple[clustering.ClusterRun, DataFrame]:
    """A clustering run and the scores of the same customers, computed once."""
    purchases = _purchases(spark, source_dir)
    scores = saved(rfm.rfm_scores(rfm.customer_rfm(purchases)))
    return clustering.ClusterRun(spark, clustering.cluster_features(scores, promo.customer_promo_tier(purchases))), scores


def _pandas_frame(spark: SparkSession, pdf, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in pdf.itertuples(index=False)], schema)


def k_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pandas_frame(spark, cluster_run(spark, source_dir).k_curve(), "k int, wss double, silhouette double")


def k_curve_sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pandas_frame(spark, cluster_run(spark, source_dir).k_curve_sampled(), "k int, wss double, silhouette double")


def gap_statistic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pandas_frame(spark, cluster_run(spark, source_dir).gap_statistic(), "k int, log_w double, gap double, se double")


def _decision_frame(spark: SparkSession, d: dict) -> DataFrame:
    return spark.createDataFrame(
        [(d["elbow_k"], d["silhouette_k"], d["gap_k"], d["final_k"], d["message"])],
        "elbow_k int, silhouette_k int, gap_k int, final_k int, message string",
    )


def k_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    return _decision_frame(spark, cluster_run(spark, source_dir).k_decision())


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return cluster_run(spark, source_dir).customer_clusters()


def customer_pca(spark: SparkSession, source_dir: str) -> DataFrame:
    return cluster_run(spark, source_dir).customer_pca()


def pca_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return cluster_run(spark, source_dir).pca_variance()


def cluster_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.cluster_centroids(customer_pca(spark, source_dir))


def named_cluster_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    run, scores = _cluster_run_with_scores(spark, source_dir)
    return clustering.named_cluster_centroids(run.customer_pca(), scores)


def cluster_hulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.cluster_hulls(customer_pca(spark, source_dir))


def cluster_profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.cluster_profile_raw(customer_clusters(spark, source_dir))


def cluster_profile_z(spark: SparkSession, source_dir: str) -> DataFrame:
    run = cluster_run(spark, source_dir)
    return clustering.cluster_profile_z(run.customer_clusters(), run.scaled)


def cluster_majority_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    run, scores = _cluster_run_with_scores(spark, source_dir)
    return clustering.cluster_majority_segment(run.customer_clusters(), scores)


def churn_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    clusters = customer_clusters(spark, source_dir)
    return churn.churn_by_cluster(clusters, rfm.customer_rfm(_purchases(spark, source_dir)))


def clustering_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.clustering_run(spark, source_dir, run_dir(spark, "clustering", source_dir))


# --- streaming ----------------------------------------------------------------------


_LOG_FILES = "txn_log*.parquet"


def stream_ingest_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the ingest stream over log files that landed since the last call, then read the purchase table."""
    base = _lasting(spark, source_dir, "stream_ingest")
    table = os.path.join(base, "purchases")
    live.ingest_purchases(spark, source_dir, table, os.path.join(base, "_checkpoint"), _LOG_FILES)
    return live.read_ingested(spark, table)


def stream_daily_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _lasting(spark, source_dir, "stream_store_day")
    updates = os.path.join(base, "updates")
    live.update_daily_store_revenue(spark, source_dir, updates, os.path.join(base, "_checkpoint"), _LOG_FILES)
    return live.latest_rows(spark, updates, ["store_location", "day"], ["purchases", "revenue"])


def stream_customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _lasting(spark, source_dir, "stream_customer")
    updates = os.path.join(base, "updates")
    live.update_customer_recency(spark, source_dir, updates, os.path.join(base, "_checkpoint"), _LOG_FILES)
    return live.latest_rows(spark, updates, ["customer_id"], ["last_purchase", "purchases", "revenue"])
