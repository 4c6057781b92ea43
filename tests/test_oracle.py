"""Each query against DuckDB SQL that states its result, on the sf0.01 tables."""

import os

import pytest

from tests.compare import assert_same_rows, duckdb_frame
from tillwise import api
from tillwise.streaming import purchases_sql
from tillwise.plans import (
    churn_sql,
    cleaning_sql,
    customers_sql,
    hypothesis_sql,
    marts_sql,
    promo_sql,
    retention_sql,
    revenue_sql,
    rfm_sql,
    segments_sql,
    stores_sql,
)

CASES = [
    ("clean_purchases", cleaning_sql.CLEAN_PURCHASES_SQL, ["transaction_id"]),
    ("normalise_gender", cleaning_sql.NORMALISE_GENDER_SQL, ["transaction_id"]),
    ("normalise_promotion_type", cleaning_sql.NORMALISE_PROMOTION_TYPE_SQL, ["transaction_id"]),
    ("normalise_store_location", cleaning_sql.NORMALISE_STORE_LOCATION_SQL, ["transaction_id"]),
    ("parse_purchase_time", cleaning_sql.PARSE_PURCHASE_TIME_SQL, ["transaction_id"]),
    ("purchase_amounts", cleaning_sql.PURCHASE_AMOUNTS_SQL, ["transaction_id"]),
    ("quarantined_purchases", cleaning_sql.QUARANTINED_PURCHASES_SQL, ["transaction_id"]),
    ("load_validation_report", cleaning_sql.LOAD_VALIDATION_REPORT_SQL, ["column_name"]),
    ("load_audit_by_file", cleaning_sql.LOAD_AUDIT_BY_FILE_SQL, ["source_file"]),
    ("store_revenue", stores_sql.STORE_REVENUE_SQL, ["store_location"]),
    ("store_list_check", stores_sql.STORE_LIST_CHECK_SQL, ["store_id", "store_location"]),
    ("store_region_revenue", stores_sql.STORE_REGION_REVENUE_SQL, ["region"]),
    ("customer_profile", customers_sql.CUSTOMER_PROFILE_SQL, ["customer_id"]),
    ("customer_attributes", customers_sql.CUSTOMER_ATTRIBUTES_SQL, ["customer_id"]),
    ("gender_summary", customers_sql.GENDER_SUMMARY_SQL, ["gender"]),
    ("age_bin_summary", customers_sql.AGE_BIN_SUMMARY_SQL, ["age_bin"]),
    ("customer_rfm", rfm_sql.CUSTOMER_RFM_SQL, ["customer_id"]),
    ("rfm_scores", rfm_sql.RFM_SCORES_SQL, ["customer_id"]),
    ("rfm_scores_positive_only", rfm_sql.RFM_SCORES_POSITIVE_ONLY_SQL, ["customer_id"]),
    ("rfm_segment_summary", rfm_sql.RFM_SEGMENT_SUMMARY_SQL, ["segment"]),
    ("promo_summary", promo_sql.PROMO_SUMMARY_SQL, ["promotion_type"]),
    ("promo_by_store", promo_sql.PROMO_BY_STORE_SQL, ["store_location", "promotion_type"]),
    ("customer_promo_tier", promo_sql.CUSTOMER_PROMO_TIER_SQL, ["customer_id"]),
    ("promo_tier_summary", promo_sql.PROMO_TIER_SUMMARY_SQL, ["promo_segment"]),
    ("promo_tertile_tiers", promo_sql.PROMO_TERTILE_TIERS_SQL, ["customer_id"]),
    ("segment_promo_crosstab", promo_sql.SEGMENT_PROMO_CROSSTAB_SQL, ["segment", "promo_segment"]),
    ("churn_flags", churn_sql.CHURN_FLAGS_SQL, ["customer_id"]),
    ("churn_flags_mean", churn_sql.CHURN_FLAGS_MEAN_SQL, ["customer_id"]),
    ("churn_overall", churn_sql.CHURN_OVERALL_SQL, ["rule"]),
    ("churn_by_segment", churn_sql.CHURN_BY_SEGMENT_SQL, ["rule", "segment"]),
    ("churn_by_store", churn_sql.CHURN_BY_STORE_SQL, ["store_location"]),
    ("churn_by_gender", churn_sql.CHURN_BY_GENDER_SQL, ["gender"]),
    ("churn_by_age_bin", churn_sql.CHURN_BY_AGE_BIN_SQL, ["age_bin"]),
    ("churn_by_promo_tier", churn_sql.CHURN_BY_PROMO_TIER_SQL, ["promo_segment"]),
    ("churn_by_loyalty_level", churn_sql.CHURN_BY_LOYALTY_LEVEL_SQL, ["loyalty_level"]),
    ("category_revenue_by_segment", segments_sql.CATEGORY_REVENUE_BY_SEGMENT_SQL, ["segment", "category"]),
    ("purchase_interval_by_segment", segments_sql.PURCHASE_INTERVAL_BY_SEGMENT_SQL, ["segment"]),
    ("quarterly_segments", segments_sql.QUARTERLY_SEGMENTS_SQL, ["customer_id", "quarter_index"]),
    ("segment_migration", segments_sql.SEGMENT_MIGRATION_SQL, ["quarter_index", "from_segment", "to_segment"]),
    ("cohort_retention", retention_sql.COHORT_RETENTION_SQL, ["cohort_month", "months_since"]),
    ("promotion_uplift_by_segment", retention_sql.PROMOTION_UPLIFT_SQL, ["segment", "promotion_type"]),
    ("product_affinity", retention_sql.PRODUCT_AFFINITY_SQL, ["product_a", "product_b"]),
    ("corrected_segmentation_job", retention_sql.CORRECTED_SEGMENTATION_SQL, ["customer_id"]),
    ("revenue_bridge", revenue_sql.REVENUE_BRIDGE_SQL, ["quarter", "customer_group"]),
    ("revenue_as_reported", revenue_sql.REVENUE_AS_REPORTED_SQL, ["purchase_month", "as_of_month"]),
    ("customer_cube", revenue_sql.CUSTOMER_CUBE_SQL, ["store_location", "gender", "age_bin", "segment", "promo_segment"]),
    ("customer_income", hypothesis_sql.CUSTOMER_INCOME_SQL, ["customer_id"]),
    ("income_quartile_groups", hypothesis_sql.INCOME_QUARTILE_GROUPS_SQL, ["customer_id"]),
    ("winsorised_monetary", hypothesis_sql.WINSORISED_MONETARY_SQL, ["customer_id"]),
    ("mart_age_group", marts_sql.MART_AGE_GROUP_SQL, ["age_bin_descriptive"]),
    ("mart_gender", marts_sql.MART_GENDER_SQL, ["gender_descriptive"]),
    ("mart_promotion", marts_sql.MART_PROMOTION_SQL, ["promotion_type"]),
    ("mart_store_promotion", marts_sql.MART_STORE_PROMOTION_SQL, ["store_location", "promotion_type"]),
    ("mart_promo_segment", marts_sql.MART_PROMO_SEGMENT_SQL, ["promotion_segmentation"]),
    ("mart_rfm_segment", marts_sql.MART_RFM_SEGMENT_SQL, ["rfm_segmentation"]),
    ("mart_segment_churn", marts_sql.MART_SEGMENT_CHURN_SQL, ["rfm_churn_segmentation"]),
    ("mart_store_churn", marts_sql.MART_STORE_CHURN_SQL, ["store_location"]),
    ("mart_age_churn", marts_sql.MART_AGE_CHURN_SQL, ["age_bin"]),
    ("stream_ingest_purchases", purchases_sql.INGESTED_PURCHASES_SQL, ["transaction_id"]),
    ("stream_daily_store_revenue", purchases_sql.DAILY_STORE_REVENUE_SQL, ["store_location", "day"]),
    ("stream_customer_recency", purchases_sql.CUSTOMER_RECENCY_SQL, ["customer_id"]),
]

SCALES = os.environ.get("TILLWISE_ORACLE_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_dir, scale, name, sql, keys):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {folder}")
    got = [r.asDict() for r in getattr(api, name)(spark, folder).collect()]
    assert_same_rows(got, duckdb_frame(folder, sql), keys)
