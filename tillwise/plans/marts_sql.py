"""DuckDB SQL stating what the dashboard tables hold."""

from tillwise.plans import churn_sql, customers_sql, promo_sql, rfm_sql


def _wrap(sql: str, select: str) -> str:
    return f"SELECT {select} FROM ({sql})"


MART_AGE_GROUP_SQL = _wrap(
    customers_sql.AGE_BIN_SUMMARY_SQL,
    "age_bin AS age_bin_descriptive, n_customers AS age_bin_customers_number, pct_customers AS age_bin_customers_pct, bin_order",
)
MART_GENDER_SQL = _wrap(
    customers_sql.GENDER_SUMMARY_SQL,
    "gender AS gender_descriptive, n_customers AS gender_customers_number, pct_customers AS gender_customers_pct, "
    "CAST(sum(n_customers) OVER () AS BIGINT) AS total_customers",
)
MART_PROMOTION_SQL = _wrap(
    promo_sql.PROMO_SUMMARY_SQL,
    "promotion_type, txns AS total_transactions, CAST(round_even(total_revenue, 0) AS BIGINT) AS total_revenue, "
    "pct_txns AS total_transactions_pct, pct_revenue AS total_revenue_pct",
)
MART_STORE_PROMOTION_SQL = _wrap(
    promo_sql.PROMO_BY_STORE_SQL,
    "store_location, promotion_type, txns AS total_transactions, CAST(round_even(total_revenue, 0) AS BIGINT) AS total_revenue, "
    "pct_txns_in_store AS total_transactions_pct, pct_revenue_in_store AS total_revenue_pct",
)
MART_PROMO_SEGMENT_SQL = _wrap(
    promo_sql.PROMO_TIER_SUMMARY_SQL,
    "promo_segment AS promotion_segmentation, n_customers AS promotion_number_of_customers, pct_customers AS promotion_customers_pct",
)
MART_RFM_SEGMENT_SQL = _wrap(
    rfm_sql.RFM_SEGMENT_SUMMARY_SQL,
    "segment AS rfm_segmentation, n_customers AS rfm_number_of_customers, pct_customers AS rfm_customers_pct, "
    "CAST(sum(n_customers) OVER () AS BIGINT) AS total_customers",
)
MART_SEGMENT_CHURN_SQL = (
    _wrap(
        churn_sql.CHURN_BY_SEGMENT_SQL,
        "segment AS rfm_churn_segmentation, n AS number_of_customers, churned, churn_pct",
    )
    + " WHERE rule = 'fixed_90'"
)
MART_STORE_CHURN_SQL = _wrap(
    churn_sql.CHURN_BY_STORE_SQL,
    "store_location, n AS number_of_customers, churned, round_even(churn_rate, 2) AS churn_pct, "
    "round_even(churn_pct, 2) AS total_churn_pct",
)
MART_AGE_CHURN_SQL = _wrap(
    churn_sql.CHURN_BY_AGE_BIN_SQL,
    "age_bin, bin_order, n AS number_of_customers, churned, round_even(churn_rate, 2) AS churn_pct, "
    "round_even(churn_pct, 2) AS total_churn_pct",
)
