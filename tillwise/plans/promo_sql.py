"""DuckDB SQL stating what the promotion queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE
from tillwise.plans.rfm_sql import RFM_CTES

# Revenue summed exactly at six decimals, as a double.
MONEY_TOTAL = "CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 6))), 0) AS DOUBLE)"

PROMO_SUMMARY_SQL = f"""WITH {PURCHASES_CTE},
g AS (SELECT promotion_type, count(*) AS txns, {MONEY_TOTAL} AS total_revenue FROM purchases GROUP BY 1)
SELECT promotion_type, txns, total_revenue,
  round_even(100.0 * txns / sum(txns) OVER (), 2) AS pct_txns,
  round_even(100.0 * total_revenue / nullif(sum(total_revenue) OVER (), 0), 2) AS pct_revenue FROM g"""

PROMO_BY_STORE_SQL = f"""WITH {PURCHASES_CTE},
g AS (SELECT coalesce(store_location, 'Unknown') AS store_location, promotion_type, count(*) AS txns,
        {MONEY_TOTAL} AS total_revenue FROM purchases GROUP BY 1, 2)
SELECT store_location, promotion_type, txns, total_revenue,
  round_even(100.0 * txns / sum(txns) OVER (PARTITION BY store_location), 2) AS pct_txns_in_store,
  round_even(100.0 * total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY store_location), 0), 2) AS pct_revenue_in_store
FROM g"""

# CTE: per customer promotion share and tier.
TIER_CTE = """tiers AS (
  SELECT customer_id, total_txn, promo_txn, promo_txn / total_txn AS promo_txn_rate,
    CASE WHEN promo_txn / total_txn >= 0.60 THEN 'Heavy Promotion User'
         WHEN promo_txn / total_txn >= 0.20 THEN 'Medium Promotion User'
         ELSE 'Light Promotion User' END AS promo_segment
  FROM (SELECT customer_id, count(*) AS total_txn,
          CAST(count(*) FILTER (WHERE promotion_type IN ('BOGO', 'Percentage Discount')) AS BIGINT) AS promo_txn
        FROM purchases GROUP BY customer_id))"""

CUSTOMER_PROMO_TIER_SQL = f"WITH {PURCHASES_CTE}, {TIER_CTE} SELECT * FROM tiers"

PROMO_TIER_SUMMARY_SQL = f"""WITH {PURCHASES_CTE}, {TIER_CTE},
g AS (SELECT promo_segment, count(*) AS n_customers FROM tiers GROUP BY 1)
SELECT promo_segment, n_customers, round_even(100.0 * n_customers / sum(n_customers) OVER (), 2) AS pct_customers FROM g"""

PROMO_TERTILE_TIERS_SQL = f"""WITH {PURCHASES_CTE}, {TIER_CTE},
t AS (SELECT customer_id, promo_txn_rate,
        CAST(ntile(3) OVER (ORDER BY promo_txn_rate, customer_id NULLS FIRST) AS INTEGER) AS tertile FROM tiers)
SELECT customer_id, promo_txn_rate, tertile,
  CASE tertile WHEN 1 THEN 'Light' WHEN 2 THEN 'Medium' ELSE 'Heavy' END AS tier FROM t"""

SEGMENT_PROMO_CROSSTAB_SQL = f"""WITH {RFM_CTES}, {TIER_CTE},
g AS (SELECT s.segment, t.promo_segment, count(*) AS n_customers, sum(s.monetary) AS monetary
      FROM scores s JOIN tiers t ON s.customer_id = t.customer_id GROUP BY 1, 2)
SELECT segment, promo_segment, n_customers, monetary,
  100.0 * n_customers / sum(n_customers) OVER (PARTITION BY segment) AS pct_of_segment FROM g"""
