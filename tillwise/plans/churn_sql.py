"""DuckDB SQL stating what the churn queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_EXTRA_CTE
from tillwise.plans.customers_sql import ATTRIBUTE_CTES, LOYALTY_CTE
from tillwise.plans.promo_sql import TIER_CTE
from tillwise.plans.rfm_sql import RFM_CTES, rfm_body

_MEAN = "(SELECT avg(recency_days) FROM rfm)"

CHURN_FLAGS_SQL = f"""WITH {RFM_CTES}
SELECT customer_id, last_purchase, recency_days, recency_days > 90 AS churn_flag,
  CAST(greatest(recency_days - 90, 0) AS DOUBLE) AS days_over_churn,
  CAST(last_purchase + INTERVAL 90 DAY AS DATE) AS est_churn_date FROM rfm"""

CHURN_FLAGS_MEAN_SQL = f"""WITH {RFM_CTES}, t AS (SELECT {_MEAN} AS threshold)
SELECT customer_id, last_purchase, recency_days, t.threshold, recency_days > t.threshold AS churn_flag,
  greatest(recency_days - t.threshold, 0) AS days_over_churn,
  CAST(last_purchase + to_days(CAST(floor(t.threshold) AS INTEGER)) AS DATE) AS est_churn_date
FROM rfm, t"""

CHURN_OVERALL_SQL = f"""WITH {RFM_CTES}, t AS (SELECT {_MEAN} AS m)
SELECT 'fixed_90' AS rule, 90.0 AS threshold, count(*) AS customers, count(*) FILTER (WHERE recency_days > 90) AS churned,
  100.0 * count(*) FILTER (WHERE recency_days > 90) / count(*) AS churn_pct FROM rfm
UNION ALL
SELECT 'mean', (SELECT m FROM t), count(*), count(*) FILTER (WHERE recency_days > (SELECT m FROM t)),
  100.0 * count(*) FILTER (WHERE recency_days > (SELECT m FROM t)) / count(*) FROM rfm"""

CHURN_BY_SEGMENT_SQL = f"""WITH {RFM_CTES}, t AS (SELECT {_MEAN} AS m),
g AS (SELECT segment, count(*) AS n, count(*) FILTER (WHERE recency_days > 90) AS c_fixed,
        count(*) FILTER (WHERE recency_days > (SELECT m FROM t)) AS c_mean FROM scores GROUP BY segment)
SELECT 'fixed_90' AS rule, segment, n, c_fixed AS churned, round_even(100.0 * c_fixed / n, 2) AS churn_pct FROM g
UNION ALL
SELECT 'mean', segment, n, c_mean, round_even(100.0 * c_mean / n, 2) FROM g"""


def _breakdown(key: str, default: str, source: str, extra: str = "") -> str:
    cols = f"{key}{', ' + extra if extra else ''}"
    return f""",
f AS (SELECT r.customer_id, r.recency_days > 90 AS churn_flag, coalesce(a.{key}, '{default}') AS {key}{', a.' + extra if extra else ''}
      FROM rfm r LEFT JOIN {source} a ON r.customer_id = a.customer_id),
g AS (SELECT {cols}, count(*) AS n, count(*) FILTER (WHERE churn_flag) AS churned FROM f GROUP BY ALL)
SELECT {cols}, n, churned, 100.0 * churned / n AS churn_rate,
  100.0 * churned / nullif(sum(churned) OVER (), 0) AS churn_pct FROM g"""


_ATTR = ATTRIBUTE_CTES + ",\n" + rfm_body()

CHURN_BY_STORE_SQL = f"WITH {_ATTR}" + _breakdown("store_location", "Unknown", "attributes")
CHURN_BY_GENDER_SQL = f"WITH {_ATTR}" + _breakdown("gender", "Other/Unknown", "attributes")
CHURN_BY_AGE_BIN_SQL = f"WITH {_ATTR}" + _breakdown("age_bin", "Unknown age", "attributes", "bin_order")
CHURN_BY_PROMO_TIER_SQL = f"WITH {RFM_CTES}, {TIER_CTE}" + _breakdown("promo_segment", "", "tiers")
CHURN_BY_LOYALTY_LEVEL_SQL = f"WITH {PURCHASES_EXTRA_CTE},\n{rfm_body()},\n{LOYALTY_CTE}" + _breakdown(
    "loyalty_level", "Unknown", "loyalty", "level_order"
)
