"""DuckDB SQL stating what the revenue bridge, the revenue as reported and the customer cube return."""

from tillwise.plans.cleaning_sql import number, purchase_time
from tillwise.plans.customers_sql import ATTRIBUTE_CTES
from tillwise.plans.promo_sql import TIER_CTE
from tillwise.plans.rfm_sql import rfm_body, rfm_ctes

REVENUE_BRIDGE_SQL = f"""WITH {rfm_ctes()},
q AS (SELECT customer_id, CAST(date_trunc('quarter', transaction_ts) AS DATE) AS quarter, coalesce(sum(revenue), 0) AS revenue
      FROM base GROUP BY 1, 2),
f AS (SELECT customer_id, min(quarter) AS first FROM q GROUP BY 1),
x AS (SELECT customer_id, quarter, revenue AS now, 0 AS before, true AS bought, false AS had FROM q
      UNION ALL SELECT customer_id, CAST(quarter + INTERVAL 3 MONTH AS DATE), 0, revenue, false, true FROM q),
s AS (SELECT customer_id, quarter, sum(now) AS now, sum(before) AS before, bool_or(bought) AS bought, bool_or(had) AS had
      FROM x WHERE quarter <= (SELECT max(quarter) FROM q) GROUP BY 1, 2)
SELECT quarter, CASE WHEN bought AND had THEN 'kept' WHEN had THEN 'lost' WHEN quarter = first THEN 'new' ELSE 'returned' END AS customer_group,
  count(*) AS customers, sum(before) AS revenue_before, sum(now) AS revenue_now, sum(now) - sum(before) AS change
FROM s JOIN f ON s.customer_id = f.customer_id GROUP BY 1, 2"""

_REVISION = f"""transaction_id, loaded_at, CAST(date_trunc('month', {purchase_time('transaction_date')}) AS DATE) AS purchase_month,
  {number('quantity_sold')} * {number('unit_price')} AS revenue"""

REVENUE_AS_REPORTED_SQL = f"""WITH c AS (
  SELECT {_REVISION}, 0 AS revision, false AS is_void FROM txn_log UNION SELECT {_REVISION}, revision, is_void FROM txn_resend),
m AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS as_of_month FROM c WHERE loaded_at IS NOT NULL),
k AS (SELECT m.as_of_month, c.*, row_number() OVER (PARTITION BY as_of_month, transaction_id ORDER BY revision DESC) AS place
      FROM m JOIN c ON c.loaded_at < m.as_of_month + INTERVAL 1 MONTH)
SELECT purchase_month, as_of_month, count(*) AS purchases, coalesce(sum(revenue), 0) AS revenue
FROM k WHERE place = 1 AND NOT is_void AND purchase_month IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_CUBE_SQL = f"""WITH {ATTRIBUTE_CTES}, {rfm_body()}, {TIER_CTE}
SELECT a.store_location, a.gender, a.age_bin, s.segment, t.promo_segment, count(*) AS customers,
  count(*) FILTER (WHERE s.recency_days > 90) AS churned, sum(s.monetary) AS revenue
FROM scores s JOIN attributes a ON s.customer_id = a.customer_id JOIN tiers t ON s.customer_id = t.customer_id
GROUP BY CUBE (1, 2, 3, 4, 5) HAVING count(*) > 0"""
