"""DuckDB SQL stating what the cohort, uplift, affinity and correction queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE, number, purchase_time
from tillwise.plans.rfm_sql import rfm_body, rfm_ctes

COHORT_RETENTION_SQL = f"""WITH {rfm_ctes()},
m AS (SELECT customer_id, CAST(date_trunc('month', transaction_ts) AS DATE) AS month, revenue FROM base),
d AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM d GROUP BY 1)
SELECT d.cohort_month, CAST(date_diff('month', d.cohort_month, d.month) AS INTEGER) AS months_since, cohort_size,
  count(DISTINCT customer_id) AS active, 100.0 * count(DISTINCT customer_id) / cohort_size AS retention_pct,
  coalesce(sum(revenue), 0) AS revenue
FROM d JOIN s ON d.cohort_month = s.cohort_month GROUP BY 1, 2, 3"""

PROMOTION_UPLIFT_SQL = f"""WITH {rfm_ctes()},
m AS (SELECT customer_id, promotion_type, avg(revenue) AS mean FROM base WHERE revenue IS NOT NULL GROUP BY 1, 2),
d AS (SELECT o.customer_id, o.promotion_type, o.mean - n.mean AS difference FROM m o JOIN m n ON o.customer_id = n.customer_id
      WHERE o.promotion_type IN ('BOGO', 'Percentage Discount') AND n.promotion_type = 'None')
SELECT segment, promotion_type, count(*) AS customers, avg(difference) AS mean_difference,
  stddev_samp(difference) / sqrt(count(*)) AS std_error
FROM d JOIN scores s ON d.customer_id = s.customer_id GROUP BY 1, 2"""

PRODUCT_AFFINITY_SQL = """WITH b AS (
  SELECT DISTINCT customer_id, product_id FROM txn_log WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS customers FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, a.customers AS customers_a, z.customers AS customers_b, customers_both,
  customers_both * CAST(n AS DOUBLE) / (CAST(a.customers AS DOUBLE) * z.customers) AS lift
FROM p JOIN c a ON a.product_id = product_a JOIN c z ON z.product_id = product_b, n WHERE 100 * customers_both >= n"""

# Scores of either side under names of their own.
_SIDE = "SELECT customer_id, monetary, segment, recency_days > 90 AS churn FROM ({ctes} SELECT * FROM scores)"

_CORRECTED = f"""purchases AS (
  SELECT customer_id, {purchase_time('transaction_date')} AS transaction_ts, {number('quantity_sold')} * {number('unit_price')} AS revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY revision DESC) AS place FROM (
    SELECT transaction_id, customer_id, transaction_date, quantity_sold, unit_price, 0 AS revision, false AS is_void FROM txn_log
    UNION ALL
    SELECT transaction_id, customer_id, transaction_date, quantity_sold, unit_price, revision, is_void FROM txn_resend))
  WHERE place = 1 AND NOT is_void)"""

CORRECTED_SEGMENTATION_SQL = f"""WITH x AS ({_SIDE.format(ctes=f'WITH {PURCHASES_CTE}, {rfm_body()}')}),
y AS ({_SIDE.format(ctes=f'WITH {_CORRECTED}, {rfm_body()}')})
SELECT coalesce(x.customer_id, y.customer_id) AS customer_id, x.monetary AS monetary_before, y.monetary AS monetary_after,
  x.segment AS segment_before, y.segment AS segment_after, x.churn AS churn_before, y.churn AS churn_after,
  x.segment IS DISTINCT FROM y.segment OR x.churn IS DISTINCT FROM y.churn AS changed
FROM x FULL JOIN y ON x.customer_id = y.customer_id"""
