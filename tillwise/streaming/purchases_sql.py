"""DuckDB SQL stating what the streaming tables hold once every landed file is processed."""

from tillwise.plans.cleaning_sql import CLEAN_PURCHASES_SQL, PURCHASES_CTE

INGESTED_PURCHASES_SQL = CLEAN_PURCHASES_SQL

DAILY_STORE_REVENUE_SQL = f"""WITH {PURCHASES_CTE}
SELECT coalesce(store_location, 'Unknown') AS store_location, CAST(transaction_ts AS DATE) AS day,
  count(*) AS purchases, coalesce(sum(revenue), 0) AS revenue
FROM purchases WHERE transaction_ts IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_RECENCY_SQL = f"""WITH {PURCHASES_CTE}
SELECT customer_id, max(CAST(transaction_ts AS DATE)) AS last_purchase, count(*) AS purchases,
  coalesce(sum(revenue), 0) AS revenue
FROM purchases WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY 1"""
