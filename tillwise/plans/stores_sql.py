"""DuckDB SQL stating what the store queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE, store

STORE_REVENUE_SQL = f"""WITH {PURCHASES_CTE},
s AS (SELECT coalesce(store_location, 'Unknown') AS store_location, coalesce(sum(revenue), 0) AS total_revenue
      FROM purchases GROUP BY 1)
SELECT store_location, total_revenue,
  CASE WHEN sum(total_revenue) OVER () = 0 THEN NULL
       ELSE round_even(100 * total_revenue / sum(total_revenue) OVER (), 2) END AS pct_of_total
FROM s"""

STORE_LIST_CHECK_SQL = f"""WITH p AS (SELECT DISTINCT transaction_id, store_id, {store('store_location')} AS store_location FROM txn_log),
g AS (SELECT store_id, store_location, count(*) AS purchases FROM p GROUP BY ALL)
SELECT g.store_id, g.store_location, g.purchases, r.store_id IS NOT NULL AS known_id,
  coalesce(g.store_location = r.store_location, false) AS name_matches
FROM g LEFT JOIN store_ref r ON g.store_id = r.store_id"""

STORE_REGION_REVENUE_SQL = f"""WITH {PURCHASES_CTE}
SELECT coalesce(r.region, 'Unknown') AS region, count(*) AS purchases, count(DISTINCT p.customer_id) AS customers,
  coalesce(sum(p.revenue), 0) AS total_revenue
FROM purchases p LEFT JOIN store_ref r ON p.store_location = r.store_location
GROUP BY 1"""
