"""DuckDB SQL stating what the customer queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE


def _mode_cte(name: str, col: str) -> str:
    """Most frequent non-null value per customer, ties to the smallest."""
    return f"""{name} AS (
  SELECT customer_id, {col} FROM (
    SELECT customer_id, {col}, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {col}) AS rn
    FROM purchases WHERE {col} IS NOT NULL GROUP BY customer_id, {col}) WHERE rn = 1)"""


LAST_AGE_CTE = """last_age AS (
  SELECT customer_id, customer_age AS age FROM (
    SELECT customer_id, customer_age, row_number() OVER (PARTITION BY customer_id
      ORDER BY transaction_ts IS NULL DESC, transaction_ts DESC, transaction_id DESC) AS rn
    FROM purchases WHERE customer_age IS NOT NULL) WHERE rn = 1)"""

# CTE: one row per customer (null id included) with gender, age and purchases.
PROFILE_CTES = f"""{PURCHASES_CTE},
{_mode_cte('modal_gender', 'gender')},
{LAST_AGE_CTE},
ids AS (SELECT customer_id, count(*) AS purchases FROM purchases GROUP BY customer_id),
profile AS (
  SELECT i.customer_id, g.gender, a.age, i.purchases FROM ids i
  LEFT JOIN modal_gender g ON i.customer_id IS NOT DISTINCT FROM g.customer_id
  LEFT JOIN last_age a ON i.customer_id IS NOT DISTINCT FROM a.customer_id)"""

CUSTOMER_PROFILE_SQL = f"WITH {PROFILE_CTES} SELECT * FROM profile"

ATTRIBUTE_CTES = f"""{PROFILE_CTES},
{_mode_cte('modal_store', 'store_location')},
dec AS (
  SELECT p.customer_id, coalesce(p.gender, 'Other/Unknown') AS gender, p.age,
    CASE WHEN p.age >= 0 THEN CAST(floor(p.age / 10) AS INTEGER) END AS d,
    coalesce(s.store_location, 'Unknown') AS store_location
  FROM profile p LEFT JOIN modal_store s ON p.customer_id IS NOT DISTINCT FROM s.customer_id),
attributes AS (
  SELECT customer_id, gender, age,
    CASE WHEN d IS NULL THEN 'Unknown age' ELSE CAST(d * 10 AS VARCHAR) || '–' || CAST(d * 10 + 9 AS VARCHAR) END AS age_bin,
    CAST(CASE WHEN d IS NULL THEN coalesce((SELECT max(d) FROM dec), -1) + 1 ELSE d END AS INTEGER) AS bin_order,
    store_location
  FROM dec)"""

CUSTOMER_ATTRIBUTES_SQL = f"WITH {ATTRIBUTE_CTES} SELECT * FROM attributes"

GENDER_SUMMARY_SQL = f"""WITH {PROFILE_CTES},
g AS (SELECT coalesce(gender, 'Other/Unknown') AS gender, count(*) AS n_customers FROM profile GROUP BY 1)
SELECT gender, n_customers, round_even(100.0 * n_customers / sum(n_customers) OVER (), 2) AS pct_customers FROM g"""

AGE_BIN_SUMMARY_SQL = f"""WITH {ATTRIBUTE_CTES},
g AS (SELECT age_bin, bin_order, count(*) AS n_customers FROM attributes GROUP BY 1, 2)
SELECT age_bin, bin_order, n_customers, round_even(100.0 * n_customers / sum(n_customers) OVER (), 2) AS pct_customers FROM g"""

# CTE over `purchases` with the loyalty level: each customer's level at the latest purchase
# that records one, Unknown when none does, and its order (Bronze 1 .. Platinum 4, else 5).
LOYALTY_CTE = """last_level AS (
  SELECT customer_id, loyalty_level FROM (
    SELECT customer_id, loyalty_level, row_number() OVER (PARTITION BY customer_id
      ORDER BY transaction_ts IS NULL DESC, transaction_ts DESC, transaction_id DESC) AS rn
    FROM purchases WHERE loyalty_level IS NOT NULL) WHERE rn = 1),
loyalty AS (
  SELECT i.customer_id, coalesce(l.loyalty_level, 'Unknown') AS loyalty_level,
    CASE coalesce(l.loyalty_level, 'Unknown') WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Gold' THEN 3
      WHEN 'Platinum' THEN 4 ELSE 5 END AS level_order
  FROM (SELECT DISTINCT customer_id FROM purchases) i
  LEFT JOIN last_level l ON i.customer_id IS NOT DISTINCT FROM l.customer_id)"""
