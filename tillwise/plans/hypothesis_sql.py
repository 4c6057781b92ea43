"""DuckDB SQL stating what the income table queries return (p-values are checked in tests)."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE

INCOME_CTES = f"""{PURCHASES_CTE},
base AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL),
inc AS (SELECT customer_id, coalesce(sum(revenue), 0) AS monetary, count(*) AS frequency,
          quantile_cont(customer_income, 0.5) FILTER (WHERE isfinite(customer_income)) AS customer_income
        FROM base GROUP BY customer_id),
income AS (SELECT customer_id, monetary, frequency, customer_income,
             CASE WHEN monetary > -1 THEN ln(1 + monetary) END AS monetary_log
           FROM inc WHERE customer_income IS NOT NULL AND isfinite(customer_income))"""

CUSTOMER_INCOME_SQL = f"WITH {INCOME_CTES} SELECT * FROM income"

INCOME_QUARTILE_GROUPS_SQL = f"""WITH {INCOME_CTES},
q AS (SELECT quantile_cont(customer_income, 0.25) AS q25, quantile_cont(customer_income, 0.75) AS q75 FROM income)
SELECT customer_id, customer_income, monetary, monetary_log,
  CASE WHEN customer_income >= q75 THEN 'High' ELSE 'Low' END AS income_group, q25, q75
FROM income, q WHERE customer_income <= q25 OR customer_income >= q75"""

WINSORISED_MONETARY_SQL = f"""WITH {INCOME_CTES},
q AS (SELECT quantile_cont(monetary, 0.01) AS lo, quantile_cont(monetary, 0.99) AS hi FROM income)
SELECT customer_id, monetary, least(greatest(monetary, lo), hi) AS monetary_w,
  CASE WHEN least(greatest(monetary, lo), hi) > -1 THEN ln(1 + least(greatest(monetary, lo), hi)) END AS monetary_w_log
FROM income, q"""
