"""DuckDB SQL stating what the RFM queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE


def rfm_body(positive_only: bool = False) -> str:
    """CTEs from `purchases` to `rfm` (customer table) and `scores`."""
    extra = " AND revenue > 0" if positive_only else ""
    return f"""base AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL{extra}),
per AS (SELECT customer_id, max(CAST(transaction_ts AS DATE)) AS last_purchase, count(*) AS frequency,
          coalesce(sum(revenue), 0) AS monetary FROM base GROUP BY customer_id),
rfm AS (SELECT customer_id, last_purchase,
          CAST(date_diff('day', last_purchase, (SELECT max(last_purchase) FROM per) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
          frequency, monetary FROM per),
tiles AS (SELECT *, 6 - ntile(5) OVER (ORDER BY recency_days, customer_id) AS r_score,
          ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
          ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score FROM rfm),
scores AS (SELECT customer_id, recency_days, frequency, monetary,
          CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
          CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
          CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
          CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Loyal'
               WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'New Customers'
               WHEN r_score = 3 AND f_score >= 3 AND m_score >= 3 THEN 'Promising'
               WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
               ELSE 'Mixed' END AS segment FROM tiles)"""


def rfm_ctes(positive_only: bool = False) -> str:
    return f"{PURCHASES_CTE},\n{rfm_body(positive_only)}"


RFM_CTES = rfm_ctes()

CUSTOMER_RFM_SQL = f"WITH {RFM_CTES} SELECT * FROM rfm"

RFM_SCORES_SQL = f"WITH {RFM_CTES} SELECT * FROM scores"

RFM_SCORES_POSITIVE_ONLY_SQL = f"WITH {rfm_ctes(True)} SELECT * FROM scores"

RFM_SEGMENT_SUMMARY_SQL = f"""WITH {RFM_CTES},
g AS (SELECT segment, count(*) AS n_customers FROM scores GROUP BY 1)
SELECT segment, n_customers, round_even(100.0 * n_customers / sum(n_customers) OVER (), 2) AS pct_customers FROM g"""
