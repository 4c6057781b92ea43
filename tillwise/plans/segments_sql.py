"""DuckDB SQL stating what the segment mix and migration queries return."""

from tillwise.plans.cleaning_sql import PURCHASES_CTE, PURCHASES_EXTRA_CTE
from tillwise.plans.rfm_sql import rfm_body

CATEGORY_REVENUE_BY_SEGMENT_SQL = f"""WITH {PURCHASES_EXTRA_CTE},
{rfm_body()},
g AS (SELECT s.segment, coalesce(b.category, 'Unknown') AS category, count(DISTINCT b.customer_id) AS customers,
        count(*) AS purchases, coalesce(sum(b.revenue), 0) AS revenue
      FROM base b JOIN scores s ON b.customer_id = s.customer_id GROUP BY 1, 2)
SELECT segment, category, customers, purchases, revenue,
  round_even(100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY segment), 0), 2) AS pct_of_segment
FROM g"""

# Quarter q (index year * 4 + quarter - 1) is snapshotted with all purchases up to its end;
# recency counts from the first day of the next quarter.
QUARTERLY_CTES = f"""{PURCHASES_CTE},
base AS (SELECT *, year(transaction_ts) * 4 + quarter(transaction_ts) - 1 AS q
         FROM purchases WHERE customer_id IS NOT NULL AND transaction_ts IS NOT NULL),
firsts AS (SELECT customer_id, min(q) AS first_q FROM base GROUP BY 1),
grid AS (SELECT f.customer_id, g.q FROM firsts f,
         LATERAL (SELECT unnest(generate_series(f.first_q, (SELECT max(q) FROM base))) AS q) g),
snap AS (
  SELECT g.customer_id, g.q AS quarter_index,
    CAST(date_diff('day', max(CAST(b.transaction_ts AS DATE)),
      make_date(CAST(g.q // 4 AS INTEGER), 1, 1) + to_months(CAST((g.q % 4 + 1) * 3 AS INTEGER))) AS INTEGER) AS recency_days,
    count(*) AS frequency, coalesce(sum(b.revenue), 0) AS monetary
  FROM grid g JOIN base b ON b.customer_id = g.customer_id AND b.q <= g.q
  GROUP BY 1, 2),
tiles AS (SELECT *, 6 - ntile(5) OVER (PARTITION BY quarter_index ORDER BY recency_days, customer_id) AS r_score,
    ntile(5) OVER (PARTITION BY quarter_index ORDER BY frequency, customer_id) AS f_score,
    ntile(5) OVER (PARTITION BY quarter_index ORDER BY monetary, customer_id) AS m_score FROM snap),
quarterly AS (SELECT customer_id, quarter_index,
    CAST(quarter_index // 4 AS VARCHAR) || '-Q' || CAST(quarter_index % 4 + 1 AS VARCHAR) AS quarter,
    recency_days, frequency, monetary,
    CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Loyal'
         WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'New Customers'
         WHEN r_score = 3 AND f_score >= 3 AND m_score >= 3 THEN 'Promising'
         WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
         ELSE 'Mixed' END AS segment FROM tiles)"""

QUARTERLY_SEGMENTS_SQL = f"WITH {QUARTERLY_CTES} SELECT * FROM quarterly"

SEGMENT_MIGRATION_SQL = f"""WITH {QUARTERLY_CTES},
moves AS (SELECT quarter_index, quarter,
    coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY quarter_index), 'First purchase') AS from_segment,
    segment AS to_segment FROM quarterly),
g AS (SELECT quarter_index, quarter, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL)
SELECT quarter, quarter_index, from_segment, to_segment, customers,
  round_even(100.0 * customers / sum(customers) OVER (PARTITION BY quarter_index, from_segment), 2) AS pct_of_from
FROM g"""

PURCHASE_INTERVAL_BY_SEGMENT_SQL = f"""WITH {PURCHASES_CTE},
{rfm_body()},
days AS (SELECT customer_id, min(CAST(transaction_ts AS DATE)) AS first_day, max(CAST(transaction_ts AS DATE)) AS last_day,
           count(DISTINCT CAST(transaction_ts AS DATE)) AS n_days FROM base GROUP BY 1),
c AS (SELECT s.segment,
        CASE WHEN d.n_days >= 2 THEN date_diff('day', d.first_day, d.last_day) / (d.n_days - 1) END AS gap_days
      FROM scores s JOIN days d ON s.customer_id = d.customer_id)
SELECT segment, count(*) AS customers, count(gap_days) AS repeat_customers,
  round_even(100.0 * count(gap_days) / count(*), 2) AS pct_repeat,
  round_even(avg(gap_days), 2) AS mean_days_between
FROM c GROUP BY 1"""
