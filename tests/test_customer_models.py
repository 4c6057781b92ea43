"""Churn probabilities, product pairs, promotion uplift and the report on small made-up logs."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import log_frame
from tillwise import api
from tillwise.plans import affinity, churn_model, cleaning, retention, rfm


def shopping(seed=3, customers=300):
    """Customers who buy every few days until they stop for good, over one year from January 2024."""
    rng, rows = np.random.default_rng(seed), []
    for c in range(customers):
        gap, stop, day = rng.choice([5, 20, 45]), rng.integers(100, 500), rng.integers(0, 60)
        while day < min(stop, 365):
            date = dt.date(2024, 1, 1) + dt.timedelta(days=int(day))
            rows.append({"transaction_id": len(rows), "customer_id": c, "transaction_date": date.isoformat()})
            day += 1 + rng.poisson(gap)
    return rows


def test_later_purchases_change_no_probability(spark):
    rows = shopping()
    newest = max(r["transaction_date"] for r in rows)
    cut = (dt.date.fromisoformat(newest) - dt.timedelta(days=89)).isoformat()
    # Only the newest purchase is left of the tested period.
    earlier = [r for r in rows if r["transaction_date"] < cut or r["transaction_date"] == newest]
    found = []
    for log in (rows, earlier):
        tested, today = churn_model.churn_predictions(cleaning.clean_purchases(log_frame(spark, log)))
        found.append({r.customer_id: r for r in tested.collect()})
        assert today.count() == len({r["customer_id"] for r in log})
    first, second = found
    assert set(first) == set(second) == {r["customer_id"] for r in rows if r["transaction_date"] < cut}
    for c, r in first.items():
        own = [x["transaction_date"] for x in rows if x["customer_id"] == c]
        assert r.churn_probability == pytest.approx(second[c].churn_probability, abs=1e-9)
        assert r.churned == (max(own) < cut)
        assert r.days_since_last == (dt.date.fromisoformat(cut) - dt.date.fromisoformat(max(d for d in own if d < cut))).days
    # Frequent buyers who pause have left sooner than rare ones.
    frame = spark.createDataFrame(list(first.values()))
    assert churn_model.ranking_quality(frame, "churn_probability") > churn_model.ranking_quality(frame, "days_since_last")


def test_churn_without_two_outcomes(spark):
    for rows in ([], [{"transaction_id": 1}], [{"transaction_id": i, "transaction_date": f"{i}/1/2024"} for i in range(1, 13)]):
        tested, today = churn_model.churn_predictions(cleaning.clean_purchases(log_frame(spark, rows)))
        assert all(0 <= r.churn_probability <= 1 for r in tested.collect() + today.collect())
        assert churn_model.ranking_quality(tested, "churn_probability") is None


def test_ranking_quality_counts_pairs(spark):
    rng = np.random.default_rng(0)
    rows = [(float(s), bool(c)) for s, c in zip(rng.integers(0, 6, 60), rng.random(60) < 0.4)]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows for b, y in rows if x and not y]
    frame = spark.createDataFrame(rows, "score double, churned boolean")
    assert churn_model.ranking_quality(frame, "score") == pytest.approx(sum(pairs) / len(pairs))


def test_product_pairs_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    baskets = {c: set((rng.zipf(1.5, rng.integers(1, 12)) % 60).tolist()) for c in range(200)}
    baskets[200] = set(range(300))  # an account that bought everything
    rows = [{"customer_id": c, "product_id": p, "transaction_date": "n/a"} for c, b in baskets.items() for p in b for _ in range(1 + p % 2)]
    rows += [{"customer_id": None, "product_id": 1}, {"customer_id": 900, "product_id": None}]
    log = log_frame(spark, [{"transaction_id": i, **r} for i, r in enumerate(rows)])
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in affinity.product_affinity(log).collect()}
    n = lambda *ps: sum(b.issuperset(ps) for b in baskets.values())
    expected = {(a, b): (n(a), n(b), n(a, b)) for a, b in combinations(range(300), 2) if 100 * n(a, b) >= len(baskets)}
    assert {k: v[:3] for k, v in got.items()} == expected
    assert all(v[3] == pytest.approx(v[2] * len(baskets) / (v[0] * v[1])) for v in got.values())


def test_uplift_compares_purchases_of_the_same_customer(spark):
    # customer: (promotion, unit price) of each purchase
    bought = {1: [("BOGO", 10), ("BOGO", 20), ("None", 5)], 2: [("BOGO", 4), ("None", 5), ("None", 7)], 3: [("BOGO", 50)],
              4: [("% Discount", 3), ("None", 1), ("Coupon", 99)], 5: [("None", 8)]}
    rows = [{"customer_id": c, "promotion_type": p, "unit_price": str(v)} for c, all_ in bought.items() for p, v in all_]
    purchases = cleaning.clean_purchases(log_frame(spark, [{"transaction_id": i, **r} for i, r in enumerate(rows)]))
    scores = spark.range(1, 6).select(F.col("id").alias("customer_id"), F.lit("Mixed").alias("segment"))
    got = {r.promotion_type: tuple(r)[2:] for r in retention.promotion_uplift(purchases, scores).collect()}
    assert got == {"BOGO": (2, pytest.approx(4.0), pytest.approx(6.0)), "Percentage Discount": (1, 2.0, None)}


def test_report_rows_equal_their_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = api.analysis_report(spark, folder).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(r)
    assert len(sections) == 10
    for name, found in sections.items():
        found.sort(key=lambda r: r.position)
        assert [r.position for r in found] == list(range(1, len(found) + 1))
        source = [r.asDict() for r in getattr(api, name)(spark, folder).collect()]
        if name == "churn_by_segment":
            source = [r for r in source if r["rule"] == "fixed_90"]
            assert [r.pct for r in found] == sorted((r["churn_pct"] for r in source), reverse=True)
        elif "age" in name:
            assert [r.label for r in found] == [r["age_bin"] for r in sorted(source, key=lambda r: r["bin_order"])]
        else:
            assert found == sorted(found, key=lambda r: (-r.value, r.label))
        assert len(source) == len(found) and all(any(r.label in s.values() and r.value in s.values() for s in source) for r in found)


def test_no_corrections_change_nobody(spark):
    purchases = cleaning.clean_purchases(log_frame(spark, shopping(customers=40)))
    state = retention.scored_state(purchases)
    same = retention.changed_customers(state, state).collect()
    assert len(same) == 40 and not any(r.changed for r in same)
    gone = retention.changed_customers(state, state.where("customer_id > 0")).where("changed").collect()
    assert [(r.customer_id, r.segment_after) for r in gone] == [(0, None)]
    assert rfm.customer_rfm(purchases).count() == 40
