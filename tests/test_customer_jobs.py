"""Spend forecasts, product recommendations and moves between kept clusters on small made-up logs."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import log_frame
from tests.test_customer_models import shopping
from tillwise import api
from tillwise.plans import cleaning, clustering, jobs, recommendations, spend_model
from tillwise.sources.tables import read_table


def test_later_purchases_change_no_forecast(spark, tmp_path):
    rng = np.random.default_rng(5)
    price = {c: str(p) for c, p in enumerate(rng.integers(1, 60, 300))}
    rows = [{**r, "unit_price": price[r["customer_id"]]} for r in shopping()]
    newest = max(r["transaction_date"] for r in rows)
    cut = (dt.date.fromisoformat(newest) - dt.timedelta(days=89)).isoformat()
    earlier = [r for r in rows if r["transaction_date"] < cut or r["transaction_date"] == newest]
    spent = Counter()
    for r in rows:
        spent[r["customer_id"]] += int(r["unit_price"]) * (r["transaction_date"] >= cut)
    found = []
    for log in (rows, earlier):
        tested = jobs.spend_forecast_run(cleaning.clean_purchases(log_frame(spark, log)), str(tmp_path))
        found.append({r.customer_id: r for r in tested.collect()})
    first, second = found
    assert set(first) == set(second) == {r["customer_id"] for r in rows if r["transaction_date"] < cut}
    for c, r in first.items():
        assert r.actual_spend == spent[c] and r.predicted_spend == pytest.approx(second[c].predicted_spend, rel=1e-6)
    order, _ = spend_model.forecast_error(spark.createDataFrame(list(first.values())), "predicted_spend")
    assert order > 0.7
    assert {r.forecast for r in read_table(spark, str(tmp_path), "spend_forecast_error").collect()} == {"predicted_spend", "recent_spend"}


def test_forecast_without_history_is_recent_spend(spark):
    for rows in ([], [{"transaction_id": 1}], [{"transaction_id": i, "transaction_date": f"{i}/1/2024"} for i in range(1, 13)]):
        tested, today = spend_model.spend_forecasts(cleaning.clean_purchases(log_frame(spark, rows)))
        assert all(r.predicted_spend == r.recent_spend for r in tested.collect() + today.collect())


def test_recommendations_equal_a_full_ranking(spark):
    rng = np.random.default_rng(2)
    baskets = {c: set((rng.zipf(1.4, rng.integers(1, 15)) % 50).tolist()) for c in range(80)}
    baskets[80] = set(range(46))  # an account that bought nearly everything
    category = lambda p: "ABC"[p % 3] if p % 7 else None
    rows = [(c, p, category(p), dt.date(2024, 1, 1)) for c, b in baskets.items() for p in b]
    bought = spark.createDataFrame(rows, "customer_id long, product_id long, category string, last date").fillna("", ["category"])
    got = {}
    for r in recommendations.recommended_products(bought).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append(r.product_id)
    buyers = Counter(p for b in baskets.values() for p in b)
    sold = Counter()
    for p, n in buyers.items():
        sold[category(p)] += n
    for c, basket in baskets.items():
        own = Counter(category(p) for p in basket)
        chance = lambda p: (own[category(p)] / sold[category(p)] + recommendations.USUAL_PRODUCTS / sum(sold.values())) * buyers[p]
        expected = sorted((p for p in buyers if p not in basket), key=lambda p: (-round(chance(p), 12), p))[:10]
        assert got.get(c, []) == expected


def test_later_purchases_change_no_recommendation(spark, data_dir):
    purchases = api._purchases(spark, f"{data_dir}/sf0.001", ["product_id", "category"])
    newest = purchases.agg(F.max("transaction_ts")).first()[0]
    cut = newest.date() - dt.timedelta(days=89)
    fewer = purchases.where((F.to_date("transaction_ts") < F.lit(cut)) | (F.col("transaction_ts") == F.lit(newest)))
    first, second = ({tuple(r)[:3] for r in recommendations.product_recommendations(p)[0].collect()} for p in (purchases, fewer))
    assert first == second and Counter(r[0] for r in first).most_common()[-1][1] == 10


def test_customers_move_between_kept_clusters(spark, data_dir, tmp_path):
    purchases = api._purchases(spark, f"{data_dir}/sf0.001")
    moved = jobs.cluster_migration_run(purchases, str(tmp_path)).toPandas()
    known = purchases.where("customer_id is not null and transaction_ts is not null")
    assert len(moved) == known.select("customer_id").distinct().count()
    old = known.where(F.col("transaction_ts") < F.date_sub(F.lit(known.agg(F.max("transaction_ts")).first()[0].date()), 89))
    assert set(moved.customer_id[moved.cluster_before.notna()]) == {r[0] for r in old.select("customer_id").distinct().collect()}
    model = read_table(spark, str(tmp_path), "model_clusters").toPandas().set_index("cluster")
    assert set(moved.cluster_now) <= set(model.index) == set(moved.cluster_before.dropna())
    assert read_table(spark, str(tmp_path), "migrations").agg(F.sum("customers")).first()[0] == len(moved)
    # A customer is nearest to the mean of its own group.
    moments = read_table(spark, str(tmp_path), "model_features")
    points = spark.createDataFrame([(int(c), *([2.0] * 4)) for c in model.index], ["customer_id", *clustering.FEATURES])
    scale = {r.feature: r for r in moments.collect()}
    for c, z in model.iterrows():
        raw = [F.lit(float(z[f"{f}_z"] * (scale[f].sd or 0) + scale[f].mean)).alias(f) for f in clustering.FEATURES]
        own = points.where(f"customer_id = {c}").select("customer_id", *raw)
        assert clustering.nearest_clusters(own, moments, read_table(spark, str(tmp_path), "model_clusters")).first().cluster == c


def test_no_customers_before_the_model(spark, tmp_path):
    for rows in ([], [{"transaction_id": 1}]):
        moved = jobs.cluster_migration_run(cleaning.clean_purchases(log_frame(spark, rows)), str(tmp_path)).collect()
        assert [(r.cluster_before, r.cluster_now) for r in moved] == [(None, None)] * len(rows)


def test_cluster_migration_keeps_only_the_columns_it_needs(spark, tmp_path, monkeypatch):
    kept, save = [], jobs.saved
    monkeypatch.setattr(jobs, "saved", lambda df: kept.append(set(df.columns)) or save(df))
    jobs.cluster_migration_run(cleaning.clean_purchases(log_frame(spark, [{"transaction_id": 1}])), str(tmp_path))
    assert kept[0] == {"customer_id", "transaction_ts", "revenue", "promotion_type"}


def test_product_under_two_categories_counts_its_buyers_once(spark):
    def landed(repeats):
        rows = [{"transaction_id": 10 * c + p, "customer_id": c, "product_id": p, "category": "B"} for c in range(4) for p in range(c + 1)]
        rows += [{"transaction_id": 100, "customer_id": 3, "product_id": 3, "category": "A"}] * repeats
        return cleaning.cleaned(log_frame(spark, rows), ["customer_id", "transaction_ts", "product_id", "category"])

    found = [sorted(map(tuple, recommendations.product_recommendations(landed(n))[1].collect())) for n in (1, 5)]
    assert found[0] == found[1] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 2), (1, 2, 3), (2, 1, 3)]
