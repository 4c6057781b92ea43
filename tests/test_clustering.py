from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import api
from tillwise.operators import dispersion, kmeans
from tillwise.plans import churn, clustering, promo


def _points(spark, x, w=None, g=0):
    w = np.ones(len(x)) if w is None else w
    rows = [(g, *map(float, p), float(wi)) for p, wi in zip(x, w)]
    return spark.createDataFrame(rows, "g int, x0 double, x1 double, w double")


def _blobs(seed=0, n=60):
    rng = np.random.default_rng(seed)
    return np.vstack([rng.normal(c, 0.3, size=(n // 3, 2)) for c in ([0, 0], [3, 0], [0, 3])]).round(3)


def test_lloyd_reaches_a_fixed_point(spark):
    x = _blobs()
    pts = _points(spark, x).repartition(3)
    found = kmeans.fit_summaries(pts, 2, [2, 3], 5, seed=1, parts=2)
    starts = {(g, k, 0): centres for (g, k), centres in found.items()}
    best = kmeans.best_fits(kmeans.lloyd_many(pts, 2, starts))
    fit = best[(0, 3)]
    lab = dispersion.labels_for(x, fit["centres"])
    means = np.array([x[lab == c].mean(0) for c in range(3)])
    assert np.allclose(means, fit["centres"], atol=1e-9)
    assert abs(fit["cost"] - ((x - means[lab]) ** 2).sum()) < 1e-6
    assert best[(0, 2)]["cost"] >= fit["cost"]


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_weighted_silhouette_equals_row_by_row(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 4, size=(40, 2)).astype(float)  # repeated points on purpose
    uniq, inv, counts = np.unique(base, axis=0, return_inverse=True, return_counts=True)
    centres = np.array([[0.5, 0.5], [2.5, 2.5], [0.5, 3.0]])
    pts = _points(spark, uniq, counts.astype(float))
    sums = dispersion.anchor_sums(pts, 2, {(0, 3): centres}, {0: uniq}, own_only=False).toPandas()
    mat = np.zeros((len(uniq), 3))
    mat[sums.aid, sums.c] = sums.s
    lab_u = dispersion.labels_for(uniq, centres)
    sizes = np.bincount(lab_u, weights=counts, minlength=3)
    got = dispersion.mean_silhouette(mat, counts.astype(float), sizes, lab_u)
    assert abs(got - _brute_silhouette(base, dispersion.labels_for(base, centres))) < 1e-9


def test_singleton_cluster_scores_zero():
    sums = np.array([[0.0, 4.0], [4.0, 0.0], [5.0, 1.0]])
    s = dispersion.mean_silhouette(sums, np.ones(3), np.array([1.0, 2.0]), np.array([0, 1, 1]))
    # point 1 is alone (0); point 2: a = 0 / 1, b = 4 / 1; point 3: a = 1 / 1, b = 5 / 1
    assert abs(s - (0.0 + 1.0 + 0.8) / 3) < 1e-12


def test_dispersion_of_a_small_group_is_exact(spark):
    x = _blobs(4, 45)
    centres = np.array([[0, 0], [3, 0], [0, 3]], dtype=float)
    found = dispersion.random_order_dispersions(_points(spark, x).coalesce(1), 2, {(0, 3): centres})
    assert abs(np.log(found[(0, 3)]) - _brute_log_w(x, dispersion.labels_for(x, centres))) < 1e-9


def test_gap_statistic_equals_a_direct_calculation(spark):
    rng = np.random.default_rng(8)
    n, sets = 3300, 8
    x = np.column_stack([rng.integers(1, 6, n), rng.integers(1, 6, n), rng.integers(1, 6, n), rng.integers(0, 9, n) / 8]).astype(float)
    features = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], ["customer_id", *clustering.FEATURES])
    run = clustering.ClusterRun(spark, features, n_starts=10, gap_refs=sets, gap_starts=10)
    got = run.gap_statistic().set_index("k")
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    box = z @ np.linalg.eigh(np.cov(z.T))[1]
    for k in (1, 3, 6):
        logs = []
        for _ in range(sets):
            ref = rng.uniform(box.min(0), box.max(0), size=(n, 4))
            centres, _ = kmeans.fit_summary(ref, np.ones(n), k, 10, seed=k)
            logs.append(_brute_log_w(ref, dispersion.labels_for(ref, centres)))
        error = np.std(logs, ddof=1) * np.sqrt(1 + 1 / sets)
        assert abs(got.gap[k] + got.log_w[k] - np.mean(logs)) < 3 * error
        assert 0.3 < got.se[k] / error < 3  # both come from a few sets only


def test_k_vote():
    curve = pd.DataFrame({"k": range(2, 11), "wss": [100, 60, 50, 45, 42, 40, 39, 38, 37], "silhouette": [0.3, 0.5, 0.4, 0.2, 0.2, 0.2, 0.2, 0.2, 0.2]})
    gap = pd.DataFrame({"k": range(1, 11), "gap": [0.1, 0.2, 0.5, 0.45, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5], "se": [0.01] * 10})
    d = clustering.decide_k(curve, gap)
    assert (d["elbow_k"], d["silhouette_k"], d["gap_k"], d["final_k"]) == (3, 3, 3, 3)
    gap2 = gap.assign(gap=[0.1, 0.2, 0.3, 0.4, 0.5, 0.4, 0.5, 0.5, 0.5, 0.5])
    d2 = clustering.decide_k(curve.assign(silhouette=[0.3, 0.4, 0.5, 0.2, 0.2, 0.2, 0.2, 0.2, 0.2]), gap2)
    assert (d2["elbow_k"], d2["silhouette_k"], d2["gap_k"], d2["final_k"]) == (3, 4, 5, 4)
    assert d2["message"] == "Elbow: 3 | Silhouette: 4 | Gap: 5  ->  FINAL K = 4"


def test_scaling_handles_constant_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 0.0), (2, 3.0, 2.0, 5.0, 0.0)], "customer_id long, r_score double, f_score double, m_score double, promo_txn_rate double")
    z = {r.customer_id: r for r in clustering.scale_features(df).collect()}
    assert z[1].f_score_z == 0.0 and z[1].promo_txn_rate_z == 0.0
    assert abs(z[1].r_score_z + 0.7071067811865475) < 1e-12


def _brute_log_w(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    w = sum(d[np.ix_(lab == c, lab == c)].sum() / (2.0 * (lab == c).sum()) for c in set(lab))
    return float(np.log(w))


def test_blocked_silhouette_and_dispersion_are_exact(spark):
    rng = np.random.default_rng(5)
    n = 90
    # Scores 1..5 and a few promotion rates, so many customers share a feature vector.
    rows = [
        (i, float(rng.integers(1, 6)), float(rng.integers(1, 6)), float(rng.integers(1, 6)), float(rng.choice([0.0, 1 / 3, 0.5, 1.0])))
        for i in range(n)
    ]
    rows.append((n, 5.0, 5.0, 5.0, 1.0))  # a far customer of its own
    features = spark.createDataFrame(rows, "customer_id long, r_score double, f_score double, m_score double, promo_txn_rate double")
    run = clustering.ClusterRun(spark, features, n_starts=3, anchor_cap=7)
    blocks, m = run._anchor_blocks()
    assert m == run.points.count() and m > 7
    assert blocks.groupBy("_block").count().agg(F.max("count")).first()[0] <= 7
    x = run.scaled.orderBy("customer_id").toPandas()[clustering.Z_FEATURES].to_numpy()
    fits = run.curve_fits()
    curve = run.k_curve().set_index("k")
    log_w = run._data_log_dispersion({k: f["centres"] for k, f in fits.items()})
    for k, f in fits.items():
        lab = dispersion.labels_for(x, f["centres"])
        assert np.allclose(np.bincount(lab, minlength=k), f["sizes"])
        assert abs(curve.loc[k, "silhouette"] - _brute_silhouette(x, lab)) < 1e-9
        assert abs(log_w[k] - _brute_log_w(x, lab)) < 1e-9


def test_churn_by_cluster(spark):
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2)], "customer_id long, cluster int")
    rfm = spark.createDataFrame([(1, 91, 10.0), (2, 90, 5.0), (3, 200, 1.0), (4, 300, 2.0)], "customer_id long, recency_days int, monetary double")
    got = [tuple(r) for r in churn.churn_by_cluster(clusters, rfm).orderBy("cluster").collect()]
    assert got == [(1, 2, 1, 50.0, 100 / 3, 15.0), (2, 2, 2, 100.0, 200 / 3, 3.0)]


def test_promotion_totals_survive_an_extreme_amount(spark):
    rows = [("BOGO", 0.1), ("BOGO", 0.2), ("None", 1e35), ("None", 1.0)]
    found = promo.promo_summary(spark.createDataFrame(rows, "promotion_type string, revenue double"))
    assert {r.promotion_type: r.total_revenue for r in found.collect()} == {"BOGO": 0.3, "None": 1e35}


def _features(spark, x):
    return spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "customer_id long, " + ", ".join(f"{f} double" for f in clustering.FEATURES))


def test_k_curve_silhouettes_are_close_to_exact_ones(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(1, 6, (900, 3)), rng.random(900)])
    run = clustering.ClusterRun(spark, _features(spark, x), n_starts=10, anchor_cap=300)
    curve, fits = run.k_curve().set_index("k"), run.curve_fits()
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    for k in (2, 5, 10):
        lab = dispersion.labels_for(z, fits[k]["centres"])
        assert abs(curve.silhouette[k] - _brute_silhouette(z, lab)) < 0.01
        assert abs(curve.wss[k] - ((z - fits[k]["centres"][lab]) ** 2).sum()) < 1e-6


def test_k_curve_with_few_or_no_customers(spark):
    for n in (0, 1, 3, 6):
        x = [[1 + i % 5, 1, 1 + i % 3, i / 10] for i in range(n)]
        curve = clustering.ClusterRun(spark, _features(spark, x), n_starts=3).k_curve()
        assert list(curve.k) == list(range(2, 11)) and np.isfinite(curve.to_numpy(dtype=float)).all()
        assert all(w < 1e-9 for k, w in zip(curve.k, curve.wss) if k >= n)


def test_cluster_tables_describe_the_same_customers(spark):
    rng = np.random.default_rng(9)
    x = np.vstack([np.column_stack([rng.integers(a, a + 2, (60, 3)), rng.random(60) / 5 + a / 8]) for a in (1, 4)])
    run = clustering.ClusterRun(spark, _features(spark, x), n_starts=5, gap_refs=5, gap_starts=3)
    clusters = run.customer_clusters()
    scaled = run.scaled.toPandas().set_index("customer_id").sort_index()
    label = clusters.toPandas().set_index("customer_id").cluster.sort_index().to_numpy()
    assert np.allclose(scaled.to_numpy(), (x - x.mean(0)) / x.std(0, ddof=1))
    pca = run.customer_pca(clusters).toPandas().set_index("customer_id").sort_index()
    u, s, _ = np.linalg.svd(scaled.to_numpy(), full_matrices=False)
    for j, name in enumerate(["pc1", "pc2"]):
        assert np.allclose(np.abs(pca[name]), np.abs(u[:, j] * s[j]), atol=1e-6)
    variance = {r.component: r.pct_variance for r in run.pca_variance().collect()}
    assert variance == {j + 1: round(100 * s[j] ** 2 / (s**2).sum(), 1) for j in range(2)}
    scores = spark.createDataFrame([(i, "Loyal" if i < 40 or i > 100 else "Mixed") for i in range(120)], "customer_id long, segment string")
    raw = {r.cluster: r for r in clustering.cluster_profile_raw(clusters).collect()}
    z = {r.cluster: r for r in clustering.cluster_profile_z(clusters, run.scaled).collect()}
    named = {r.cluster: r for r in clustering.named_cluster_centroids(run.customer_pca(clusters), scores).collect()}
    segment = np.array(["Loyal" if i < 40 or i > 100 else "Mixed" for i in range(120)])
    for c in set(label):
        own = label == c
        assert raw[c]["size"] == named[c]["size"] == own.sum()
        assert np.allclose([raw[c].r, raw[c].f, raw[c].m, raw[c].promo_txn], x[own].mean(0))
        assert np.allclose([z[c].r, z[c].f, z[c].m, z[c].promo_txn], scaled.to_numpy()[own].mean(0))
        assert np.allclose([named[c].pc1, named[c].pc2], [pca.pc1[own].mean(), pca.pc2[own].mean()])
        names, n = np.unique(segment[own], return_counts=True)
        assert named[c].segment == names[n.argmax()]


def test_pair_sums_measure_every_pair_of_a_cluster():
    rng = np.random.default_rng(5)
    x, fits = rng.normal(size=(300, 3)), [rng.normal(size=(k, 3)) for k in (1, 4)]
    apart = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    expected = []
    for centres in fits:
        nearest = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        expected += [apart[np.ix_(nearest == c, nearest == c)].sum() for c in range(len(centres))]
    member = dispersion.memberships(x, fits)
    assert (member.sum(0) > 0).all()
    np.testing.assert_allclose(dispersion.pair_sums(x, member), expected)


def test_clusters_and_their_segments_come_from_one_read_of_the_log(spark, data_dir, monkeypatch):
    reads, read = [], api.landing.read_txn_log
    monkeypatch.setattr(api.landing, "read_txn_log", lambda *a: reads.append(a) or read(*a))
    monkeypatch.setattr(clustering, "ClusterRun", partial(clustering.ClusterRun, n_starts=5, gap_refs=2, gap_starts=2))
    assert api.cluster_majority_segment(spark, f"{data_dir}/sf0.001").count() and len(reads) == 1


def test_dispersion_of_small_blocks_is_close_to_that_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    sets, n = range(1, 9), 2000
    x = {g: rng.random((n, 2)) * [3, 2] for g in sets}
    fits = {(g, k): kmeans.fit_summary(x[g], np.ones(n), k, 5, seed=k)[0] for g in sets for k in (1, 4)}
    points = reduce(DataFrame.unionByName, [_points(spark, x[g], g=g).coalesce(1) for g in sets])
    found = dispersion.random_order_dispersions(points, 2, fits, block=32)
    errors = [np.log(found[g, k]) - _brute_log_w(x[g], dispersion.labels_for(x[g], c)) for (g, k), c in fits.items()]
    assert np.sqrt(np.mean(np.square(errors))) < 0.002
