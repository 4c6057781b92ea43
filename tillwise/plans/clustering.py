"""K-means segmentation of customers on RFM scores and promotion rate.

Features are standardised; customers sharing a feature vector become one weighted
point, which keeps the fitted table small while weights keep every customer counted.
K = 2..10 is scored by within-cluster sum of squares, mean silhouette and the gap
statistic; K is chosen by majority vote; the final fit labels every customer, and the
labels are projected on principal components and profiled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators import dispersion, kmeans, ranking
from tillwise.operators.hull import convex_hulls
from tillwise.session import saved

FEATURES = ["r_score", "f_score", "m_score", "promo_txn_rate"]
Z_FEATURES = [f"{f}_z" for f in FEATURES]
D = len(FEATURES)
CURVE_KS = list(range(2, 11))
GAP_KS = list(range(1, 11))
SEEDS = {"curve": 42, "gap": 123}
# Steps of the promotion rate in the summary of customers that k-means starts run on.
RATE_STEPS = 100
# Steps per axis of the grid that summarises a reference set for its k-means fits.
GRID = 8
# Pairs of points measured in a reference set; larger sets measure 32 a point.
REFERENCE_PAIRS = 2**20


def cluster_features(scores: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per scored customer: the three scores as doubles and the promotion rate (0 when absent)."""
    rates = tiers.where(F.col("customer_id").isNotNull()).select("customer_id", "promo_txn_rate")
    joined = scores.select("customer_id", "r_score", "f_score", "m_score").join(rates, "customer_id", "left")
    return joined.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:3]],
        F.coalesce(F.col("promo_txn_rate"), F.lit(0.0)).alias("promo_txn_rate"),
    ).dropna(subset=FEATURES)


def feature_moments(features: DataFrame) -> DataFrame:
    """One row per feature: its name, mean and sample standard deviation."""
    moments = features.agg(*[F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(c) for c in FEATURES])
    return moments.select(F.inline(F.array(*FEATURES)))


def scale_features(features: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / sample sd per feature; a constant feature gives 0. Means and deviations are those
    of `moments`, or of the features themselves."""
    known = {r["feature"]: r for r in (moments or feature_moments(features)).collect()}
    cols = []
    for c in FEATURES:
        m, s = known[c]["mean"], known[c]["sd"]
        if m is None or s is None or s == 0 or math.isnan(s):
            cols.append(F.lit(0.0).alias(f"{c}_z"))
        else:
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}_z"))
    return features.select("customer_id", *cols)


def weighted_points(scaled: DataFrame) -> DataFrame:
    """Distinct z vectors with the number of customers at each (group 0)."""
    return scaled.groupBy(*Z_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("w")).select(
        F.lit(0).alias("g"), *[F.col(z).alias(x) for z, x in zip(Z_FEATURES, kmeans.coords(D))], "w"
    )


def _principal_axes(points: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted mean, eigenvalues (descending) and eigenvectors (columns) of the scatter
    matrix about the mean, from one aggregation."""
    xs = kmeans.coords(D)
    aggs = [F.sum("w").alias("n")] + [F.sum(F.col("w") * F.col(x)).alias(f"s{x}") for x in xs]
    aggs += [F.sum(F.col("w") * F.col(a) * F.col(b)).alias(f"p{a}{b}") for i, a in enumerate(xs) for b in xs[i:]]
    r = points.agg(*aggs).collect()[0]
    n = r["n"]
    mean = np.array([r[f"s{x}"] for x in xs]) / n
    scatter = np.zeros((D, D))
    for i, a in enumerate(xs):
        for j, b in enumerate(xs):
            scatter[i, j] = r[f"p{min(a, b)}{max(a, b)}"] if i <= j else r[f"p{b}{a}"]
    scatter = scatter - n * np.outer(mean, mean)
    vals, vecs = np.linalg.eigh(scatter)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(D):  # fix the sign: largest loading positive
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return mean, np.maximum(vals, 0.0), vecs


class ClusterRun:
    """One clustering run over a scaled feature table; results are computed once and reused."""

    def __init__(
        self,
        spark: SparkSession,
        features: DataFrame,
        n_starts: int = 50,
        gap_refs: int = 50,
        gap_starts: int = 25,
        anchor_cap: int = 5000,
    ):
        self.spark = spark
        self.features = saved(features)
        self.scaled = saved(scale_features(self.features))
        self.points = saved(weighted_points(self.scaled))
        self.n = self.scaled.count()
        self.n_starts = n_starts
        self.gap_refs = gap_refs
        self.gap_starts = gap_starts
        self.anchor_cap = anchor_cap
        self._memo: dict = {}

    def _once(self, key, fn):
        if key not in self._memo:
            self._memo[key] = fn()
        return self._memo[key]

    # --- fits ---------------------------------------------------------------------

    def _candidates(self, seed: int, size: int) -> np.ndarray:
        rows = self.scaled.orderBy(F.rand(seed)).limit(size).select(*Z_FEATURES).collect()
        return np.array([[r[z] for z in Z_FEATURES] for r in rows], dtype=float)

    def curve_fits(self) -> dict[int, dict]:
        """Best of `n_starts` starts for each K in 2..10.

        The starts run on the summary of all customers. The best one of each K then goes on over the
        exact feature vectors until its centres stand still. A summary of fewer than K points gives the
        K most frequent vectors as the start; with fewer than K vectors, each is a cluster of its own."""

        def run():
            found = kmeans.fit_summaries(self.summary(), D, CURVE_KS, self.n_starts, SEEDS["curve"], parts=5)
            starts = {(0, k, 0): found[(0, k)] for k in CURVE_KS if (0, k) in found}
            if len(starts) < len(CURVE_KS):
                xs = kmeans.coords(D)
                top = self.points.orderBy(F.desc("w"), *xs).limit(max(CURVE_KS)).select(*xs).collect()
                if not top:
                    return {}
                vectors = np.array(top, dtype=float)
                starts |= {(0, n, 0): vectors[:n] for n in range(1, len(top) + 1) if (0, n, 0) not in starts}
            fits = {k: fit for (_, k, _), fit in kmeans.lloyd_many(self.points, D, starts).items()}
            return {k: fits[min(k, max(fits))] for k in CURVE_KS}

        return self._once("curve", run)

    def _distinct_fits(self) -> dict[int, dict]:
        """Curve fits by their number of clusters, which is below K if there are fewer vectors."""
        return {len(f["centres"]): f for f in self.curve_fits().values()}

    def summary(self) -> DataFrame:
        """All customers as at most 125 * (RATE_STEPS + 1) weighted points, however many they are: the
        mean promotion rate of each step of its range, per combination of the three scores."""

        def run():
            *scores, rate = kmeans.coords(D)
            side = self.points.agg(F.max(rate) - F.min(rate)).first()[0] or 1.0
            step = F.floor(F.col(rate) * F.lit(RATE_STEPS / side)).alias("step")
            mean = F.sum(F.col("w") * F.col(rate)) / F.sum("w")
            return saved(self.points.groupBy("g", *scores, step).agg(mean.alias(rate), F.sum("w").alias("w")).drop("step"))

        return self._once("summary", run)

    def _anchor_blocks(self) -> tuple[DataFrame, int]:
        """Points of the summary numbered 0..m-1 in coordinate order and cut into blocks of at most
        `anchor_cap`; checkpointed so every pass sees the same blocks."""

        def run():
            numbered, m = ranking.ordered_prefix(self.summary(), kmeans.coords(D), out="_pos")
            blocks = numbered.withColumn("_block", F.floor(F.col("_pos") / F.lit(self.anchor_cap)).cast("long"))
            return saved(blocks), int(m)

        return self._once("blocks", run)

    def _each_anchor_block(self):
        """Yield (coordinates, weights) of every block of the summary in turn. Each block is
        broadcast to one pass over the summary, whose size does not grow with the customers."""
        blocks, m = self._anchor_blocks()
        xs = kmeans.coords(D)
        for b in range(math.ceil(m / self.anchor_cap)):
            rows = blocks.where(F.col("_block") == b).select(*xs, "w").collect()
            yield (
                np.array([[r[x] for x in xs] for r in rows], dtype=float),
                np.array([r["w"] for r in rows], dtype=float),
            )

    def _silhouettes(self) -> dict[int, float]:
        """Mean silhouette of each curve fit, every customer standing at its point of the summary."""
        fits = self._distinct_fits()
        centres = {(0, k): f["centres"] for k, f in fits.items()}
        total, weight = {k: 0.0 for k in fits}, 0.0
        sizes = {k: np.zeros(len(f["centres"])) for k, f in fits.items()}
        for ax, aw in self._each_anchor_block():
            for k, f in fits.items():
                sizes[k] += np.bincount(dispersion.labels_for(ax, f["centres"]), aw, len(sizes[k]))
        for ax, aw in self._each_anchor_block():
            sums = dispersion.anchor_sums(self.summary(), D, centres, {0: ax}, own_only=False).toPandas()
            for k, f in fits.items():
                part = sums[sums["k"] == k]
                mat = np.zeros((len(ax), k))
                mat[part["aid"].to_numpy(), part["c"].to_numpy()] = part["s"].to_numpy()
                lab = dispersion.labels_for(ax, f["centres"])
                total[k] += dispersion.mean_silhouette(mat, aw, sizes[k], lab) * aw.sum()
            weight += aw.sum()
        return {k: (v / weight if weight > 0 else 0.0) for k, v in total.items()}

    def _data_log_dispersion(self, centres: dict[int, np.ndarray]) -> dict[int, float]:
        """log W of the summarised data for each K: every point is an anchor once, so the
        weighted distance sums of anchors to their own cluster add up to the cluster's sum of
        pairwise distances, and the anchors' weights to its size."""
        keyed = {(0, k): c for k, c in centres.items()}
        pair_sum = {k: np.zeros(len(c)) for k, c in centres.items()}
        size = {k: np.zeros(len(c)) for k, c in centres.items()}
        for ax, aw in self._each_anchor_block():
            own = dispersion.anchor_sums(self.summary(), D, keyed, {0: ax}, own_only=True).toPandas()
            for k, c in centres.items():
                part = own[own["k"] == k]
                s = np.zeros(len(ax))
                s[part["aid"].to_numpy()] = part["s"].to_numpy()
                lab = dispersion.labels_for(ax, c)
                pair_sum[k] += np.bincount(lab, weights=aw * s, minlength=len(c))
                size[k] += np.bincount(lab, weights=aw, minlength=len(c))
        out = {}
        for k in centres:
            with np.errstate(divide="ignore", invalid="ignore"):
                w = float(np.where(size[k] > 0, pair_sum[k] / (2.0 * np.where(size[k] > 0, size[k], 1.0)), 0.0).sum())
            out[k] = math.log(w) if w > 0 else float("-inf")
        return out

    def k_curve(self) -> pd.DataFrame:
        def run():
            # Without customers every curve is flat.
            fits, sil = self.curve_fits(), self._silhouettes() if self.n else {}
            wss = [fits[k]["cost"] if fits else 0.0 for k in CURVE_KS]
            silhouettes = [sil[len(fits[k]["centres"])] if fits else 0.0 for k in CURVE_KS]
            return pd.DataFrame({"k": CURVE_KS, "wss": wss, "silhouette": silhouettes})

        return self._once("k_curve", run)

    def k_curve_sampled(self, sample_size: int = 3000) -> pd.DataFrame:
        def run():
            if not self.n:
                return self.k_curve()
            curve, fits = self.curve_fits(), self._distinct_fits()
            cand = self._candidates(SEEDS["curve"] + 1, sample_size)
            centres = {(0, k): f["centres"] for k, f in fits.items()}
            sums = dispersion.anchor_sums(self.points, D, centres, {0: cand}, own_only=False).toPandas()
            sil = {}
            for k, fit in fits.items():
                part = sums[sums["k"] == k]
                mat = np.zeros((len(cand), k))
                mat[part["aid"].to_numpy(), part["c"].to_numpy()] = part["s"].to_numpy()
                lab = dispersion.labels_for(cand, fit["centres"])
                sil[k] = dispersion.mean_silhouette(mat, np.ones(len(cand)), fit["sizes"], lab)
            silhouettes = [sil[len(curve[k]["centres"])] for k in CURVE_KS]
            return pd.DataFrame({"k": CURVE_KS, "wss": [curve[k]["cost"] for k in CURVE_KS], "silhouette": silhouettes})

        return self._once(("k_curve_sampled", sample_size), run)

    # --- gap statistic --------------------------------------------------------------

    def _reference_sets(self, vecs: np.ndarray) -> tuple[DataFrame, list[float]]:
        """`gap_refs` sets of n points drawn uniformly in the data's bounding box along its
        principal axes, and the box's sides. Distances do not change with a rotation, so the
        points stay in the box's own coordinates."""
        xs = kmeans.coords(D)
        proj = [sum(F.col(x) * F.lit(float(vecs[i, j])) for i, x in enumerate(xs)) for j in range(D)]
        box = self.points.agg(*[F.max(p) - F.min(p) for p in proj]).collect()[0]
        return dispersion.uniform_sets(self.spark, self.gap_refs, self.n, SEEDS["gap"]), [float(side) for side in box]

    def gap_statistic(self) -> pd.DataFrame:
        def run():
            _, _, vecs = _principal_axes(self.points)
            ref, sides = self._reference_sets(vecs)
            # At most GRID ** D rows a set, whatever its size.
            grid = dispersion.uniform_grid(ref, sides, GRID)
            centres = kmeans.fit_summaries(grid, D, GAP_KS, self.gap_starts, SEEDS["gap"])
            block = min(max(REFERENCE_PAIRS // max(self.n, 1), 32), 512)
            found = dispersion.random_order_dispersions(ref, D, centres, block, sides)
            data_fits = {**self._distinct_fits(), 1: self._single_cluster_fit()}
            data = self._data_log_dispersion({k: f["centres"] for k, f in data_fits.items()})
            rows = []
            for k in GAP_KS:
                refs = np.array([math.log(w) for (_, of), w in sorted(found.items()) if of == k and w > 0])
                if k not in data or not len(refs):
                    continue
                sd = refs.std(ddof=1) if len(refs) > 1 else float("nan")
                rows.append((k, data[k], refs.mean() - data[k], sd * math.sqrt(1 + 1 / len(refs))))
            return pd.DataFrame(rows, columns=["k", "log_w", "gap", "se"])

        return self._once("gap", run)

    def _single_cluster_fit(self) -> dict:
        r = self.points.agg(F.sum("w").alias("n"), *[F.sum(F.col("w") * F.col(x)).alias(x) for x in kmeans.coords(D)]).collect()[0]
        centre = np.array([[r[x] / r["n"] for x in kmeans.coords(D)]])
        return {"centres": centre, "sizes": np.array([r["n"]]), "cost": float("nan"), "valid": True}

    # --- decision and final fit -----------------------------------------------------

    def k_decision(self) -> dict:
        def run():
            return decide_k(self.k_curve(), self.gap_statistic())

        return self._once("decision", run)

    def final_fit(self) -> dict:
        """Best fit at the chosen K."""

        def run():
            k = self.k_decision()["final_k"]
            fit = self.curve_fits()[k] if k > 1 else self._single_cluster_fit()
            # Number clusters 1..K by decreasing size, then by centre coordinates.
            order = sorted(range(len(fit["centres"])), key=lambda c: (-fit["sizes"][c], *fit["centres"][c]))
            return {**fit, "centres": fit["centres"][order], "sizes": fit["sizes"][order], "k": k}

        return self._once("final", run)

    def customer_clusters(self) -> DataFrame:
        fit = self.final_fit()
        label = kmeans.nearest_centre(fit["centres"], [F.col(z) for z in Z_FEATURES]) + 1
        labelled = self.scaled.select("customer_id", label.cast("int").alias("cluster"))
        return self.features.join(labelled, "customer_id").select("customer_id", *FEATURES, "cluster")

    def pca(self) -> tuple[np.ndarray, np.ndarray]:
        def run():
            _, vals, vecs = _principal_axes(self.points)
            return vals, vecs

        return self._once("pca", run)

    def customer_pca(self, clusters: DataFrame | None = None) -> DataFrame:
        _, vecs = self.pca()
        pcs = [sum(F.col(z) * F.lit(float(vecs[i, j])) for i, z in enumerate(Z_FEATURES)).alias(f"pc{j + 1}") for j in range(2)]
        clusters = clusters if clusters is not None else self.customer_clusters()
        return self.scaled.select("customer_id", *pcs).join(clusters.select("customer_id", "cluster"), "customer_id")

    def pca_variance(self) -> DataFrame:
        vals, _ = self.pca()
        total = vals.sum()
        rows = [(j + 1, float(100.0 * vals[j] / total) if total > 0 else None) for j in range(2)]
        df = self.spark.createDataFrame(rows, "component int, pct_variance double")
        return df.select("component", F.bround("pct_variance", 1).alias("pct_variance"))


def decide_k(curve: pd.DataFrame, gap: pd.DataFrame) -> dict:
    """Elbow (end of the largest drop), silhouette (arg max) and gap (Tibshirani) picks, then vote."""
    curve = curve.sort_values("k")
    ks, wss, sil = list(curve["k"]), list(curve["wss"]), list(curve["silhouette"])
    drops = [wss[i - 1] - wss[i] for i in range(1, len(ks))]
    elbow = ks[1 + int(np.argmax(drops))] if drops else ks[0]
    best_sil = max(sil)
    sil_k = min(k for k, s in zip(ks, sil) if s == best_sil)
    g = gap.sort_values("k").set_index("k")
    gap_k = max(g.index)
    for k in g.index:
        if k + 1 in g.index and g.loc[k, "gap"] >= g.loc[k + 1, "gap"] - g.loc[k + 1, "se"]:
            gap_k = k
            break
    votes = [elbow, sil_k, gap_k]
    final = next((v for v in sorted(set(votes)) if votes.count(v) >= 2), sil_k)
    message = f"Elbow: {elbow} | Silhouette: {sil_k} | Gap: {gap_k}  ->  FINAL K = {final}"
    return {"elbow_k": int(elbow), "silhouette_k": int(sil_k), "gap_k": int(gap_k), "final_k": int(final), "message": message}


def cluster_centroids(pca: DataFrame) -> DataFrame:
    per = pca.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2"))
    return per.select("cluster", F.concat(F.lit("Cluster "), F.col("cluster").cast("string")).alias("label"), "size", "pc1", "pc2")


def named_cluster_centroids(pca: DataFrame, scores: DataFrame) -> DataFrame:
    """Cluster centres named by the segment most common among their customers."""
    names = cluster_majority_segment(pca, scores).select("cluster", "segment")
    return cluster_centroids(pca).join(names, "cluster").select("cluster", "segment", "size", "pc1", "pc2")


def cluster_hulls(pca: DataFrame) -> DataFrame:
    return convex_hulls(pca, "cluster", "pc1", "pc2", min_points=3)


def cluster_profile_raw(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("r_score").alias("r"),
        F.avg("f_score").alias("f"),
        F.avg("m_score").alias("m"),
        F.avg("promo_txn_rate").alias("promo_txn"),
    )


def cluster_profile_z(clusters: DataFrame, scaled: DataFrame) -> DataFrame:
    joined = clusters.select("customer_id", "cluster").join(scaled, "customer_id")
    return joined.groupBy("cluster").agg(
        F.avg("r_score_z").alias("r"),
        F.avg("f_score_z").alias("f"),
        F.avg("m_score_z").alias("m"),
        F.avg("promo_txn_rate_z").alias("promo_txn"),
    )


def cluster_means(clusters: DataFrame, scaled: DataFrame) -> DataFrame:
    """Mean scaled features of every cluster."""
    joined = clusters.select("customer_id", "cluster").join(scaled, "customer_id")
    return joined.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in Z_FEATURES])


def nearest_clusters(features: DataFrame, moments: DataFrame, means: DataFrame) -> DataFrame:
    """The cluster of a kept model that each customer is nearest to: `customer_id`, `cluster` (null if
    the model has none)."""
    model = means.orderBy("cluster").collect()
    scaled = scale_features(features, moments)
    if not model:
        return scaled.select("customer_id", F.lit(None).cast("int").alias("cluster"))
    nearest = kmeans.nearest_centre(np.array([[r[z] for z in Z_FEATURES] for r in model]), [F.col(z) for z in Z_FEATURES])
    number = F.element_at(F.array(*[F.lit(r["cluster"]) for r in model]), nearest + 1)
    return scaled.select("customer_id", number.alias("cluster"))


def cluster_majority_segment(clusters: DataFrame, scores: DataFrame) -> DataFrame:
    joined = clusters.select("customer_id", "cluster").join(scores.select("customer_id", "segment"), "customer_id")
    counts = joined.groupBy("cluster", "segment").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn(
        "_rk", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("segment")))
    ).withColumn("_size", F.sum("n").over(Window.partitionBy("cluster")))
    return ranked.where(F.col("_rk") == 1).select(
        "cluster", "segment", "n", (F.col("n") * 100.0 / F.col("_size")).alias("share")
    )
