"""Distance sums between a bounded set of anchor points and every point of a partitioned table.

Silhouettes and the gap statistic need, for a point a, the sum of Euclidean distances
from a to the members of each cluster. Computing that for every pair of points is
quadratic. Here a bounded set of anchors (one block of the distinct points) is broadcast, and every task streams its share of the points
against it, emitting one partial sum per (group, K, anchor, cluster). The number of rows that
leave a task depends on the anchors and clusters only, never on the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import ship_package

from tillwise.operators.kmeans import coords


def labels_for(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d2 = (x * x).sum(1)[:, None] + (centres * centres).sum(1)[None, :] - 2.0 * x @ centres.T
    return d2.argmin(1)


def _pairwise(x: np.ndarray, a: np.ndarray) -> np.ndarray:
    d2 = (x * x).sum(1)[:, None] + (a * a).sum(1)[None, :] - 2.0 * x @ a.T
    np.maximum(d2, 0.0, out=d2)
    return np.sqrt(d2)


def memberships(x: np.ndarray, fits: list[np.ndarray]) -> np.ndarray:
    """A column per cluster of every fit, with 1 where a point is nearest to its centre, else 0."""
    member, first = np.empty((sum(map(len, fits)), len(x))), 0
    for centres in fits:
        apart = (centres * centres).sum(1)[:, None] - 2.0 * centres @ x.T
        nearest = apart == apart.min(0)
        if nearest.sum() > len(x):  # ties go to the first centre
            nearest &= np.cumsum(nearest, axis=0) == 1
        member[first : first + len(centres)] = nearest
        first += len(centres)
    return member.T


def pair_sums(x: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Per column of `member`, the distances of all its ordered pairs of points, added up. Leading axes
    of both arrays are blocks; pairs lie within a block."""
    norm, one = (x * x).sum(-1, keepdims=True), np.ones((*x.shape[:-1], 1))
    left, right = np.concatenate([-2.0 * x, norm, one], axis=-1), np.concatenate([x, one, norm], axis=-1)
    apart = left @ right.swapaxes(-1, -2)
    np.maximum(apart, 0.0, out=apart)
    np.sqrt(apart, out=apart)
    same = np.arange(x.shape[-2])
    apart[..., same, same] = 0.0
    clusters = member.swapaxes(-1, -2)
    return np.einsum("...i,...i->...", clusters @ apart, clusters)


def cluster_moments(x: np.ndarray, member: np.ndarray) -> np.ndarray:
    """Per column of `member`: number of points, sum of every coordinate, sum of squared lengths."""
    terms = np.concatenate([np.ones((*x.shape[:-1], 1)), x, (x * x).sum(-1, keepdims=True)], axis=-1)
    return member.swapaxes(-1, -2) @ terms


def squared_pair_sums(moments: np.ndarray) -> np.ndarray:
    """The squared distances of all ordered pairs of points, added up, from `cluster_moments`."""
    return 2.0 * (moments[..., 0] * moments[..., -1] - (moments[..., 1:-1] ** 2).sum(-1))


def anchor_sums(
    points: DataFrame,
    d: int,
    centres: dict[tuple[int, int], np.ndarray],
    anchors: dict[int, np.ndarray],
    own_only: bool,
    chunk: int = 4096,
) -> DataFrame:
    """Rows (g, k, aid, c, s): s = sum over points of group g in cluster c (labels from
    `centres[(g, k)]`) of weight * distance to anchor `aid` of group g. With `own_only`,
    only the anchor's own cluster is kept."""
    anchor_labels = {
        (g, k): labels_for(anchors[g], c) for (g, k), c in centres.items() if g in anchors and len(anchors[g])
    }
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast((centres, anchors, anchor_labels))
    xcols = coords(d)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cents, anch, alab = shared.value
        ks_of: dict[int, list[int]] = {}
        for g, k in cents:
            ks_of.setdefault(g, []).append(k)
        acc: dict[tuple[int, int], np.ndarray] = {}
        for pdf in batches:
            for g, sub in pdf.groupby("g", sort=False):
                g = int(g)
                if g not in anch or g not in ks_of:
                    continue
                a = anch[g]
                xs = sub[xcols].to_numpy(dtype=float)
                ws = sub["w"].to_numpy(dtype=float)
                for lo in range(0, len(xs), chunk):
                    x, w = xs[lo : lo + chunk], ws[lo : lo + chunk]
                    dist = _pairwise(x, a) * w[:, None]
                    for k in ks_of[g]:
                        lab = labels_for(x, cents[(g, k)])
                        onehot = np.zeros((len(x), k))
                        onehot[np.arange(len(x)), lab] = 1.0
                        part = dist.T @ onehot
                        if own_only:
                            own_c = alab[(g, k)]
                            part = part[np.arange(len(own_c)), own_c][:, None]
                        cur = acc.get((g, k))
                        acc[(g, k)] = part if cur is None else cur + part
        rows = []
        for (g, k), m in acc.items():
            for aid in range(m.shape[0]):
                if own_only:
                    rows.append((g, k, aid, int(alab[(g, k)][aid]), float(m[aid, 0])))
                else:
                    for c in range(m.shape[1]):
                        rows.append((g, k, aid, c, float(m[aid, c])))
        yield pd.DataFrame(rows, columns=["g", "k", "aid", "c", "s"])

    out = points.mapInPandas(partial, "g int, k int, aid int, c int, s double")
    return out.groupBy("g", "k", "aid", "c").agg(F.sum("s").alias("s"))


# Points whose memberships are held at once; they stay in the processor's cache.
STRIP = 1024


# Points of a uniform set that are drawn at once.
DRAWN = 2**14


def uniform_sets(spark: SparkSession, sets: int, n: int, seed: int) -> DataFrame:
    """Sets 1..`sets` of `n` uniform points each, as rows (g, part, n, seed) of at most DRAWN points that tasks
    draw where they need them: the same points every time, and none are moved."""
    parts = -(-n // DRAWN)
    tasks = min(sets * parts, 4 * spark.sparkContext.defaultParallelism)
    part = F.col("id") % parts
    size = F.least(F.lit(DRAWN), F.lit(n) - part * DRAWN)
    return spark.range(0, sets * parts, 1, max(tasks, 1)).select(
        (F.floor(F.col("id") / parts) + 1).alias("g"), part.alias("part"), size.alias("n"), F.lit(seed).alias("seed")
    )


def drawn(rows: pd.DataFrame, sides: list[float]) -> Iterator[pd.DataFrame]:
    """The points (g, x0..) of `uniform_sets` in a box with these sides, a frame per row."""
    for g, part, n, seed in rows[["g", "part", "n", "seed"]].itertuples(index=False):
        x = np.random.default_rng([seed, g, part]).random((n, len(sides))) * sides
        yield pd.DataFrame(x, columns=coords(len(sides))).assign(g=g)


def uniform_grid(sets: DataFrame, sides: list[float], steps: int) -> DataFrame:
    """Means and counts (g, x0.., w) of the points of `uniform_sets` on a grid of `steps` steps an axis."""
    ship_package(sets.sparkSession)
    xcols = coords(len(sides))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        scale = np.array([steps / side if side else 0.0 for side in sides])
        for points in (p for rows in batches for p in drawn(rows, sides)):
            x = points[xcols].to_numpy()
            cell = np.minimum((x * scale).astype(int), steps - 1) @ steps ** np.arange(len(sides))
            found = [np.bincount(cell, w, steps ** len(sides)) for w in (np.ones(len(x)), *x.T)]
            g = int(points["g"].iloc[0])
            total[g] = total.get(g, 0.0) + np.stack(found, axis=1)
        for g, found in total.items():
            used = np.flatnonzero(found[:, 0])
            yield pd.DataFrame(found[used], columns=["w", *xcols]).assign(g=g, cell=used)

    sums = sets.mapInPandas(partial, "g int, cell int, w double, " + ", ".join(f"{x} double" for x in xcols))
    mean = [(F.sum(x) / F.sum("w")).alias(x) for x in xcols]
    return sums.groupBy("g", "cell").agg(*mean, F.sum("w").alias("w")).drop("cell")


def random_order_dispersions(
    points: DataFrame,
    d: int,
    centres: dict[tuple[int, int], np.ndarray],
    block: int = 512,
    sides: list[float] | None = None,
) -> dict[tuple[int, int], float]:
    """W per (group, K): sum over clusters of (sum of pairwise distances) / (2 * size), for groups
    whose points are independent draws in the order of the rows. With the `sides` of a box, `points`
    are `uniform_sets` in it.

    The mean squared distance of all pairs in a cluster follows exactly from its moments. Distances
    themselves are measured for all pairs within every block of consecutive points, and their mean is
    scaled by how the root mean square of all pairs compares with that of these pairs. So the work is
    linear in the points, and blocks of 32 come closer to all pairs than unscaled blocks of 512.
    A group within one block of one batch is exact.
    """
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(centres)
    xcols = coords(d)
    strip = max(STRIP // block, 1) * block
    sums = ["pairs", "s", "squares", "n", *xcols, "norm"]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fits: dict[int, list[tuple[int, np.ndarray]]] = {}
        for (g, k), c in shared.value.items():
            fits.setdefault(g, []).append((k, c))
        total: dict[int, np.ndarray] = {}
        for pdf in batches if sides is None else (p for rows in batches for p in drawn(rows, sides)):
            for g, sub in pdf.groupby("g", sort=False):
                if g not in fits:
                    continue
                xs = sub[xcols].to_numpy(dtype=float)
                for lo in range(0, len(xs), strip):
                    x = xs[lo : lo + strip]
                    member = memberships(x, [c for _, c in fits[g]])
                    whole = len(x) - len(x) % block
                    for a, b, size in ((0, whole, block), (whole, len(x), len(x) - whole)):
                        if a == b:
                            continue
                        blocks, members = x[a:b].reshape(-1, size, d), member[a:b].reshape(-1, size, member.shape[1])
                        moments = cluster_moments(blocks, members)
                        n = moments[..., 0]
                        measured = np.stack([n * (n - 1), pair_sums(blocks, members), squared_pair_sums(moments)], axis=-1)
                        total[g] = total.get(g, 0.0) + np.concatenate([measured, moments], axis=-1).sum(0)
        rows = []
        for g, found in total.items():
            clusters = [(k, c) for k, _ in fits[g] for c in range(k)]
            rows += [(g, k, c, *map(float, row)) for (k, c), row in zip(clusters, found)]
        yield pd.DataFrame(rows, columns=["g", "k", "c", *sums])

    parts = points.mapInPandas(partial, "g int, k int, c int, " + ", ".join(f"{name} double" for name in sums))
    clusters = parts.groupBy("g", "k", "c").agg(*[F.sum(name).alias(name) for name in sums]).toPandas()
    apart = clusters["s"] > 0  # else no two points of the cluster were measured, or all are equal
    n, pairs = clusters["n"].where(apart, 2.0), clusters["pairs"].where(apart, 1.0)
    squares = clusters["squares"].where(apart, 1.0)
    mean_square = squared_pair_sums(clusters[["n", *xcols, "norm"]].to_numpy()) / (n * (n - 1))
    scale = np.sqrt(mean_square.where(apart, 0.0) / (squares / pairs))
    w = (clusters["s"] / pairs * scale * (n - 1) / 2).groupby([clusters["g"], clusters["k"]]).sum()
    return {(int(g), int(k)): float(value) for (g, k), value in w.items()}


def mean_silhouette(sums: pd.DataFrame, anchor_w: np.ndarray, sizes: np.ndarray, anchor_lab: np.ndarray) -> float:
    """Weighted mean silhouette of anchors from their per-cluster distance sums (A x K)
    and cluster sizes; a customer alone in its cluster scores 0."""
    k = len(sizes)
    own = sums[np.arange(len(anchor_lab)), anchor_lab]
    own_n = sizes[anchor_lab]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(own_n > 1, own / np.maximum(own_n - 1, 1e-300), 0.0)
        other = sums / np.where(sizes > 0, sizes, np.nan)[None, :]
        other[np.arange(len(anchor_lab)), anchor_lab] = np.inf
        b = np.nanmin(np.where(np.isnan(other), np.inf, other), axis=1) if k > 1 else np.zeros(len(anchor_lab))
        m = np.maximum(a, b)
        s = np.where((own_n > 1) & (m > 0), (b - a) / np.where(m > 0, m, 1.0), 0.0)
    return float((s * anchor_w).sum() / anchor_w.sum())
