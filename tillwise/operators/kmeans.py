"""Many k-means fits at once: Lloyd iterations over a partitioned point table.

Points are rows (g, x0..x{d-1}, w): a group id (the data, or one reference set), the
coordinates and a weight (how many customers share the point). Every (group, K, start)
fit advances together: each iteration is one Spark job in which every task assigns its
points to the current centres of their group and emits, per cluster, the weight, the
weighted coordinate sums and the cost. The driver only ever holds centres. Fits that
have converged drop out of later iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import ship_package

Key = tuple[int, int, int]  # (group, K, start)


def coords(d: int) -> list[str]:
    return [f"x{j}" for j in range(d)]


def _stats_schema(d: int) -> str:
    return "g int, k int, s int, c int, w double, " + ", ".join(f"{x} double" for x in coords(d)) + ", cost double"


def assignment_stats(points: DataFrame, d: int, centres: dict[Key, np.ndarray]) -> dict[Key, tuple]:
    """Per fit: cluster weights (k), weighted coordinate sums (k x d) and cost (k).

    Centres are broadcast grouped by (group, K) as one (starts x K x d) array, so a task
    assigns a batch of points for all starts of one K with a single argmin.
    """
    table: dict[int, dict[int, tuple[list[int], np.ndarray]]] = {}
    grouped: dict[tuple[int, int], list] = {}
    for (g, k, s), c in sorted(centres.items()):
        grouped.setdefault((g, k), []).append((s, np.asarray(c, dtype=float)))
    for (g, k), items in grouped.items():
        table.setdefault(g, {})[k] = ([s for s, _ in items], np.stack([c for _, c in items]))
    ship_package(points.sparkSession)
    shared = points.sparkSession.sparkContext.broadcast(table)
    xcols = coords(d)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tab = shared.value
        acc: dict[tuple[int, int], list] = {}
        for pdf in batches:
            for g, sub in pdf.groupby("g", sort=False):
                g = int(g)
                if g not in tab:
                    continue
                x = sub[xcols].to_numpy(dtype=float)
                w = sub["w"].to_numpy(dtype=float)
                n = len(x)
                xx = (x * x).sum(1)
                for k, (sids, cube) in tab[g].items():
                    n_s = len(sids)
                    flat = cube.reshape(n_s * k, d)
                    d2 = xx[:, None] + (flat * flat).sum(1)[None, :] - 2.0 * x @ flat.T
                    lab = d2.reshape(n, n_s, k).argmin(2)
                    diff = x[:, None, :] - cube[np.arange(n_s)[None, :], lab]
                    cost = (diff * diff).sum(2) * w[:, None]
                    idx = (np.arange(n_s)[None, :] * k + lab).ravel()
                    wt = np.broadcast_to(w[:, None], (n, n_s)).ravel()
                    m = n_s * k
                    ws = np.bincount(idx, weights=wt, minlength=m)
                    xs = np.stack(
                        [np.bincount(idx, weights=(wt * np.repeat(x[:, j], n_s)), minlength=m) for j in range(d)], 1
                    )
                    cs = np.bincount(idx, weights=cost.ravel(), minlength=m)
                    cur = acc.get((g, k))
                    if cur is None:
                        acc[(g, k)] = [ws, xs, cs]
                    else:
                        cur[0] += ws
                        cur[1] += xs
                        cur[2] += cs
        rows = []
        for (g, k), (ws, xs, cs) in acc.items():
            sids = tab[g][k][0]
            for i, s in enumerate(sids):
                for c in range(k):
                    j = i * k + c
                    rows.append((g, k, s, c, ws[j], *xs[j], cs[j]))
        yield pd.DataFrame(rows, columns=["g", "k", "s", "c", "w", *xcols, "cost"])

    sums = points.mapInPandas(partial, _stats_schema(d)).groupBy("g", "k", "s", "c").agg(
        F.sum("w").alias("w"), *[F.sum(x).alias(x) for x in xcols], F.sum("cost").alias("cost")
    )
    pdf = sums.toPandas()
    out: dict[Key, list] = {}
    for row in pdf.itertuples(index=False):
        key = (int(row.g), int(row.k), int(row.s))
        cur = out.get(key)
        if cur is None:
            cur = out[key] = [np.zeros(key[1]), np.zeros((key[1], d)), np.zeros(key[1])]
        cur[0][row.c] = row.w
        cur[1][row.c] = [getattr(row, x) for x in xcols]
        cur[2][row.c] = row.cost
    shared.unpersist()
    return {key: tuple(v) for key, v in out.items()}


def lloyd_many(
    points: DataFrame, d: int, starts: dict[Key, np.ndarray], max_iter: int = 300, tol: float = 1e-9
) -> dict[Key, dict]:
    """Run Lloyd's algorithm for every start until its centres stand still. Returns per fit:
    centres, sizes, cost, and `valid` (every cluster kept at least one point), `converged`."""
    state = {key: {"centres": np.asarray(c, dtype=float), "done": False} for key, c in starts.items()}
    for it in range(max_iter + 1):
        active = {key: st["centres"] for key, st in state.items() if not st["done"]}
        if not active:
            break
        stats = assignment_stats(points, d, active)
        for key, old in active.items():
            ws, xs, cs = stats.get(key, (np.zeros(old.shape[0]), np.zeros_like(old), np.zeros(old.shape[0])))
            st = state[key]
            st.update(sizes=ws, cost=float(cs.sum()), valid=bool((ws > 0).all()))
            new = np.where(ws[:, None] > 0, xs / np.maximum(ws, 1e-300)[:, None], old)
            if np.max(np.abs(new - old)) <= tol:
                st.update(done=True, converged=True)  # cost and sizes above belong to `old`, kept as the result
            elif it == max_iter:
                st.update(done=True, converged=False)
            else:
                st["centres"] = new
    return state


def fit_summary(x: np.ndarray, w: np.ndarray, k: int, n_starts: int, seed: int) -> tuple[np.ndarray, float] | None:
    """Centres and cost of the best of `n_starts` k-means++ starts over weighted points, each run
    until no point changes its cluster; None with fewer than `k` distinct points."""
    rng = np.random.default_rng(seed)

    def drawn(p: np.ndarray) -> np.ndarray:
        total = np.cumsum(p, axis=1)
        return np.minimum((total <= rng.random((n_starts, 1)) * total[:, -1:]).sum(1), len(x) - 1)

    chosen = x[drawn(np.broadcast_to(w, (n_starts, len(x))))][:, None]
    near = np.full((n_starts, len(x)), np.inf)
    for _ in range(k - 1):
        near = np.minimum(near, ((x[None] - chosen[:, -1:]) ** 2).sum(2))
        if not near.any(axis=1).all():
            return None
        chosen = np.concatenate([chosen, x[drawn(w * near)][:, None]], axis=1)
    best, best_cost = None, np.inf
    active, labels = chosen, np.full((n_starts, len(x)), -1)
    while len(active):
        least, found = np.full((len(active), len(x)), np.inf), np.zeros((len(active), len(x)), dtype=np.int64)
        for c in range(k):
            apart = (active[:, c] ** 2).sum(1)[:, None] - 2.0 * active[:, c] @ x.T
            nearer = apart < least
            found[nearer] = c
            np.minimum(least, apart, out=least)
        still = (found == labels).all(axis=1)
        cost = (least + (x * x).sum(1)) @ w
        if still.any() and cost[still].min() < best_cost:
            best_cost = float(cost[still].min())
            best = active[still][cost[still].argmin()]
        active, labels = active[~still], found[~still]
        at = (labels + k * np.arange(len(active))[:, None]).ravel()
        size = np.bincount(at, np.tile(w, len(active)), len(active) * k)
        sums = [np.bincount(at, np.tile(w * column, len(active)), len(active) * k) for column in x.T]
        means = np.stack(sums, axis=1) / np.maximum(size, 1e-300)[:, None]
        active = np.where((size > 0)[:, None], means, active.reshape(-1, x.shape[1])).reshape(active.shape)
    return best, best_cost


def fit_summaries(points: DataFrame, d: int, ks: list[int], n_starts: int, seed: int, parts: int = 1) -> dict[tuple[int, int], np.ndarray]:
    """Centres of the best fit per (group, K). Each group must be a summary of bounded size, as
    one task holds it; the `n_starts` starts of a fit are dealt over `parts` tasks."""
    ship_package(points.sparkSession)
    xcols = coords(d)
    share = -(-n_starts // parts)

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        g, k, part = map(int, key)
        pdf = pdf.sort_values(xcols)
        found = fit_summary(pdf[xcols].to_numpy(), pdf["w"].to_numpy(), k, share, seed + 1000 * g + 100 * part + k)
        rows = [] if found is None else [(g, k, found[1], found[0].ravel().tolist())]
        return pd.DataFrame(rows, columns=["g", "k", "cost", "centres"])

    tasks = points.select("g", *xcols, "w", F.explode(F.array(*map(F.lit, ks))).alias("k"))
    tasks = tasks.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    spread = 4 * points.sparkSession.sparkContext.defaultParallelism
    fitted = tasks.repartition(spread, "g", "k", "part").groupBy("g", "k", "part").applyInPandas(
        fit, "g int, k int, cost double, centres array<double>"
    )
    best = fitted.groupBy("g", "k").agg(F.min_by("centres", "cost").alias("centres")).collect()
    return {(r["g"], r["k"]): np.array(r["centres"]).reshape(r["k"], d) for r in best}


def best_fits(fits: dict[Key, dict]) -> dict[tuple[int, int], dict]:
    """Lowest-cost valid fit per (group, K)."""
    best: dict[tuple[int, int], dict] = {}
    for (g, k, s), f in fits.items():
        if not f.get("valid"):
            continue
        cur = best.get((g, k))
        if cur is None or f["cost"] < cur["cost"]:
            best[(g, k)] = {**f, "start": s}
    return best


def nearest_centre(centres: np.ndarray, cols: list[Column]) -> Column:
    """0-based index of the nearest centre, as a JVM-side expression (ties to the lower index)."""
    dists = [sum((c - F.lit(float(v))) * (c - F.lit(float(v))) for c, v in zip(cols, centre)) for centre in centres]
    best_d, best_i = dists[0], F.lit(0)
    for i, dd in enumerate(dists[1:], start=1):
        best_i = F.when(dd < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(best_d, dd)
    return best_i
