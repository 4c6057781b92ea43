"""Nearest neighbours by largest inner product, found in robust-pruned graphs.

Distinct vectors are dealt to shards of bounded size. Each shard is a directed graph: a
greedy search for a vector proposes its neighbours, and of those only diverse ones stay, an
edge being dropped if a kept neighbour is clearly closer to its end. Queries walk every
shard's graph with a beam, in blocks; the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root, ship_package

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 128
RELAXATION = 1.2
ENTRIES = 16


def entry_nodes(n: int) -> np.ndarray:
    """Where searches of a graph with `n` nodes start."""
    return np.random.default_rng(n).permutation(n)[:ENTRIES].astype(np.int32)


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes (-1: none) in the beam of each query when it ends, largest inner product
    first, and their inner products with it."""
    many = len(queries)
    rows = np.arange(many)[:, None]
    entries = entry_nodes(len(points))
    seen = np.zeros((many, len(points)), dtype=bool)
    found = np.tile(entries, (many, 1))
    near = queries @ points[entries].T
    seen[:, entries] = True
    open_ = np.ones(found.shape, dtype=bool)
    while True:
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        found, near, open_ = found[rows, order], near[rows, order], open_[rows, order]
        pick = open_.argmax(axis=1)
        going = open_[rows[:, 0], pick]
        if not going.any():
            return found, near
        open_[rows[:, 0], pick] = False
        new = np.where(going[:, None], edges[found[rows[:, 0], pick]], -1)
        fresh = (new >= 0) & ~seen[rows, new]
        where, column = np.nonzero(fresh)
        seen[where, new[where, column]] = True
        score = np.full(new.shape, -np.inf, dtype=np.float32)
        score[where, column] = np.einsum("nd,nd->n", points[new[where, column]], queries[where])
        found, near = np.concatenate([found, np.where(fresh, new, -1)], axis=1), np.concatenate([near, score], axis=1)
        open_ = np.concatenate([open_, fresh], axis=1)


class VectorGraph:
    """A graph over a few thousand vectors. Vectors get one more component that makes them
    equally long, so that the largest inner product is also the smallest distance."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relaxation: float = RELAXATION):
        norms = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
        square = float(norms.max())
        last = np.sqrt(np.maximum(0, 1 - norms / square))
        self.points = np.concatenate([vectors / np.sqrt(square), last[:, None]], axis=1).astype(np.float32)
        n = len(vectors)
        rng = np.random.default_rng(n)
        # Lists may grow to twice the degree before they are pruned; -1 marks free places.
        self.edges = np.full((n, 2 * degree), -1, dtype=np.int32)
        first = min(degree, n - 1)
        if first > 0:
            self.edges[:, :first] = (np.arange(n)[:, None] + rng.integers(1, n, (n, first))) % n
        for relaxed in (1.0, relaxation) if n > 1 else ():
            for part in np.array_split(rng.permutation(n), -(-n // 1024)):
                found, _ = beam_search(self.points, self.edges, self.points[part], beam)
                self.edges[part] = self._pruned(part, np.concatenate([found, self.edges[part]], axis=1), degree, relaxed)
                self._link_back(part, degree, relaxed)

    def _pruned(self, nodes: np.ndarray, found: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
        """At most `degree` diverse neighbours of each node among those found (-1: none)."""
        found = np.sort(found, axis=1)
        alive = (found >= 0) & (found != nodes[:, None])
        alive[:, 1:] &= found[:, 1:] != found[:, :-1]
        points = self.points[found]
        far = 2 - 2 * np.einsum("nmd,nd->nm", points, self.points[nodes])
        kept = np.full((len(nodes), self.edges.shape[1]), -1, dtype=np.int32)
        rows = np.arange(len(nodes))
        for i in range(degree):
            best = np.where(alive, far, np.inf).argmin(axis=1)
            any_left = alive[rows, best]
            if not any_left.any():
                break
            kept[:, i] = np.where(any_left, found[rows, best], -1)
            between = 2 - 2 * np.einsum("nmd,nd->nm", points, points[rows, best])
            # Distances are squares here, so the relaxation is squared too.
            alive &= relaxed**2 * between > far
            alive[rows, best] = False
        return kept

    def _link_back(self, nodes: np.ndarray, degree: int, relaxed: float) -> None:
        """Give the new neighbours of `nodes` an edge back, and prune lists that are full."""
        source = np.repeat(nodes, self.edges.shape[1])
        target = self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        while len(target):
            # One new edge per target at a time.
            goal, first = np.unique(target, return_index=True)
            new = source[first]
            has = (self.edges[goal] == new[:, None]).any(axis=1)
            goal, new = goal[~has], new[~has]
            full = goal[self.edges[goal, -1] >= 0]
            for part in np.array_split(full, -(-len(full) // 1024)) if len(full) else ():
                self.edges[part] = self._pruned(part, self.edges[part], degree, relaxed)
            self.edges[goal, (self.edges[goal] >= 0).sum(axis=1)] = new
            rest = np.ones(len(target), dtype=bool)
            rest[first] = False
            source, target = source[rest], target[rest]


def usable(vector: str) -> str:
    """SQL condition: a vector without null or non-finite components that is not all zero."""
    bad = "x is null or isnan(x) or abs(x) = double('infinity')"
    return f"{vector} is not null and not exists({vector}, x -> {bad}) and exists({vector}, x -> x <> 0)"


def smallest_per_group(rows: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """The `k` smallest values of each group; a large group is cut down in parts first."""
    parts = Window.partitionBy(group, "_part").orderBy(value)
    cut = rows.withColumn("_part", F.pmod(F.hash(value), F.lit(64))).withColumn("_n", F.row_number().over(parts))
    whole = Window.partitionBy(group).orderBy(value)
    return cut.where(F.col("_n") <= k).withColumn("_n", F.row_number().over(whole)).where(F.col("_n") <= k).drop("_part")


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_vectors: int = SHARD_VECTORS, beam: int = SEARCH_BEAM,
) -> DataFrame:
    """For each row that meets the SQL condition `is_query`, the `k` other rows found with the
    largest inner product: `query_id`, `rank` (from 1), `vec_id`, `score` (in double
    precision), ties to the smaller id.

    Null, zero and non-finite vectors take no part, nor do rows with a null id. Equal vectors
    are one node of a graph and stand for their `k` + 1 smallest ids, which is all a result
    can hold. Vectors of different lengths are not compared.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"),
        F.expr(is_query).alias("query"),
    ).where(f"id is not null and {usable('vector')}")
    rows = rows.withColumn("same", F.xxhash64("vector"))
    members = smallest_per_group(rows.select("same", "id").distinct(), "same", "id", k + 1).checkpoint()
    nodes = members.where("_n = 1").select("same", "id")
    distinct = rows.join(nodes, ["same", "id"], "left_semi").dropDuplicates(["id"])
    shards = max(1, -(-nodes.count() // shard_vectors))
    queries = rows.where("query").dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    vector = F.struct(F.col("same").alias("id"), "vector")
    dealt = distinct.select(F.size("vector").cast("long").alias("size"), F.pmod(F.xxhash64("same"), F.lit(shards)).alias("shard"), vector.alias("v"))
    dealt = dealt.repartitionByRange(shards, "shard", "size").groupBy("shard", "size").agg(F.collect_list("v").alias("vectors"))
    asked = queries.select(F.size("vector").cast("long").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.struct("id", "vector").alias("v"))
    asked = asked.groupBy("block", "size").agg(F.collect_list("v").alias("queries"))

    def arrays(cell: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        return cell.field("id").to_numpy(), cell.field("vector").flatten().to_numpy().reshape(len(cell), -1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, cell in zip(*(batch.column(i) for i in range(3))):
                ids, points = arrays(cell.values)
                row = {"shard": shard.as_py(), "size": size.as_py(), "ids": ids.tobytes(), "points": points.tobytes()}
                yield pa.RecordBatch.from_pylist([row | {"edges": VectorGraph(points).edges.tobytes()}])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, points, edges = (np.frombuffer(batch.column(c)[i].as_py(), dtype=t) for c, t in ((0, "i8"), (1, "f4"), (2, "i4")))
                asked, wanted = arrays(batch.column(3)[i].values)
                points = points.reshape(len(ids), -1)
                found, _ = beam_search(points, edges.reshape(len(ids), -1), wanted, max(beam, 2 * k))
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                score = (points[node].astype(np.float64) * wanted[query].astype(np.float64)).sum(axis=1)
                order = np.lexsort((-score, query))
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                best = order[rank <= k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[query[best]]), pa.array(ids[node[best]]), pa.array(score[best])], names=["query_id", "same", "score"]
                )

    index = dealt.mapInArrow(build, "shard long, size long, ids binary, points binary, edges binary").checkpoint()
    pairs = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long"))
    # Each pair of a query block and a shard is one search; they are spread over all tasks.
    met = pairs.join(index, ["shard", "size"]).repartition(blocks * shards)
    found = met.select("ids", "points", "edges", "queries").mapInArrow(search, "query_id long, same long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "first")
    firsts = members.where("_n = 1").select("same", F.col("id").alias("first"))
    top = found.join(firsts, "same").withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    others = top.join(members.select("same", F.col("id").alias("vec_id")), "same").where("vec_id <> query_id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
