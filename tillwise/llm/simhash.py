"""SimHash near-duplicates, found by BK-trees.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles. Distinct fingerprints are dealt to tasks so that any two within the radius meet:
cut into one band more than the radius, they agree in one band at least. The fingerprints of
a band value form a BK-tree, whose nodes keep their children by Hamming distance; a search
follows only edges within the radius of the node's own distance. Each tree returns a spanning
set of links, and the links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import component_roots
from tillwise.session import checkpoint_root, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# A band value with more distinct fingerprints than this is linked by common neighbours instead.
MAX_TREE = 20_000

# Pairs of a searched fingerprint and a tree node looked at together.
FRONTIER = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: 0 for a text without words; fewer words than a shingle are one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(shingle_words, len(words)) - 1
    cuts = zip(starts[: len(words) - wide].tolist(), ends[wide:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


class BKForest:
    """BK-trees of many groups of fingerprints at once, built and searched level by level."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        """`prints[i]` belongs to the tree of `groups[i]`; equal groups are consecutive."""
        self.prints = prints
        _, first, tree = np.unique(groups, return_index=True, return_inverse=True)
        self.roots = first[tree]
        edges, children = [], []
        waiting = np.flatnonzero(self.roots != np.arange(len(prints)))
        at = self.roots[waiting]
        while len(waiting):
            # Each waiting fingerprint goes down the edge with its distance; the first one makes the edge's child.
            edge = at * 65 + np.bitwise_count(prints[waiting] ^ prints[at])
            made, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(made)
            children.append(waiting[first])
            stays = np.ones(len(waiting), dtype=bool)
            stays[first] = False
            at, waiting = waiting[first][which][stays], waiting[stays]
        order = np.argsort(edges := np.concatenate([np.zeros(0, np.int64), *edges]))
        self.edges, self.children = edges[order], np.concatenate([np.zeros(0, np.int64), *children])[order]

    def search(self, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (wanted, found) of fingerprints of one tree that differ in `radius` bits at most."""
        query, node = wanted, self.roots[wanted]
        while len(query):
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            query = np.repeat(query, many)
            node = self.children[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest known index of a component) after linking every a[i] to b[i]."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels != (jumped := labels[labels])).any():
            labels = jumped


def tree_links(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within the radius in any group; at most one per row."""
    order = np.argsort(groups, kind="stable")
    groups, prints = groups[order], prints[order]
    forest, labels = BKForest(groups, prints), np.arange(len(prints))
    _, sizes = np.unique(groups, return_counts=True)
    # Searches are run together as long as their trees' nodes stay within the frontier.
    cost = np.cumsum(np.repeat(sizes, sizes)) // FRONTIER
    for wanted in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(cost)) + 1):
        for a, b in forest.search(wanted, radius):
            labels = joined_labels(labels, a, b)
    linked = labels != np.arange(len(prints))
    return prints[linked], prints[labels[linked]]


def band_keys(value: Column, bands: int) -> Column:
    """The bands of a 64-bit value, each with its number."""
    cuts = [64 * i // bands for i in range(bands + 1)]
    keys = [
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(F.shiftleft(value, 64 - b), 64 - b + a).alias("part"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]
    return F.explode(F.array(*keys))


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (`src`, `dst`) that connect all distinct fingerprints `print` (long) of which one
    reaches the other by steps of at most `radius` bits (at most 2)."""
    banded = prints.select("print", band_keys(F.col("print"), radius + 1).alias("key")).select("print", "key.*")
    sizes = banded.groupBy("band", "part").count()
    crowded = sizes.where(F.col("count") > MAX_TREE).select("band", "part").checkpoint()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(x.column(0).to_numpy(), x.column(1).to_numpy()) for x in batches]
        if columns:
            groups, prints = (np.concatenate(x) for x in zip(*columns))
            a, b = tree_links(groups, prints.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["src", "dst"])

    trees = banded.join(crowded, ["band", "part"], "left_anti") if crowded.head(1) else banded
    keyed = trees.select(F.xxhash64("band", "part").alias("key"), "print").repartition("key")
    found = keyed.mapInArrow(links, "src long, dst long")
    if not crowded.head(1):
        return found
    # Two values within two bits have a common neighbour within one bit of both, and only 65
    # values have a given neighbour: no group is large, however crowded the band value is.
    hot = banded.join(crowded, ["band", "part"], "left_semi").select("print").distinct()
    flips = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    steps = F.array(F.col("print")) if radius == 0 else flips
    shared = hot.select("print", F.explode(steps).alias("neighbour")).groupBy("neighbour")
    stars = shared.agg(F.min("print").alias("dst"), F.collect_list("print").alias("all")).where(F.size("all") > 1)
    if radius == 1:
        stars = stars.where(F.array_contains("all", F.col("neighbour"))).withColumn("dst", F.col("neighbour"))
    return found.unionByName(stars.select(F.explode("all").alias("src"), "dst").where("src <> dst"))


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the
    smallest document id reachable by steps of at most `max_bits` (0 to 2) differing bits.

    Texts without words share the fingerprint 0 and are linked like any other. Rows with a
    null id are left out; repeated rows stay.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)

    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    rows = documents.select(F.col(doc_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    printed = rows.select("doc_id", F.arrow_udf(prints, "long").asNondeterministic()("text").alias("print")).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = component_roots(fingerprint_links(distinct.select("print"), max_bits))
    members = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
    members = members.select("print", "first", F.coalesce("root", "print").alias("root"))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(least, "root").select("print", "component_id")
    return printed.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
