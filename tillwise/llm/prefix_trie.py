"""Prefix tree of conversations: which openings they share, and what storing those once would save.

Every distinct sequence of turns is counted once, with its conversations. The sequences are sorted over
the cluster and cut into shards. A task packs each shard into a double-array trie (a node's child
for a turn is at BASE of the node plus the turn's number, if CHECK there names the node) and walks all
sequences through it. As shards are ranges of the sorted sequences, only prefixes of a shard's first
and last sequence can continue in another shard. The nodes of these two are passed on, and one more
trie over them merges their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import saved, ship_package

# A shard ends once it has so many turns.
SHARD_TURNS = 1 << 18

# Places tried for a node with several children before they go behind all others.
TRIES = 2_048


def double_array(parent: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack a tree into BASE and CHECK; also returns every node's place, the root's being 0.

    Node 0 is the root; the others come level by level, siblings together, each with its parent and
    the number of its turn. Nodes with many children are placed first; single children fill the gaps.
    """
    first = np.flatnonzero(np.diff(parent[1:], prepend=-1)) + 1
    many = np.diff(np.append(first, len(parent)))
    place, base = np.zeros(len(parent), dtype=np.int64), np.zeros(len(parent), dtype=np.int64)
    taken = np.zeros(len(parent) + int(code.max(initial=0)) + 2, dtype=bool)
    taken[0], low, top = True, 1, 1
    for i in np.argsort(-many, kind="stable")[: int((many > 1).sum())]:
        children = slice(first[i], first[i] + many[i])
        offsets = code[children] - code[children].min()
        if top + offsets.max() + TRIES >= len(taken):
            taken = np.append(taken, np.zeros(len(taken) + int(offsets.max()) + TRIES, dtype=bool))
        while taken[low]:
            low += 1
        at = top
        for start in range(low, min(low + TRIES, top), 64):
            clash = taken[np.arange(start, start + 64)[:, None] + offsets].any(axis=1)
            if not clash.all():
                at = start + int(clash.argmin())
                break
        base[parent[first[i]]] = at - code[children].min()
        place[children] = at + offsets
        taken[place[children]] = True
        top = max(top, at + int(offsets.max()) + 1)
    single = first[many == 1]
    free = np.flatnonzero(~taken)
    if len(free) < len(single):
        free = np.append(free, np.arange(len(taken), len(taken) + len(single)))
    place[single] = free[: len(single)]
    base[parent[single]] = place[single] - code[single]
    size = int(place.max()) + 1
    packed_base, check = np.zeros(size, dtype=np.int64), np.full(size, -1, dtype=np.int64)
    packed_base[place] = base
    check[place[1:]] = place[parent[1:]]
    return packed_base, check, place


class Sequences(NamedTuple):
    """Distinct sequences in order: numbers of their turns one after the other, and their bounds."""

    codes: np.ndarray
    bounds: np.ndarray


def trie_nodes(rows: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Parent and turn of every node, the root first, then level by level."""
    length = np.diff(rows.bounds)
    at, count = np.zeros(len(length), dtype=np.int64), 1
    parents, codes = [np.array([-1])], [np.array([0])]
    for depth in range(int(length.max(initial=0))):
        alive = np.flatnonzero(length > depth)
        own, code = at[alive], rows.codes[rows.bounds[alive] + depth]
        new = np.append(True, (own[1:] != own[:-1]) | (code[1:] != code[:-1]))
        at[alive] = count + np.cumsum(new) - 1
        count += int(new.sum())
        parents.append(own[new])
        codes.append(code[new])
    return np.concatenate(parents), np.concatenate(codes)


def walked(rows: Sequences, base: np.ndarray, check: np.ndarray) -> np.ndarray:
    """The place in the trie of every turn of every sequence; all take their next step together."""
    length, found = np.diff(rows.bounds), np.zeros(len(rows.codes), dtype=np.int64)
    at = np.zeros(len(length), dtype=np.int64)
    for depth in range(int(length.max(initial=0))):
        alive = np.flatnonzero(length > depth)
        turn = rows.bounds[alive] + depth
        step = base[at[alive]] + rows.codes[turn]
        if (check[step] != at[alive]).any():
            raise ValueError("a sequence left the trie")
        at[alive] = found[turn] = step
    return found


class Totals:
    """A trie of sequences, given as their turns one after the other, and sums over its nodes.

    Numbers of nodes are held at the nodes' places in the double array.
    """

    def __init__(self, turns: pa.Array, bounds: np.ndarray):
        coded = turns.dictionary_encode()
        self.rows = Sequences(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds)
        parent, code = trie_nodes(self.rows)
        self.base, self.check, place = double_array(parent, code)
        self.at = walked(self.rows, self.base, self.check)
        self.nodes, self.parent = place, np.append(-1, place[parent[1:]])
        self.size = len(self.check)
        self.depth = np.zeros(self.size, dtype=np.int64)
        length = np.diff(bounds)
        self.depth[self.at] = np.arange(len(self.at)) - np.repeat(bounds[:-1], length) + 1
        # From the deepest nodes up to the root: places of the levels.
        order = np.argsort(self.depth[place], kind="stable")
        self.levels = np.split(place[order], np.flatnonzero(np.diff(self.depth[place][order])) + 1)[::-1]

    def summed(self, values: np.ndarray, root: int) -> np.ndarray:
        out = np.zeros(self.size, dtype=np.int64)
        np.add.at(out, self.at, values)
        out[0] = root
        return out

    def smallest(self, values: np.ndarray, root: int) -> np.ndarray:
        out = np.full(self.size, np.iinfo(np.int64).max)
        np.minimum.at(out, self.at, values)
        out[0] = root
        return out

    def upwards(self, values: np.ndarray, skipped: np.ndarray | None = None) -> np.ndarray:
        """Sums over subtrees; what `skipped` nodes have does not reach their parents."""
        out = values.copy()
        for level in self.levels[:-1]:
            level = level if skipped is None else level[~skipped[level]]
            np.add.at(out, self.check[level], out[level])
        return out

    def children(self, counted: np.ndarray) -> np.ndarray:
        """How many of the `counted` places each place has as children."""
        inner = self.nodes[1:][counted[self.nodes[1:]]]
        return np.bincount(self.check[inner], minlength=self.size)


NODES = (
    "shard long, node long, parent long, edge int, turn binary, words long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def shard_nodes(shard: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of one shard.

    Nodes of its first and last sequence (`edge` 1 or 2) may have more conversations elsewhere: their
    sums leave out other such nodes, and their turns are named, so that they can be merged.
    """
    path, n, least = batch["path"], batch["n_convs"].to_numpy(), batch["conv_id"].to_numpy()
    turns, bounds = path.flatten(), path.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    length = np.diff(bounds)
    totals = Totals(turns.field("turn"), bounds)
    count = totals.summed(np.repeat(n, length), n.sum())
    first = totals.smallest(np.repeat(least, length), least.min())
    words = np.zeros(totals.size, dtype=np.int64)
    words[totals.at] = turns.field("words").to_numpy()
    turn = np.zeros(totals.size, dtype=np.int64)
    turn[totals.at] = np.arange(len(totals.at))
    ends = np.full(totals.size, -1)
    ends[np.where(length > 0, totals.at[np.maximum(bounds[1:] - 1, 0)] if len(totals.at) else 0, 0)] = np.arange(len(length))

    edge = np.zeros(totals.size, dtype=np.int32)
    edge[totals.at[bounds[-2] :]] = 2
    edge[totals.at[: bounds[1]]] = 1
    edge[0] = 1
    inside = edge == 0
    leaf = inside & (totals.children(np.ones(totals.size, dtype=bool)) == 0)
    leaves = totals.upwards(leaf.astype(np.int64), ~inside)
    kept = totals.upwards(np.where(inside, (count - 1) * words, 0), ~inside)
    children = totals.children(inside)

    at, parent = totals.nodes, totals.parent
    outer = (parent >= 0) & ~inside[parent]
    sha = batch["ends_sha256"].take(pa.array(ends[at], mask=ends[at] < 0))
    none = lambda values, mask: pa.array(values, pa.int64(), mask=mask)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(at), shard)), pa.array(at), none(parent, ~outer), pa.array(edge[at]),
            turns.field("turn").take(pa.array(turn[at], mask=inside[at] | (at == 0))), pa.array(words[at]), pa.array(first[at]),
            pa.array(totals.depth[at]), none(first[parent], outer | (parent < 0)), pa.array(count[at]), pa.array(children[at].astype(np.int64)),
            pa.array(leaves[at]), pa.array(kept[at]), sha,
        ],
        names=[c.split()[0] for c in NODES.split(", ")],
    )


def merged_edges(rows: pa.Table) -> pa.RecordBatch:
    """Merge the edge nodes of all shards, given shard by shard in order.

    Returns a row per shard and node with the totals of the merged node; `edge` is 1 for one row of
    each merged node.
    """
    sequences = []
    shard, node, edge, depth = (rows[c].to_numpy() for c in ("shard", "node", "edge", "depth"))
    for s in np.unique(shard):
        own = np.flatnonzero(shard == s)
        own = own[np.argsort(depth[own], kind="stable")]
        first, last = own[(edge[own] == 1) & (depth[own] > 0)], own[edge[own] == 2]
        sequences.append(first)
        if len(last):
            # The last sequence starts with the nodes that it shares with the first one.
            sequences.append(np.append(first[: depth[last[0]] - 1], last))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sequences])])
    row = np.concatenate(sequences).astype(np.int64)
    turns = rows["turn"].combine_chunks()
    totals = Totals(turns.take(pa.array(row)), bounds)

    # Every node of a shard counts once, though both of its sequences may pass it.
    once, places = np.unique(row, return_index=True)
    place = np.zeros(len(shard), dtype=np.int64)
    place[once] = totals.at[places]

    def total(name: str) -> np.ndarray:
        out = np.zeros(totals.size, dtype=np.int64)
        np.add.at(out, place, rows[name].to_numpy())
        return out

    count, least, words = total("n_convs"), np.full(totals.size, np.iinfo(np.int64).max), np.zeros(totals.size, dtype=np.int64)
    np.minimum.at(least, place, rows["conv_id"].to_numpy())
    words[place] = rows["words"].to_numpy()
    children = total("n_children") + totals.children(np.ones(totals.size, dtype=bool))
    leaves = totals.upwards(total("n_leaves") + np.where(children == 0, 1, 0))
    kept = totals.upwards(total("saved_tokens") + (count - 1) * words)
    sha = np.full(totals.size, -1)
    ended = np.flatnonzero(rows["ends_sha256"].is_valid().to_numpy())
    sha[place[ended]] = ended
    main = np.zeros(len(place), dtype=np.int32)
    main[np.unique(place, return_index=True)[1]] = 1
    parent = totals.check[place]
    nothing = pa.nulls(len(place), pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(shard), pa.array(node), nothing, pa.array(main), pa.nulls(len(place), pa.binary()), pa.array(words[place]),
            pa.array(least[place]), pa.array(totals.depth[place]), pa.array(least[parent], mask=parent < 0), pa.array(count[place]),
            pa.array(children[place]), pa.array(leaves[place]), pa.array(kept[place]),
            rows["ends_sha256"].combine_chunks().take(pa.array(sha[place], mask=sha[place] < 0)),
        ],
        names=rows.column_names,
    )


def end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sequence the SHA-256 of its conversations' ids, which arrive in order."""
    held, digest = None, None
    for batch in batches:
        done, ids = [], batch.column(1).cast(pa.string()).to_pylist()
        keys = batch.column(0).to_pylist()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            text = ",".join(ids[a:b]).encode()
            if keys[a] == held:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((held, digest.hexdigest()))
            held, digest = keys[a], hashlib.sha256(text)
        yield digest_rows(done)
    if digest:
        yield digest_rows([(held, digest.hexdigest())])


def digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in ((0, pa.binary()), (1, pa.string()))], names=["path_key", "ends_sha256"])


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per `conv_id` with its `path`: its turns in order, each as the hash of role and text,
    and the number of words. Turns without a number come first; equal numbers are told apart by
    role, by the first 64 characters, and then by hash. Null roles and texts are empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    row = F.struct("turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"), key.alias("key"), words.alias("words"))
    found = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("t"))
    return found.select("conv_id", F.transform("t", lambda t: F.struct(t.key.alias("turn"), t.words.alias("words"))).alias("path"))


def conversation_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the prefix tree of `sequences` (`conv_id` and `path`, see `turn_sequences`).

    Returns per node its smallest conversation `conv_id`, `depth`, `parent_conv_id`, `n_convs`,
    `n_children`, `n_leaves` (childless nodes in its subtree, itself included), `saved_tokens` (words
    that storing shared turns once saves in its subtree), and `ends_sha256` of the ids of the
    conversations that end there. No conversations give no nodes; one without turns is at the root.
    """
    ship_package(sequences.sparkSession)
    keyed = saved(sequences.withColumn("path_key", path_key(F.col("path"))))
    distinct = keyed.groupBy("path_key", "path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    # Only ids of copies meet in a task, and it reads them one after the other.
    ids = keyed.select("path_key", "conv_id").repartition("path_key").sortWithinPartitions("path_key", "conv_id")
    digests = ids.mapInArrow(end_digests, "path_key binary, ends_sha256 string")
    ready = distinct.join(digests, "path_key").select("path", "n_convs", "conv_id", "ends_sha256")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append(batch)
            turns += len(batch["path"].flatten())
            if turns >= shard_turns:
                yield shard_nodes(number, pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                number, held, turns = number + 1, [], 0
        if turns or any(b.num_rows for b in held):
            yield shard_nodes(number, pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    nodes = saved(ready.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(pack, NODES))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if sum(r.num_rows for r in rows):
            yield merged_edges(pa.Table.from_batches(rows))

    # At most two sequences of a shard of many thousand turns get here.
    edges = saved(nodes.where("edge > 0").repartition(1).sortWithinPartitions("shard", "depth").mapInArrow(merge, NODES))
    known = edges.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    inner = nodes.where("edge = 0").join(known, ["shard", "parent"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    every = inner.select(*columns, "ends_sha256").unionByName(edges.where("edge = 1").select(*columns, "ends_sha256"))
    return every.withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))


def path_key(path: Column) -> Column:
    """Hash of a whole sequence."""
    return F.unhex(F.md5(F.array_join(F.transform(path, lambda t: F.hex(t.turn)), "").cast("binary")))
