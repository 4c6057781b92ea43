"""Conversation tries and vector clusters against brute force; toxicity by held-out accuracy."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm.prefix_trie import conversation_trie, double_array, turn_sequences
from tillwise.llm.table_kmeans import cluster_vectors
from tillwise.llm.toxicity import learn_toxicity, toxicity


def prefix_nodes(conversations):
    """(smallest id, depth, parent's id, members, children, leaves, saved words, digest) of all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) if k else 0
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(m) - 1) * words
            leaves[k[:d]] += not children[k]
    digest = lambda k: hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest()
    return sorted(
        (min(m), len(k), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k], digest(k))
        for k, m in members.items()
    )


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 18])
def test_trie_nodes_equal_all_prefixes(spark, shard_turns):
    rng = np.random.default_rng(shard_turns)
    texts = ["yes", "no way", "", "three words\there", "É x"]
    talks = {c: tuple(("user" if d % 2 else "", texts[i]) for d, i in enumerate(rng.integers(0, 5, rng.integers(1, 7)))) for c in range(300)}
    # A third of all conversations are copies, and some go on after them; one is long.
    talks |= {c: (("user", "yes"),) * 3 for c in range(300, 450)} | {450 + d: (("user", "yes"),) * (3 + d) for d in range(5)}
    talks[1000] = tuple(("user", str(i)) for i in range(500))
    rows = [(c, d or None, r or None, t or None, "x") for c, turns in talks.items() for d, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "left out", "x"))
    sequences = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string"))
    # A conversation without turns is a member of the root.
    silent = sequences.where("conv_id = 0").select(F.lit(2000).cast("long").alias("conv_id"), F.slice("path", 1, 0).alias("path"))
    found = conversation_trie(sequences.unionByName(silent), shard_turns).collect()
    got = sorted(tuple(-1 if v is None else v for v in r) for r in found)
    assert got == prefix_nodes(talks | {2000: ()})


def test_trie_of_no_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(turn_sequences(nothing)).count() == 0


def test_double_array_finds_exactly_its_children():
    rng = np.random.default_rng(2)
    # Level by level: every node of a level gets up to six children with numbers far apart.
    parent, code, level = [-1], [0], [0]
    for _ in range(5):
        new = []
        for node in level:
            for c in sorted(rng.choice(3000, rng.integers(0, 7) if node else 40, replace=False).tolist()):
                new.append(len(parent))
                parent.append(node)
                code.append(c)
        level = new
    base, check, place = double_array(np.array(parent), np.array(code))
    assert len(set(place.tolist())) == len(parent)
    children = {(p, c): i for i, (p, c) in enumerate(zip(parent, code)) if i}
    for node in range(0, len(parent), 7):
        steps = base[place[node]] + np.arange(3000)
        inside = (steps >= 0) & (steps < len(check))
        found = np.flatnonzero(inside & (check[np.where(inside, steps, 0)] == place[node]))
        assert found.tolist() == sorted(c for p, c in children if p == node)


def test_clusters_equal_direct_distances(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 8)) * 2, 1).astype(np.float32)
    vectors[200:] = vectors[200]
    odd = [None, [1.0] * 7, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("-inf")] + [1.0] * 7, [1e30] * 8]
    rows = [(i, v.tolist(), 9) for i, v in enumerate(vectors)] + [(1000 + i, v, 9) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    found = {r.vec_id: r for r in cluster_vectors(frame, dimensions=8, scale=10, clusters=12, rounds=3, seed=7).collect()}
    whole = np.floor(vectors.astype(np.float64) * 10).astype(np.int64)
    first = sorted(range(300), key=lambda i: hashlib.sha256(f"7:{i}".encode()).hexdigest())[:12]
    centres = whole[first]
    for r in range(4):
        distance = ((whole[:, None] - centres) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if r < 3:
            centres = np.array([whole[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c for k, c in enumerate(centres)])
    least = distance.min(axis=1)
    assert set(found) == set(range(300))
    for i, r in found.items():
        assert (r.cluster, r.distance, r.centroid) == (cluster[i], least[i], centres[cluster[i]].tolist())
        assert (r.cluster_inertia, r.inertia) == (least[cluster == cluster[i]].sum(), least.sum())
    assert cluster_vectors(frame.limit(0), dimensions=8).count() == 0
    assert {r.distance for r in cluster_vectors(frame.where("vec_id < 3"), dimensions=8).collect()} == {0}


def test_toxicity_of_unseen_texts_and_misspelt_words(spark):
    # Insults made up for the test, one or two of them among many ordinary words.
    rng = np.random.default_rng(6)
    plain = ["".join(rng.choice(["ba", "lo", "ti", "ne", "su", "ri"], 3)) for _ in range(80)]
    text = lambda i, bad: " ".join([*rng.choice(plain, 60 + i % 300), *bad, *rng.choice(plain, 40)])
    insults = ["grumpfkopf", "Zwackel"]
    rows = [(i, text(i, [insults[i % 2]] if i % 5 == 0 else []), i, 0) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic long, score long")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(documents, labels.where("doc_id is null or doc_id < 450"))
    scored = documents.where("doc_id >= 450").select("doc_id", toxicity(model, F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 5 == 0) for r in scored) and len(scored) == 150
    odd = [text(1, ["GRUMPFKOPFF"]), text(1, ["zwackell!"]), text(1, []), None, "", "12 !", " ".join([text(1, [])] * 3000 + ["grumpfkopf"])]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "n int, text string")
    scores = [r.s for r in frame.select("n", toxicity(model, F.col("text")).alias("s")).orderBy("n").collect()]
    assert [s >= 0.5 for s in scores] == [True, True, False, False, False, False, True]


def test_toxicity_without_examples(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = learn_toxicity(documents, known)
        assert all(0 <= r.s < 0.5 for r in documents.select(toxicity(model, F.col("text")).alias("s")).collect())
