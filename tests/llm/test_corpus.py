"""Duplicates, languages, quality, scores, vectors and chats against brute force on small rows."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillwise.llm import line_quality, maxent, simhash
from tillwise.llm.chat_format import conversation_digests, format_conversations, loss_text, parsed_turns
from tillwise.llm.languages import learn_languages, predicted_language
from tillwise.llm.line_quality import text_rules, with_quality_rules
from tillwise.llm.maxent import score_texts
from tillwise.llm.vector_graph import nearest_neighbours

DOCS = "doc_id long, text string, lang string, source string, kept string"


def components(values, radius):
    """Smallest index reachable from each value, by comparing all pairs."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= radius and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("crowded", [False, True])
def test_fingerprint_links_find_all_components(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "MAX_TREE", 3 if crowded else 20_000)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12).tolist()
    values = sorted({c ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (12, 2))} | {0, 1 << 63})
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "print long")).collect()
    label = list(range(len(values)))
    place = {s[0]: i for i, s in enumerate(signed)}
    for a, b in links:
        assert a != b
        low, high = sorted((label[place[a]], label[place[b]]))
        label = [low if x == high else x for x in label]
    assert label == components(values, 2)


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(4, text), (2, text.upper()), (9, None), (7, ""), (7, ""), (8, "a completely different text about other things"), (None, "x")]
    found = simhash.near_duplicates(spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], DOCS))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(2, 2), (4, 2), (7, 7), (7, 7), (8, 8), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_languages_of_mixed_and_odd_texts(spark):
    english, german = "the cat sat on the mat and then went home ", "der hund und die katze sind nicht im haus "
    rows = [(i, english * 3, "en") for i in range(5)] + [(i, german * 3, "de") for i in range(5, 10)] + [(10, None, "en"), (11, "12 34!", None)]
    documents = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    asked = spark.createDataFrame([(1, english), (2, german * 3 + english), (3, None), (4, " 5 "), (5, "")], "doc_id long, text string")
    answer = asked.select("doc_id", predicted_language(learn_languages(documents), F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang_pred for r in answer] == ["en", "de", "und", "und", "und"]
    assert answer[0].p.score > 0.99 and 0.6 < answer[1].p.score < 0.9
    nothing = learn_languages(documents.limit(0))
    assert asked.select(predicted_language(nothing, F.col("text")).alias("p")).first().p.lang_pred == "und"


def test_quality_rules(spark):
    r = text_rules("a b c a b c\nx # y\n\nx # y\n \n", None)
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (12, 12, 2, 1, 12)
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"menu{k}" for k in range(70))
    rows = [(i, f"{menu}\n{words(i)}" if i < 30 else words(i), None, "host" if i % 2 else None, "x") for i in range(60)]
    found = with_quality_rules(spark.createDataFrame(rows, DOCS), min_documents=5).select("doc_id", "kept", "_quality").collect()
    assert all(r.kept == "x" and r._quality.kept == (r.doc_id >= 30) for r in found) and len(found) == 60
    assert {r._quality.clean_text for r in found if r.doc_id < 30} == {words(i) for i in range(30)}


@pytest.mark.parametrize("shuffled", [False, True])
def test_shared_lines_of_a_large_host_are_removed(spark, monkeypatch, shuffled):
    if shuffled:
        monkeypatch.setattr(line_quality, "maybe_broadcast", lambda side: side)
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    # 25 of 400 documents have the notice; it is most of the text in five of them.
    notice = words("notice", 60)
    rows = [(i, f"{words(i, 20 if i < 5 else 90)}\n{notice}" if i < 25 else words(i, 60), None, "host", "x") for i in range(400)]
    found = with_quality_rules(spark.createDataFrame(rows, DOCS)).select("doc_id", "_quality.*").collect()
    assert {r.doc_id: r.clean_text for r in found if r.clean_text} == {i: words(i, 20 if i < 5 else 90) for i in range(25)}
    assert {r.doc_id for r in found if not r.kept} == set(range(5)) and len(found) == 400


def test_scores_against_counts(spark):
    # Capitals, blanks of all kinds, and texts without words.
    texts = ["The cat\tsat", "the cat ran. The end", None, "", "  unseen\x0bWords É ", "the the the"]
    rows = [(i, t, None, None, "x") for i, t in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, DOCS), "doc_id <> 4").orderBy("doc_id").collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [" "] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i != 4 for w in ws)
    total = sum(counts.values())
    for ws, r in zip(words, found, strict=True):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0


def test_scores_of_unseen_texts_use_the_order_of_words(spark):
    ordered = [(i, "red green blue " * (40 + i), None, None, "x") for i in range(60)]
    found = score_texts(spark.createDataFrame(ordered, DOCS), "doc_id % 10 <> 0").where("not training").collect()
    assert len(found) == 6
    # Three words that are equally frequent, but each is certain after the one before it.
    assert all(r.score > 0.5 * r.base_score for r in found)


def test_scores_tell_words_of_one_ending_apart_by_context(spark):
    # Each of forty words is always followed by its own word with the same ending.
    pairs = [(f"red{k}", f"x{k}ing") for k in range(40)]
    # More frequent words stand before them.
    others = " ".join(f"other{k}" for k in range(40)) + " "
    text = lambda i: others * 5 + " ".join(" ".join(pairs[(i * 7 + k * k) % 40]) for k in range(60))
    swapped = " ".join(f"{pairs[k][0]} {pairs[(k + 1) % 40][1]}" for k in range(40))
    rows = [(i, text(i), None, None, "x") for i in range(1, 300)]
    rows += [(1000, " ".join(map(" ".join, pairs)), None, None, "x"), (1001, swapped, None, None, "x")]
    right, wrong = score_texts(spark.createDataFrame(rows, DOCS), "doc_id < 1000").where("not training").orderBy("doc_id").collect()
    assert right.base_score == pytest.approx(wrong.base_score) and right.score > wrong.score + 20


def test_nearest_neighbours_of_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [0.0] * 16), (440, [None] + [1.0] * 15), (460, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, "vec_id % 20 = 0", k=10, shard_vectors=150).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 400, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        near = [i for i in np.lexsort((np.arange(400), -(exact * exact[q]).sum(axis=1))) if i != q][:10]
        assert [r for r, *_ in own] == list(range(1, 11))
        hits += len({v for _, v, _ in own} & set(near))
    assert {r.query_id for r in found} == set(range(0, 400, 20)) and hits >= 0.9 * 200


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that hold the markers, backslashes and nothing at all.
    nasty = ["<|end|>", "<\\|end|> <|turn|>", "\\", "<", "|x|>", "", None, "### Assistant: </turn>"]
    part = "type string, text string, ref string, n_tokens int"
    rows = [(1, i, ["user", "assistant", None][i % 3], [("text", t, None, None)]) for i, t in enumerate(nasty)]
    rows += [(2, 0, "user", [("text", "see ", None, None), ("image", None, "a.png", None), ("audio", None, "b.wav", 7)]), (2, 1, "assistant", None)]
    made = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<struct<{part.replace(' ', ':').replace(',:', ',')}>>"))
    read = made.select("conv_id", parsed_turns(F.col("formatted")).alias("t"), loss_text(F.col("formatted"), F.col("loss")).alias("l"), "attachments", "attachment_tokens")
    first, second = read.orderBy("conv_id").collect()
    assert [(t.role, t.text) for t in first.t] == [(r[2] or "", r[3][0][1] or "") for r in rows[:8]]
    assert first.l == "".join(r[3][0][1] or "" for r in rows[:8] if r[2] == "assistant")
    assert [(a.type, a.ref, a.n_tokens) for a in second.attachments] == [("image", "a.png", 256), ("audio", "b.wav", 7)]
    assert second.attachment_tokens == 263 and conversation_digests(made).count() == 2


def test_probabilities_of_all_words_add_up_to_one():
    rng = np.random.default_rng(7)
    # 900 words, most of which share a place with others.
    hashes = np.unique(rng.integers(0, 2**63, 900).astype(np.uint64))
    ending, n = rng.integers(0, maxent.ENDINGS, len(hashes)), np.sort(rng.integers(1, 500, len(hashes)))[::-1]
    shared = np.zeros((2, maxent.ENDINGS * maxent.PLACES))
    at = maxent.shared_place(hashes, ending)
    np.add.at(shared, (slice(None), at), [np.ones(len(n)), n])
    words = maxent.Vocabulary(pa.table({"hash": hashes.view(np.int64), "ending": ending, "n": n}), shared)
    weights = rng.normal(size=(2, 1 << maxent.ROW_BITS, maxent.PLACES)).astype(np.float32)
    places = np.arange(maxent.GROUPS * maxent.PLACES)
    context = np.repeat(rng.integers(0, 2**63, (5, 1)).astype(np.uint64), len(places), axis=1)
    chance = np.exp(maxent.log_probabilities(words, weights, context, places))
    assert chance.sum() == pytest.approx(1, abs=1e-5)
    # The shares of the words at each place, and of one unknown word at each shared place.
    own = np.where(np.arange(len(n)) < maxent.OWN_PLACES, np.arange(len(n)), maxent.OWN_PLACES + at)
    share = np.bincount(own, n + 0.1, len(places)) + np.where(places < maxent.OWN_PLACES, 0, 0.1)
    assert np.allclose(share / 10**words.log_mass, 1)
