"""Language-model scoring with a hashed maximum-entropy model.

Words stand in small groups. The probability of a word is that of its group times that of its place
in the group, both given the words before it. Each factor is a softmax over a few outcomes whose
features (the word before, the two before, and words further back with a gap) are hashed to a
weight table. The weights are trained on every training text by gradient steps in parallel tasks and
averaged after every round. The most frequent words have places of their own; other words
share one, where their counts tell them apart. A plain unigram score to compare with comes from the
counts alone.

Word counts grow with the corpus and never leave Spark whole: a bounded number of frequent
words is known to every task, all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root, ship_package

# Frequent words that every task knows; the rest is joined.
FREQUENT_WORDS = 1 << 19
# The most frequent words are features of their own, the rest by their last letters.
FEATURE_WORDS = 2048
# Words stand in so many groups of so many places, powers of two and equal. The most frequent words fill the first groups; all
# other words have a group by their last letters and share its places by their hash.
GROUPS, PLACES = 32, 32
ENDINGS = 16
OWN_PLACES = (GROUPS - ENDINGS) * PLACES

# Rows of either factor's weight table, 2 to this power.
ROW_BITS = 15
# Training texts are dealt over so many rounds; the tasks' weights are averaged after each, in blocks.
FIT_ROUNDS = 2
# Training tokens that one task learns from before its weights are averaged with the others'.
TASK_TOKENS = 2_000_000
WEIGHT_BLOCKS = 64
RATE = 0.3
STEP_TOKENS = 4096

SMOOTHING = 0.1
ONES = np.ones((PLACES, 1), dtype=np.float32)
# Texts tokenised at a time.
ROWS = 2_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
# A random number for every byte, for hashes of words; and whether it is punctuation.
LETTERS = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64)
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


class Tokens(NamedTuple):
    """Tokens of some texts: distinct words by hash with the class of their ending, and for every
    token its word; `bounds` are the texts' places among the tokens."""

    hashes: np.ndarray
    endings: np.ndarray
    word: np.ndarray
    bounds: np.ndarray


def tokenised(texts: pa.Array) -> Tokens:
    """Lower-case words of each text between ASCII blanks, then one end token."""
    # if_else copies the strings: Arrow's ascii_lower misreads a slice whose type was cast.
    lowered = pc.ascii_lower(pc.if_else(texts.is_null(), "", texts.cast(pa.large_string())))
    for blank in "\t\n\v\f\r":
        lowered = pc.replace_substring(lowered, blank, " ")
    # A blank more gives every text an empty last string, which stands for the end; the other
    # empty strings are blanks next to blanks.
    split = pc.split_pattern(pc.binary_join_element_wise(lowered, *pa.array(["", " "], pa.large_string())), " ")
    flat = split.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    last = np.flatnonzero(np.diff(text, append=len(texts)))
    blank = pc.equal(flat, "").to_numpy(zero_copy_only=False)
    blank[last] = False
    coded = flat.dictionary_encode()
    hashes, endings = word_hashes(coded.dictionary)
    kept = ~blank
    counts = np.bincount(text[kept], minlength=len(texts))
    return Tokens(hashes, endings, coded.indices.to_numpy()[kept], np.concatenate([[0], np.cumsum(counts)]))


def word_hashes(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (the empty one is the end of a text), and the class of its last two
    bytes before any punctuation."""
    bounds = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    first, end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    size = end - first
    place = np.arange(len(data)) - np.repeat(first, size)
    powers = np.cumprod(np.full(size.max(initial=0) + 1, FACTOR))
    # The sum up to a word's end less the one up to its start; sums wrap around alike.
    sums = np.append(np.uint64(0), np.cumsum(LETTERS[data] * powers[place], dtype=np.uint64))
    hashes = (sums[end] - sums[first] + size.astype(np.uint64)) * FACTOR
    hashes ^= hashes >> np.uint64(32)
    padded = np.concatenate([[0, 0], data])
    while (marks := (end > first) & PUNCTUATION[padded[end + 1]]).any():
        end = end - marks
    last, before = np.where(end > first, padded[end + 1], 0), np.where(end > first + 1, padded[end], 0)
    return hashes, (before * 31 + last * 17 + (last >> 4)) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of all tokens of the column `text`: `hash`, `ending`, `n`."""

    def merged(parts: list[np.ndarray]) -> np.ndarray:
        rows = np.concatenate(parts)
        hashes, first, which = np.unique(rows["hash"], return_index=True, return_inverse=True)
        out = rows[first]
        out["n"] = np.bincount(which, rows["n"]).astype(np.int64)
        return out

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                t = tokenised(batch.column(0).slice(i, ROWS))
                rows = np.empty(len(t.hashes), dtype=[("hash", "u8"), ("ending", "i8"), ("n", "i8")])
                rows["hash"], rows["ending"], rows["n"] = t.hashes, t.endings, np.bincount(t.word, minlength=len(t.hashes))
                held.append(rows[rows["n"] > 0])
            held = [merged(held)] if held else held
            # A task passes its counts on before they fill its memory.
            if held and len(held[0]) > 1 << 21:
                yield rows_of(held.pop())
        if held:
            yield rows_of(held.pop())

    def rows_of(rows: np.ndarray) -> pa.RecordBatch:
        columns = [rows["hash"].view(np.int64), rows["ending"].astype(np.int32), rows["n"]]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["hash", "ending", "n"])

    counted = texts.mapInArrow(count, "hash long, ending int, n long")
    return counted.groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words, most frequent first, and what the corpus counts say about places.

    `shared` has the number of words and of tokens for every place that words share by ending and
    hash, the most frequent words included.
    """

    def __init__(self, frequent: pa.Table, shared: np.ndarray):
        hashes, n = frequent["hash"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
        order = np.argsort(hashes)
        self.hashes, self.counts, self.rank = hashes[order], n[order], order
        self.distinct, self.total = (int(x) for x in shared.sum(axis=1))
        # Words with a place of their own leave the shared ones; each of these also has an unknown word.
        own, single = shared_place(hashes, frequent["ending"].to_numpy())[:OWN_PLACES], n[:OWN_PLACES]
        words, tokens = shared - [np.bincount(own, minlength=shared.shape[1]), np.bincount(own, single, shared.shape[1])]
        mass = np.full(GROUPS * PLACES, 1e-9)
        mass[: len(single)] = single + SMOOTHING
        mass[OWN_PLACES:] = tokens + SMOOTHING * (words + 1)
        self.log_mass = np.log10(mass)
        grouped = mass.reshape(GROUPS, PLACES)
        self.group_prior = np.log(grouped.sum(axis=1) / mass.sum()).astype(np.float32)
        self.place_prior = np.log(grouped / grouped.sum(axis=1, keepdims=True)).astype(np.float32)

    def look_up(self, t: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per distinct word: its count (-1: not frequent), place, and feature symbol."""
        shared = OWN_PLACES + shared_place(t.hashes, t.endings)
        if not len(self.hashes):
            return np.full(len(t.hashes), -1), shared, FEATURE_WORDS + t.endings
        at = np.minimum(np.searchsorted(self.hashes, t.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == t.hashes
        rank = np.where(known, self.rank[at], len(self.hashes) + FEATURE_WORDS)
        return (
            np.where(known, self.counts[at], -1),
            np.where(rank < OWN_PLACES, rank, shared),
            np.where(rank < FEATURE_WORDS, rank, FEATURE_WORDS + t.endings),
        )


def shared_place(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return endings.astype(np.int64) * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64)


def features(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed features of every token: the word before, the two before, the second and the third
    before alone, and the first with the third. Texts do not see each other."""
    place = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    back = [np.where(place >= k, np.roll(symbols, k) + 1, 0).astype(np.uint64) for k in (1, 2, 3)]
    mixed = [back[0], back[0] * np.uint64(7919) + back[1], back[1], back[2], back[0] * np.uint64(7919) + back[2]]
    return np.stack([(m + np.uint64(i << 40)) * np.uint64(0x9E3779B97F4A7C15) for i, m in enumerate(mixed)])


def table_rows(hashed: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Rows of a weight table for hashed features; for places, also by the group they are in."""
    if group is not None:
        hashed = (hashed ^ (hashed >> np.uint64(32)) ^ (group.astype(np.uint64) << np.uint64(17))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashed >> np.uint64(64 - ROW_BITS)).astype(np.uint16)


def outcome_scores(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Score of every outcome for tokens with these table rows: a log probability, but for a
    constant per token; the best outcome has 0."""
    scores = weights.take(rows[0], axis=0)
    scores += prior
    for r in rows[1:]:
        scores += weights.take(r, axis=0)
    # Halving is much faster than a maximum along short rows.
    best = scores
    while best.shape[1] > 1:
        half = best.shape[1] // 2
        best = np.maximum(best[:, :half], best[:, half:])
    scores -= best
    return scores


def factors(words: Vocabulary, weights: np.ndarray, hashed: np.ndarray, places: np.ndarray) -> list[tuple]:
    """Both factors of some tokens: weight table, prior, table rows, and outcome."""
    group, place = places // PLACES, places % PLACES
    return [
        (weights[0], words.group_prior, table_rows(hashed), group),
        (weights[1], words.place_prior.take(group, axis=0), table_rows(hashed, group), place),
    ]


def log_probabilities(words: Vocabulary, weights: np.ndarray, hashed: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of every token's place."""
    total = np.zeros(len(places))
    for table, prior, rows, outcome in factors(words, weights, hashed, places):
        scores = outcome_scores(table, prior, rows)
        total += scores[np.arange(len(outcome)), outcome] - np.log(np.exp(scores) @ ONES)[:, 0]
    return total


def whole_rows(table: np.ndarray) -> np.ndarray:
    """The rows of a table as single items, which are written faster than row by row."""
    return table.view(f"V{table.shape[1] * table.itemsize}")[:, 0]


def sums_by_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows, sorted, and the sum of the values at each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    new = np.empty(len(rows) + 1, dtype=bool)
    new[0] = new[-1] = True
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:-1])
    bounds = np.flatnonzero(new)
    first, n = bounds[:-1], bounds[1:] - bounds[:-1]
    total = values.take(order[first], axis=0)
    # Most rows occur once; only the others need adding up.
    often = np.flatnonzero(n > 1)
    if len(often):
        repeated = values.take(order[~(new[:-1] & new[1:])], axis=0)
        sums = np.add.reduceat(repeated, np.cumsum(n[often]) - n[often], axis=0)
        whole_rows(total)[often] = whole_rows(sums)
    return ordered[first].astype(np.intp), total


def gradient_steps(words: Vocabulary, weights: np.ndarray, pasts: np.ndarray, hashed: np.ndarray, places: np.ndarray) -> None:
    """One pass of gradient steps over tokens, scaled per table row by its past gradients."""
    for i in range(0, len(places), STEP_TOKENS):
        both = factors(words, weights, hashed[:, i : i + STEP_TOKENS], places[i : i + STEP_TOKENS])
        for past, (table, prior, rows, outcome) in zip(pasts, both):
            slope = outcome_scores(table, prior, rows)
            np.exp(slope, out=slope)
            slope /= slope @ ONES
            slope[np.arange(len(outcome)), outcome] -= 1
            for r in rows:
                used, total = sums_by_row(slope, r)
                squares = past[used] + np.einsum("ij,ij->i", total, total)
                past[used] = squares
                total *= (-RATE / np.sqrt(squares + 1))[:, None]
                total += table.take(used, axis=0)
                whole_rows(table)[used] = whole_rows(total)


def fit_weights(texts: DataFrame, vocabulary: Vocabulary, shared: Broadcast) -> np.ndarray:
    """Weights fitted on all rows of `text`, each in the round that its column `round` names.

    A task takes about `TASK_TOKENS` of a round's tokens, whatever the cluster's size, and starts from the
    weights of the round before; Spark averages the tasks' weights by the tokens they saw.
    `shared` is the vocabulary as sent to all tasks.
    """
    spark = texts.sparkSession
    tasks = -(-vocabulary.total // (TASK_TOKENS * FIT_ROUNDS)) or 1
    weights = np.zeros((2, 1 << ROW_BITS, PLACES), dtype=np.float32)

    for number in range(FIT_ROUNDS):
        sent = spark.sparkContext.broadcast(weights)

        def steps(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own, words, seen = sent.value.copy(), shared.value, 0
            squares = np.zeros(own.shape[:2], dtype=np.float32)
            for batch in batches:
                for i in range(0, batch.num_rows, ROWS):
                    t = tokenised(batch.column(0).slice(i, ROWS))
                    _, places, symbols = words.look_up(t)
                    gradient_steps(words, own, squares, features(symbols[t.word], t.bounds), places[t.word])
                    seen += len(t.word)
            if seen:
                # Half precision is enough for an average, and halves what travels.
                yield weight_blocks(dict(enumerate(own.reshape(WEIGHT_BLOCKS, -1))), seen, np.float16)

        share = texts.where(F.col("round") == number).select("text").coalesce(tasks)
        fitted = share.mapInArrow(steps, "block int, weights binary, tokens long")
        found = fitted.repartition("block").mapInArrow(averaged_blocks, fitted.schema).toArrow()
        for row in found.to_pylist():
            weights.reshape(WEIGHT_BLOCKS, -1)[row["block"]] = np.frombuffer(row["weights"], dtype=np.float32)
    return weights


def weight_blocks(blocks: dict[int, np.ndarray], tokens: int, kind: type) -> pa.RecordBatch:
    """Blocks of a weight table as rows."""
    return pa.RecordBatch.from_arrays(
        [
            pa.array(list(blocks), pa.int32()), pa.array([b.astype(kind).tobytes() for b in blocks.values()], pa.binary()),
            pa.array([tokens] * len(blocks), pa.int64()),
        ],
        names=["block", "weights", "tokens"],
    )


def averaged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each block of weights, weighted by tokens."""
    total: dict[int, np.ndarray] = {}
    tokens: dict[int, int] = {}
    for batch in batches:
        for row in batch.to_pylist():
            block, n = row["block"], row["tokens"]
            total[block] = total.get(block, 0) + np.frombuffer(row["weights"], dtype=np.float16).astype(np.float64) * n
            tokens[block] = tokens.get(block, 0) + n
    if total:
        yield weight_blocks({b: t / tokens[b] for b, t in total.items()}, 0, np.float32)


def frequent_words(counts: DataFrame, limit: int = FREQUENT_WORDS) -> pa.Table:
    """The most frequent words with all that are as frequent, at most `limit`, sorted."""
    level = F.floor(F.log2("n") * 16)
    levels = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    held, least = 0, None
    for at, n in levels:
        held += n
        if held > limit:
            break
        least = at
    chosen = counts.where(level >= F.lit(least)) if least is not None else counts.limit(0)
    table = chosen.select("hash", "ending", "n").toArrow()
    return table.sort_by([("n", "descending"), ("hash", "ascending")])


def shared_places(counts: DataFrame) -> np.ndarray:
    """Words and tokens of every place that words share by ending and hash."""
    place = F.col("ending") * PLACES + F.col("hash").bitwiseAND(F.lit(PLACES - 1))
    shared = np.zeros((2, ENDINGS * PLACES))
    for at, words, tokens in counts.groupBy(place).agg(F.count("*"), F.sum("n")).collect():
        shared[:, at] = words, tokens
    return shared


def score_texts(
    documents: DataFrame, is_training: str, doc_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every text with a model learned from the rows that meet the SQL condition
    `is_training`.

    Returns per row `doc_id`, `training`, `n_tokens` (words and the end), `n_known` (tokens
    seen in training), `train_tokens`, `base_score` (smoothed unigrams) and `score` (the
    model), both log10 probabilities of the whole text. Null texts are empty; rows with a null
    id are left out and not learned from; repeated rows are scored and counted each.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = documents.where(F.col(doc_col).isNotNull()).select(
        F.col(doc_col).alias("doc_id"), F.expr(is_training).alias("training"), F.col(text_col).alias("text")
    )
    training = rows.where("training")
    counts = word_counts(training.select("text")).checkpoint()
    vocabulary = Vocabulary(frequent_words(counts), shared_places(counts))
    known_words = spark.sparkContext.broadcast(vocabulary)
    rounds = F.pmod(F.xxhash64("doc_id"), F.lit(FIT_ROUNDS))
    weights = fit_weights(training.select("text", rounds.alias("round")), vocabulary, known_words)
    sent = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = known_words.value, sent.value
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                yield scored_batch(words, weights, part)

    scored = rows.mapInArrow(
        score,
        "doc_id long, training boolean, n_tokens long, n_known long, counted double, placed double, "
        "rare array<struct<hash:long,n:int>>",
    )
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.*")
    matched = rare.join(counts.select("hash", F.col("n").alias("c")), "hash")
    # A word without a count has the same term in every text; only known words need the join.
    known = matched.groupBy("row").agg(
        F.sum("n").cast("long").alias("more_known"), F.sum(F.col("n") * (F.log10(F.col("c") + SMOOTHING) - np.log10(SMOOTHING))).alias("more")
    )
    total, distinct = vocabulary.total, vocabulary.distinct
    norm = float(np.log10(total + SMOOTHING * (distinct + 1)))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(known, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * norm).alias("base_score"),
        (counted + F.col("placed")).alias("score"),
    )


def scored_batch(words: Vocabulary, weights: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Scores of some texts as far as the frequent words tell, and their other words."""
    t = tokenised(batch.column(2))
    count, places, symbols = words.look_up(t)
    word, first = t.word, t.bounds[:-1]
    term = np.log10(np.maximum(count, 0) + SMOOTHING)
    hashed, wanted = features(symbols[word], t.bounds), places[word]
    placed = np.empty(len(word))
    for i in range(0, len(word), STEP_TOKENS):
        part = wanted[i : i + STEP_TOKENS]
        log = log_probabilities(words, weights, hashed[:, i : i + STEP_TOKENS], part)
        placed[i : i + STEP_TOKENS] = log / np.log(10) - words.log_mass[part]
    rare = np.flatnonzero(count[word] < 0)
    text = np.repeat(np.arange(batch.num_rows), np.diff(t.bounds))[rare]
    pair, n = np.unique(text * len(t.hashes) + word[rare], return_counts=True)
    at = np.searchsorted(pair // max(1, len(t.hashes)), np.arange(batch.num_rows + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays(
        [pa.array(t.hashes[pair % max(1, len(t.hashes))].view(np.int64)), pa.array(n.astype(np.int32))], names=["hash", "n"]
    )
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0).cast(pa.int64()), batch.column(1), pa.array(np.diff(t.bounds)),
            pa.array(np.add.reduceat((count[word] > 0).astype(np.int64), first)), pa.array(np.add.reduceat(term[word], first)),
            pa.array(np.add.reduceat(placed, first)), pa.ListArray.from_arrays(pa.array(at), pairs),
        ],
        names=["doc_id", "training", "n_tokens", "n_known", "counted", "placed", "rare"],
    )
