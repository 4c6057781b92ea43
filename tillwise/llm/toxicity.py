"""Toxicity scores from subword vectors.

A word is the bag of its character n-grams, so misspelt words that training never saw share most of
their vectors with the words they resemble. The vectors of a passage's words are averaged and go
through a linear softmax; vectors and softmax are trained together. A text is as toxic as its
worst passage: an insult does not fade in a long text. Training tells passages of toxic texts apart
by itself: each text teaches with the passage that scores highest at the time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.languages import is_letter
from tillwise.session import ship_package

# The model learns from at most so many labelled texts, chosen by the hash of their id, and reads no
# further text once they have so many characters together.
SAMPLE_TEXTS = 8_000
SAMPLE_CHARACTERS = 100_000_000

PASSAGE_WORDS = 32
# Lengths of the character n-grams of a word, its borders included.
GRAMS = range(3, 7)
BITS = 17
DIMENSIONS = 8

STEPS = 100
RATE, SHRINK = 0.1, 3e-5
# Words of fewer sampled texts are not learned from, only scored.
LEAST_TEXTS = 5
# One sampled text in so many is kept back to turn the softmax into probabilities.
CALIBRATION = 5

# Characters handled at once. A longer text is cut between words; passages start anew there.
CHARACTERS = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of some texts: for every word in order its text and its number among the distinct
    ones; hashes of the distinct words; their n-grams, and where each one's n-grams start."""

    text: np.ndarray
    word: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    starts: np.ndarray


def stretches(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in groups of at most about `CHARACTERS`: their numbers and (parts of) them."""
    numbers, parts, held = [], [], 0
    for i, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            end = at + CHARACTERS
            if end < len(text):
                end = max(text.rfind(" ", at, end), at) + 1 if " " in text[at:end] else end
            numbers.append(i)
            parts.append(text[at:end])
            held += len(parts[-1])
            at = end
            if held >= CHARACTERS:
                yield numbers, parts
                numbers, parts, held = [], [], 0
    if parts:
        yield numbers, parts


def words_of(numbers: list[int], parts: list[str]) -> Words:
    """Runs of letters in lower case."""
    lowered = [p.lower() for p in parts]
    points = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = is_letter()[points]
    first, end = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1, np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    text = np.repeat(numbers, [len(p) + 1 for p in lowered])[first - 1] if len(first) else first
    length = end - first
    offset = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(offset, length)
    powers = np.cumprod(np.full(length.max(initial=0) + 1, MIX))
    mixed = points[np.repeat(first, length) + place] * powers[place]
    hashes, sample, word = np.unique(np.add.reduceat(mixed, offset) if len(first) else mixed, return_index=True, return_inverse=True)
    grams, starts = hashed_grams(points, first[sample], length[sample])
    return Words(text, word, hashes, grams, starts)


def hashed_grams(points: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of these words with a mark at both ends, word by word."""
    size = length + 2
    offset = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(offset, size)
    left = np.repeat(size, size) - place
    letters = np.where((place == 0) | (left == 1), 32, points[np.repeat(first - 1, size) + place]).astype(np.uint64)
    mixed, found = letters.copy(), []
    for n in range(2, GRAMS.stop):
        mixed *= MIX
        mixed[: -n + 1] ^= letters[n - 1 :]
        mixed ^= mixed >> np.uint64(29)
        if n in GRAMS:
            found.append(np.where(left >= n, (mixed * MIX) >> np.uint64(64 - BITS), 1 << BITS).astype(np.int32))
    # All n-grams that start at a letter come together, so those of a word do.
    grams = np.stack(found, axis=1) if found else np.empty((0, 0), np.int32)
    real = grams < 1 << BITS
    starts = np.concatenate([[0], np.cumsum(real.sum(axis=1))])
    return grams[real], starts[np.append(offset, len(place))]


def passage_cuts(text: np.ndarray) -> np.ndarray:
    """Where a new passage starts in a row of words with these texts."""
    new = np.flatnonzero(np.diff(text, prepend=-1))
    place = np.arange(len(text)) - np.repeat(new, np.diff(np.append(new, len(text))))
    return np.flatnonzero(place % PASSAGE_WORDS == 0)


class ToxicityModel(NamedTuple):
    """The trained softmax applied to every n-gram's vector (its log odds), and the line that
    turns a text's highest passage into its log odds."""

    odds: np.ndarray
    slope: float
    offset: float

    def word_odds(self, words: Words) -> np.ndarray:
        return np.add.reduceat(self.odds[words.grams], words.starts[:-1]) / np.diff(words.starts)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; texts without letters count as a neutral passage."""
        highest = np.full(len(texts), -np.inf)
        for numbers, parts in stretches(texts):
            words = words_of(numbers, parts)
            if len(words.text):
                cuts = passage_cuts(words.text)
                passages = np.add.reduceat(self.word_odds(words)[words.word], cuts) / np.diff(np.append(cuts, len(words.text)))
                np.maximum.at(highest, words.text[cuts], passages)
        odds = self.slope * np.where(np.isfinite(highest), highest, 0) + self.offset
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def merged(parts: list[Words]) -> Words:
    """The words of several groups of texts as one."""
    hashes, sample, number = np.unique(np.concatenate([p.hashes for p in parts]), return_index=True, return_inverse=True)
    shift = np.cumsum([0] + [len(p.hashes) for p in parts])
    moved = np.cumsum([0] + [len(p.grams) for p in parts])
    starts = np.concatenate([p.starts[:-1] + m for p, m in zip(parts, moved)])
    sizes = np.concatenate([np.diff(p.starts) for p in parts])
    rows, new = ranges(starts[sample], sizes[sample])
    word = np.concatenate([number[p.word + s] for p, s in zip(parts, shift)])
    return Words(np.concatenate([p.text for p in parts]), word, hashes, np.concatenate([p.grams for p in parts])[rows], new)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges with these starts and sizes, and where each range begins in them."""
    new = np.concatenate([[0], np.cumsum(sizes)])
    return np.repeat(starts - new[:-1], sizes) + np.arange(new[-1]), new


def train(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Log odds of every n-gram after joint training of n-gram vectors and softmax.

    The gradient is that of all texts, each with one passage; steps are scaled as in Adam.
    """
    cuts = passage_cuts(words.text)
    size = np.diff(np.append(cuts, len(words.text)))
    first = np.flatnonzero(np.diff(words.text[cuts], prepend=-1))
    many = np.diff(np.append(first, len(cuts)))
    owner = np.repeat(np.arange(len(first)), many)
    toxic = toxic[words.text[cuts][first]]
    pairs = np.unique(words.text * len(words.hashes) + words.word)
    taught = np.bincount(pairs % len(words.hashes), minlength=len(words.hashes)) >= LEAST_TEXTS
    gram_count = np.diff(words.starts)

    vectors, softmax = np.zeros((1 << BITS, DIMENSIONS)), np.random.default_rng(1).normal(size=DIMENSIONS)
    offset = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    moments = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (vectors, softmax)]
    for step in range(1, STEPS + 1):
        word = np.add.reduceat((vectors @ softmax)[words.grams], words.starts[:-1]) / gram_count
        passage = np.add.reduceat(word[words.word], cuts) / size
        # No passage stands out in the first step, so all of them teach.
        best = np.flatnonzero(passage == np.repeat(np.maximum.reduceat(passage, first), many))
        chosen = best[np.searchsorted(best, first)] if step > 1 else np.arange(len(cuts))
        miss = 1 / (1 + np.exp(-passage[chosen] - offset)) - toxic[owner[chosen]]
        miss /= len(toxic) * (1 if step > 1 else many[owner])
        offset -= miss.sum() / 2

        places, starts = ranges(cuts[chosen], size[chosen])
        slope = np.bincount(words.word[places], np.repeat(miss / size[chosen], np.diff(starts)), len(taught))
        used = np.flatnonzero((slope != 0) & taught)
        places, starts = ranges(words.starts[used], gram_count[used])
        slope = np.bincount(words.grams[places], np.repeat(slope[used] / gram_count[used], np.diff(starts)), 1 << BITS)
        slopes = (slope[:, None] * softmax + SHRINK * vectors, slope @ vectors)
        for (value, mean, square), gradient in zip(moments, slopes):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return (vectors @ softmax).astype(np.float32)


def calibrated(odds: np.ndarray, highest: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """The model with the line that fits the kept-back texts best (logistic regression)."""
    rows, line = np.stack([highest, np.ones(len(highest))], axis=1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        curve = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, rows.T @ (toxic - chance) - 0.01 * line), -2, 2)
    return ToxicityModel(odds, max(0.0, line[0]), line[1])


def fitted(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """A model of these texts; without toxic or without clean ones, it only knows their share."""
    back = np.arange(len(texts)) % CALIBRATION == 0
    parts = [words_of(*s) for s in stretches([None if b else t for t, b in zip(texts, back)])]
    parts = [p for p in parts if len(p.text)]
    if not parts or len(set(toxic[~back])) < 2 or len(set(toxic[back])) < 2:
        share = (toxic.sum() + 0.01) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    odds = train(merged(parts), toxic)
    raw = ToxicityModel(odds, 1.0, 0.0).scores([t for t, b in zip(texts, back) if b])
    raw = np.clip(raw, 1e-12, 1 - 1e-12)
    return calibrated(odds, np.log(raw / (1 - raw)), toxic[back])


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, doc_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from the documents that `labels` (with the same id column) calls toxic (1) or not (0).

    A bounded sample (`SAMPLE_TEXTS`) is trained on in one task; the driver gets the model, a number
    per n-gram bucket. Rows with a null id or label teach nothing; repeated rows teach repeatedly.
    """
    ship_package(documents.sparkSession)
    known = labels.select(F.col(doc_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    order = F.xxhash64("id")
    chosen = known.orderBy(order, "id", "toxic").limit(SAMPLE_TEXTS)
    texts = documents.select(F.col(doc_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic", order.alias("at")).repartition(1).sortWithinPartitions("at", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, held = [], [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if held > SAMPLE_CHARACTERS:
                break
            held += len(row["text"] or "")
            texts.append(row["text"])
            toxic.append(row["toxic"])
        model = fitted(texts, np.array(toxic, dtype=float))
        yield pa.RecordBatch.from_pylist([{"odds": model.odds.tobytes(), "slope": float(model.slope), "offset": float(model.offset)}])

    found = sample.mapInArrow(fit, "odds binary, slope double, offset double").collect()
    if not found:
        # Spark runs no task over an empty sample.
        return fitted([], np.zeros(0))
    return ToxicityModel(np.frombuffer(found[0]["odds"], dtype=np.float32), found[0]["slope"], found[0]["offset"])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability, from 0 to 1, that a text is toxic; null and empty texts get one too."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), type=pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)
