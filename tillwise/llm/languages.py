"""Language identification of mixed texts by expectation-maximisation.

Every language has a table of letter-trigram likelihoods, counted over all labelled texts. A
text is taken as a mixture of languages, word by word: expectation-maximisation estimates how
much of it each language wrote. How many languages a text has is decided by its likelihood
less a penalty for every further language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import ship_package

# Trigrams are hashed to this many buckets; a language's table has as many numbers.
BUCKETS = 1 << 16
UNKNOWN = "und"

# Letters handled at once; longer texts are scored in several steps.
LETTERS = 1 << 20
STEPS = 12


@functools.lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def letter_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter of the texts, in lower case: the bucket of the trigram that ends with
    it (all that is no letter counts as a blank), the number of its word, and its text's."""
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("  ".join(["", *lowered]).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letters = is_letter()[points]
    points = np.where(letters, points, 32)
    mixed = (points[2:] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[:-2] * 0xC2B2AE3D) & 0xFFFFFFFF
    at = np.flatnonzero(letters[2:])
    starts = letters[2:] & ~letters[1:-1]
    text = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in lowered])[at + 2] if len(at) else at
    return ((mixed ^ (mixed >> 15)) % BUCKETS)[at], np.cumsum(starts)[at] - 1, text


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about `LETTERS` characters together."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= LETTERS:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def trigram_counts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each language's texts have each trigram bucket: `lang`, `bucket`, `n`."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                names = sorted(set(langs[a:b]))
                which = np.array([names.index(x) for x in langs[a:b]])
                bucket, _, text = letter_trigrams(texts[a:b])
                found = np.bincount(which[text] * BUCKETS + bucket, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, n in zip(names, found):
                    totals[name] = totals.get(name, 0) + n
        for name, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    labelled = documents.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counted = labelled.where("lang is not null and text is not null").mapInArrow(count, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Trigram likelihoods of the learned languages; its size is `BUCKETS` times their number."""

    def __init__(self, counts: pa.Table):
        langs = counts["lang"].to_pylist()
        self.langs = sorted(set(langs))
        index = {x: i for i, x in enumerate(self.langs)}
        table = np.zeros((BUCKETS, len(self.langs)))
        table[counts["bucket"].to_numpy(), [index[x] for x in langs]] = counts["n"].to_numpy()
        self.log = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)

    def word_likelihoods(self, bucket: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log likelihood of every word in every language."""
        out = np.zeros((int(word[-1]) + 1, len(self.langs)))
        for i in range(0, len(bucket), LETTERS):
            part = word[i : i + LETTERS]
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            out[part[cuts]] += np.add.reduceat(self.log[bucket[i : i + LETTERS]], cuts, axis=0)
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Main language and its share of every text."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not self.langs:
            return out
        for a, b in slices(texts):
            bucket, word, text = letter_trigrams(texts[a:b])
            if len(bucket):
                cuts = np.flatnonzero(np.diff(text[np.flatnonzero(np.diff(word, prepend=-1))], prepend=-1))
                share = mixture_shares(self.word_likelihoods(bucket, word), cuts)
                best = share.argmax(axis=1)
                for i, k, s in zip(np.unique(text).tolist(), best.tolist(), share.max(axis=1).tolist()):
                    out[a + i] = (self.langs[k], min(1.0, s))
        return out


def mixture_shares(likelihoods: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Share of every language in every text; a text's words start at its cut.

    The languages of a text are ranked by their shares in a mixture of all; of the sets of the
    first 1, 2, ... languages, the one with the largest likelihood less the penalty is kept.
    A further language costs half the logarithm of the number of words, as in the Bayesian
    information criterion, and one unit per tenth of the words: a real second language explains
    its words better by far more than chance does.
    """
    many = np.diff(np.append(cuts, len(likelihoods)))
    top = likelihoods.max(axis=1, keepdims=True)
    chance = np.exp(likelihoods - top)
    text = np.repeat(np.arange(len(cuts)), many)
    base = np.add.reduceat(top[:, 0], cuts)

    def fit(share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            joint = chance * share[text]
            total = joint.sum(axis=1, keepdims=True)
            share = np.add.reduceat(joint / np.maximum(total, 1e-300), cuts, axis=0) / many[:, None]
        total = np.maximum((chance * share[text]).sum(axis=1), 1e-300)
        return share, base + np.add.reduceat(np.log(total), cuts)

    mixed, _ = fit(np.full((len(cuts), likelihoods.shape[1]), 1 / likelihoods.shape[1]), STEPS)
    rank = np.argsort(np.argsort(-mixed, axis=1, kind="stable"), axis=1)
    best, value = None, None
    for k in range(1, likelihoods.shape[1] + 1):
        if k > 1 and not (np.where(rank == k - 1, mixed, 0) > 0.01).any():
            break
        chosen = np.where(rank < k, np.maximum(mixed, 1e-6), 0)
        share, log = fit(chosen / chosen.sum(axis=1, keepdims=True), 0 if k == 1 else 3)
        log = log - (k - 1) * (0.5 * np.log(many) + 0.1 * many)
        if best is None:
            best, value = share, log
        else:
            better = log > value
            best, value = np.where(better[:, None], share, best), np.maximum(log, value)
    return best


def learn_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all documents with a text and a language. The driver gets a number per
    language and bucket, whatever the size of the corpus."""
    return LanguageModel(trigram_counts(documents, text_col, lang_col).toArrow())


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of `lang_pred` and `score` (the language's share of the text, 0 to 1) for every
    text; `und` with score 0 if the text is null or has no letter."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([{"lang_pred": x, "score": s} for x, s in model.predict(texts.to_pylist())], type=kind)

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double>").asNondeterministic()(text)
