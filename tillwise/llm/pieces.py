"""SentencePiece encoding and decoding with a batched Viterbi search.

The vocabulary and its scores come from a SentencePiece model file; a text is cut into the
pieces with the highest total score. New words of equal length advance together through the
search: the hash of every substring that ends at a letter is looked up among the sorted
hashes of the pieces, and the best way to reach the letter is kept as a back pointer.
Characters without a piece are spelt in bytes. Decoding restores the text exactly, but for the
sign U+2581, which SentencePiece itself writes for a space and reads back as one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.token_ids import WordTable
from tillwise.session import ship_package

SPACE = "\u2581"
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Distinct words kept per Python worker, texts cut at a time, and letters searched at a time.
MAX_WORDS = 500_000
ROWS = 1_000
LETTERS = 1 << 17

# What a character without a piece costs beside the lowest score of all pieces.
UNKNOWN_COST = 10.0


def prefix_hashes(points: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... code points of every row."""
    out = np.zeros((len(points), points.shape[1] + 1), dtype=np.uint64)
    for i in range(points.shape[1]):
        out[:, i + 1] = out[:, i] * FACTOR + points[:, i] + np.uint64(1)
    return out


class PieceEncoder(WordTable):
    """Encodes and decodes with the vocabulary of a SentencePiece model file."""

    def __init__(self, model_file: str, max_words: int = MAX_WORDS):
        from sentencepiece import SentencePieceProcessor

        super().__init__(max_words)
        self.processor = model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that continue over a space are not supported")
        self.bytes = np.zeros(256, dtype=np.int64)
        for i in range(size):
            if model.is_byte(i):
                self.bytes[int(pieces[i][3:-1], 16)] = i
        self.longest = max(len(pieces[i]) for i in plain)
        keys = np.array([self._key(pieces[i]) for i in plain], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.piece = keys[order], np.array(plain)[order]
        self.score = np.array([model.get_score(i) for i in plain])[order]
        self.unknown = self.score.min() - UNKNOWN_COST
        self.powers = np.cumprod(np.array([1] + [int(FACTOR)] * self.longest, dtype=np.uint64), dtype=np.uint64)
        shown = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.shown = pa.array([b"" if model.is_control(i) else x for i, x in enumerate(shown)], pa.large_binary())

    @staticmethod
    def _key(piece: str) -> int:
        return int(prefix_hashes(np.array([[ord(c) for c in piece]], dtype=np.uint64))[0, -1])

    def best_pieces(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of equal length (a row of code points each): where the piece that ends at
        each letter starts on the best way there, and which piece it is (-1: none)."""
        many, length = points.shape
        hashes = prefix_hashes(points)
        total = np.zeros((many, length + 1))
        start, piece = np.zeros((2, many, length + 1), dtype=np.int64)
        rows = np.arange(many)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            wanted = hashes[:, end, None] - hashes[:, starts] * self.powers[end - starts]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            score = np.where(known, self.score[at], -np.inf)
            score[:, -1] = np.where(known[:, -1], score[:, -1], self.unknown)
            score += total[:, starts]
            best = score.argmax(axis=1)
            total[:, end], start[:, end] = score[rows, best], starts[best]
            piece[:, end] = np.where(known[rows, best], self.piece[at[rows, best]], -1)
        return start, piece

    def _new_ids(self, words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        out: list[bytes] = [b""] * len(texts)
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            length = int(lengths[group[0]]) if len(group) else 0
            step = max(1, LETTERS // max(1, length))
            for part in (group[i : i + step] for i in range(0, len(group) if length else 0, step)):
                joined = "".join(texts[i] for i in part).encode("utf-32-le", "surrogatepass")
                start, piece = self.best_pieces(np.frombuffer(joined, dtype="<u4").reshape(-1, length).astype(np.uint64))
                for row, i in enumerate(part):
                    ids, end, froms, which = [], length, start[row].tolist(), piece[row].tolist()
                    while end:
                        begin = froms[end]
                        if which[end] >= 0:
                            ids.append(which[end])
                        else:
                            ids.extend(self.bytes[list(texts[i][begin:end].encode("utf-8", "surrogatepass"))[::-1]].tolist())
                        end = begin
                    out[i] = np.array(ids[::-1], dtype="<u4").tobytes()
        return pa.array(out, pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is an empty text."""
        for i in range(0, len(texts), ROWS):
            normal = self.processor.normalize(pc.fill_null(texts.slice(i, ROWS), "").to_pylist())
            # Words are cut off before their first space sign. Normal texts hold no plain spaces, so one marks a cut.
            marked = pc.replace_substring_regex(pa.array(normal, pa.large_string()), f"([^{SPACE}]){SPACE}", f"\\1 {SPACE}")
            yield from self.joined(pc.split_pattern(marked, " "))

    def decode(self, ids: pa.Array) -> list[str]:
        """Texts of arrays of ids."""
        shown = self.shown.take(ids.flatten())
        bounds = np.frombuffer(shown.buffers()[1], dtype=np.int64)[: len(shown) + 1]
        at = bounds[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        data = memoryview(shown.buffers()[2] or b"")
        # The first space is the one that encoding puts before every text.
        return [bytes(data[a:b]).decode("utf-8", "surrogatepass").removeprefix(" ") for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=1)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder for a model file; it outlives a task."""
    return PieceEncoder(model_file)


def with_pieces(documents: DataFrame, model_file: str, text_col: str = "text", out: str = "pieces") -> DataFrame:
    """Add the piece ids of every text as an array (null or empty text: no ids)."""
    ship_package(documents.sparkSession)

    def encode(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for i in range(0, len(texts), ROWS):
            found = list(piece_encoder(model_file).encode(texts.slice(i, ROWS)))
            bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(found), dtype="<i4"))))
        return pa.concat_arrays(parts)

    return documents.withColumn(out, F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text_col)))


def with_decoded(encoded: DataFrame, model_file: str, pieces_col: str = "pieces", out: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for (null: empty)."""
    ship_package(encoded.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_file)
        # Python strings take several times the memory of Arrow's, so few are held at a time.
        parts = [pa.array(encoder.decode(ids.slice(i, ROWS)), pa.string()) for i in range(0, len(ids), ROWS)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    filled = F.coalesce(F.col(pieces_col), F.array().cast("array<int>"))
    return encoded.withColumn(out, F.arrow_udf(decode, "string").asNondeterministic()(filled))
