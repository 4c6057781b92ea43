"""Packing documents into training sequences: shortest pack first over the length histogram.

Documents are packed in blocks of a few million ids, so that a task holds one block at a
time however large its input is. A block's lengths are counted; the counts, not the single
documents, are placed longest length first, each into the sequences that are emptiest so
far. The placements are runs of equal patterns and are joined back to the documents by their
rank within a length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.token_ids import word_encoder
from tillwise.session import ship_package

# Ids packed together; the last, partly filled sequence of a block is all that blocks cost.
BLOCK_IDS = 1 << 22

# Gaps shorter than this stay padding: no document is cut to fill them.
MIN_PIECE = 16


class Run(NamedTuple):
    """`count` documents of remaining length `length`, from `rank` on, put the same part of
    themselves (`start`, `size`) at `offset` of consecutive sequences from `sequence` on."""

    length: int
    rank: int
    count: int
    start: int
    size: int
    sequence: int
    offset: int


def place_lengths(counts: dict[int, int], capacity: int, min_piece: int = MIN_PIECE) -> tuple[list[Run], int]:
    """Places `counts[length]` documents of each length (1 to `capacity`) into sequences.

    A new sequence is opened for a length that fits nowhere, until the gaps can take all
    that is left; from then on documents are cut to fill the gaps. Returns the runs and the
    number of sequences. The work depends on the number of lengths, not of documents.
    """
    waiting = [(-length, length, 0, n, 0) for length, n in counts.items() if n]
    heapq.heapify(waiting)
    left = sum(length * n for length, n in counts.items())
    packs: list[tuple[int, int, int]] = []  # (-free, first sequence, sequences)
    gaps, sequences, runs = 0, 0, []
    while waiting:
        size, length, rank, n, start = heapq.heappop(waiting)
        size = -size
        free = -packs[0][0] if packs else 0
        if free < size and left > gaps:
            # Only as many new sequences as it takes until the gaps can hold the rest.
            first, free = sequences, capacity
            many = min(n, -(-(left - gaps) // capacity))
            sequences += many
        else:
            _, first, many = heapq.heappop(packs)
            gaps -= free * many
        used, put = min(n, many), min(size, free)
        runs.append(Run(length, rank, used, start, put, first, capacity - free))
        left -= put * used
        if n > used:
            heapq.heappush(waiting, (-size, length, rank + used, n - used, start))
        if size > put:
            heapq.heappush(waiting, (put - size, length, rank, used, start + put))
        for rest, at, number in ((free - put, first, used), (free, first + used, many - used)):
            if number and rest >= min_piece:
                heapq.heappush(packs, (-rest, at, number))
                gaps += rest * number
    return runs, sequences


def pack_lengths(lengths: np.ndarray, capacity: int, min_piece: int = MIN_PIECE) -> tuple[np.ndarray, int]:
    """Pieces of the documents with these lengths (each at least 1): rows of (document index,
    start, size, sequence, offset), and the number of sequences. Full sequences are cut from
    long documents first; what remains of each is placed by `place_lengths`."""
    lengths = np.asarray(lengths, dtype=np.int64)
    whole, rest = np.divmod(lengths, capacity)
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([doc, nth * capacity, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), int)], axis=1)
    order = np.argsort(rest, kind="stable")
    values, firsts, counts = np.unique(rest[order], return_index=True, return_counts=True)
    where = dict(zip(values.tolist(), firsts.tolist()))
    runs, sequences = place_lengths({v: n for v, n in zip(values.tolist(), counts.tolist()) if v}, capacity, min_piece)
    parts = [full]
    for r in runs:
        docs = order[where[r.length] + r.rank :][: r.count]
        row = np.empty((r.count, 5), dtype=np.int64)
        row[:, 0], row[:, 1], row[:, 2] = docs, whole[docs] * capacity + r.start, r.size
        row[:, 3], row[:, 4] = len(full) + r.sequence + np.arange(r.count), r.offset
        parts.append(row)
    return np.concatenate(parts), len(full) + sequences


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, doc_col: str = "doc_id",
    text_col: str = "text", block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Pack all documents (ids of the text, then `end_id`) into sequences of `capacity` ids.

    Returns a row per piece: `doc_id`, `start` (the document's ids before it), `length`,
    `doc_tokens`, `sequence_id`, `offset` in the sequence, and `ids` (little-endian unsigned
    32-bit integers). Every id lies in one piece; sequences have no gaps before their end.
    Rows with a null id are left out, a null text is empty (its end id is still packed), and
    repeated rows are packed once per row.
    """
    ship_package(documents.sparkSession)

    def pieces(docs: list[int], ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(x) // 4 for x in ids])
        rows, sequences = pack_lengths(sizes, capacity)
        doc, start, size, sequence, offset = rows.T
        cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
        columns = [np.array(docs, dtype=np.int64)[doc], start, size, sizes[doc], sequence + first, offset]
        arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array(cut, pa.binary())]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays(arrays, names=names), sequences

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # Sequence numbers of a task start at its own multiple of 2**40.
        number = TaskContext.get().partitionId() << 40
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        docs, ids, held = [], [], 0
        for batch in batches:
            for doc, x in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                docs.append(doc)
                ids.append(x + end)
                held += len(x) // 4 + 1
                if held >= block_ids:
                    rows, n = pieces(docs, ids, number)
                    yield rows
                    docs, ids, held, number = [], [], 0, number + n
        if docs:
            yield pieces(docs, ids, number)[0]

    return (
        documents.select(F.col(doc_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .where("doc is not null")
        .mapInArrow(
            packed,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
