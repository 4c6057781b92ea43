"""Token-id files: documents as one concatenated id array with Elias-Fano boundaries.

A token file is a folder of Parquet files whose rows are segments in ascending document
order. A segment holds the ids of its documents back to back (16 bits each while the
vocabulary allows, else 32), the documents' end offsets and their document ids, both
Elias-Fano coded. Any store that Spark writes can hold it, and every segment can be read on
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import elias_fano
from tillwise.llm.token_ids import word_encoder
from tillwise.session import ship_package

# A segment is closed once it holds this many ids; a longer document has a segment of its own.
SEGMENT_IDS = 1 << 20

CODED = "struct<n:int,low_bits:int,low:binary,high:binary,directory:binary>"
SEGMENT = (
    "part int, segment int, ids_before long, n_ids long, id_bytes int, ids binary, "
    f"ends {CODED}, first_doc long, docs {CODED}"
)
ARROW_CODED = pa.struct(
    [("n", pa.int32()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("directory", pa.binary())]
)
ARROW_SEGMENT = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
     ("id_bytes", pa.int32()), ("ids", pa.binary()), ("ends", ARROW_CODED), ("first_doc", pa.int64()), ("docs", ARROW_CODED)]
)


def segment_row(part: int, number: int, before: int, docs: list[int], ids: list[bytes], id_bytes: int) -> dict:
    """One segment of a token file from its documents' ids (32-bit little-endian bytes)."""
    ends = np.cumsum([len(x) // 4 for x in ids])
    joined = np.frombuffer(b"".join(ids), dtype="<u4").astype(f"<u{id_bytes}")
    return {
        "part": part, "segment": number, "ids_before": before, "n_ids": int(ends[-1]), "id_bytes": id_bytes,
        "ids": joined.tobytes(), "ends": elias_fano.encode(ends), "first_doc": docs[0],
        "docs": elias_fano.encode(np.array(docs, dtype=np.int64) - docs[0]),
    }


def write_token_file(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, doc_col: str = "doc_id",
    text_col: str = "text", segment_ids: int = SEGMENT_IDS,
) -> None:
    """Encode every text, append `end_id`, and write the ids in ascending document order.

    Rows with a null id are left out, a null text is empty, and repeated ids are written
    once per row. The documents are dealt to tasks by ranges of their id, so that the file
    is in global order while no task sees more than its range.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder = word_encoder(tokenizer_file)
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        docs, ids, held, before, number = [], [], 0, 0, 0
        for batch in batches:
            coded = encoder.encode(batch.column(1))
            for doc, x in zip(batch.column(0).to_pylist(), coded):
                docs.append(doc)
                ids.append(x + end)
                held += len(x) // 4 + 1
                if held >= segment_ids:
                    row = segment_row(part, number, before, docs, ids, id_bytes)
                    yield pa.RecordBatch.from_pylist([row], schema=ARROW_SEGMENT)
                    docs, ids, held, before, number = [], [], 0, before + held, number + 1
        if docs:
            row = segment_row(part, number, before, docs, ids, id_bytes)
            yield pa.RecordBatch.from_pylist([row], schema=ARROW_SEGMENT)

    ordered = (
        documents.select(F.col(doc_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .where("doc is not null")
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc")
        .sortWithinPartitions("doc")
    )
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: `doc_id`, `start` (ids of all documents before it),
    `n_tokens`, and `ids` as little-endian unsigned 32-bit integers.

    Offsets across tasks come from one number per written part, which the driver adds up.
    """
    ship_package(spark)
    segments = spark.read.schema(SEGMENT).parquet(path)
    totals = sorted((r["part"], r["n"]) for r in segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    starts = np.concatenate([[0], np.cumsum([n for _, n in totals])]).tolist()
    bases = {part: start for (part, _), start in zip(totals, starts)}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = elias_fano.EliasFano(**row["ends"]).all()
                docs = elias_fano.EliasFano(**row["docs"]).all() + row["first_doc"]
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, pa.int64()),
                        pa.array(begins + bases[row["part"]] + row["ids_before"], pa.int64()),
                        pa.array(ends - begins, pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return segments.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
