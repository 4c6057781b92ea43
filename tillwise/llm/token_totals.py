"""Token totals by source, language and tokenizer version, maintained from changes.

Every batch of changes (documents added, removed or recounted) becomes signed deltas per
group, which are added to the rollup as one commit. Reading sums the deltas, so totals cost
as little as the groups, not the corpus. A batch that is committed again, after a failure or
by mistake, counts once.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.token_ids import word_encoder
from tillwise.session import checkpoint_root, ship_package

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, groups long, batch string, attempt string"


def with_token_counts(documents: DataFrame, tokenizer_file: str, text_col: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of token ids of every text (null: 0)."""
    ship_package(documents.sparkSession)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(x) // 4 for x in word_encoder(tokenizer_file).encode(texts)], pa.int64())

    return documents.withColumn(out, F.arrow_udf(count, "long").asNondeterministic()(F.col(text_col)))


def commit_changes(changes: DataFrame, rollup: str, batch: str) -> None:
    """Add a batch of changes to the rollup folder.

    A change has `source`, `lang`, `tokenizer` (nulls are groups of their own), `change` and
    the counts `n_tokens` and `old_tokens`: "insert" adds a document with `n_tokens`, "delete"
    takes one with `old_tokens` away, "revise" replaces `old_tokens` by `n_tokens`. Null
    counts are 0; any other kind of change is an error.

    Each try writes files of its own, which carry the number of groups they should hold.
    Readers take one complete try per batch, so a lost or repeated commit changes nothing.
    """
    spark = changes.sparkSession
    checkpoint_root(spark)
    kind = F.col("change")
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    known = F.coalesce(kind.isin("insert", "delete", "revise"), F.lit(False))
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).when(known, 0)
    documents = documents.otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null")))))
    tokens = F.when(kind == "insert", new).when(kind == "delete", -old).otherwise(new - old)
    deltas = (
        changes.select(*KEYS, documents.cast("long").alias("d"), tokens.cast("long").alias("t"))
        .groupBy(*KEYS)
        .agg(F.sum("d").alias("documents"), F.sum("t").alias("tokens"))
        .checkpoint()
    )
    attempt = uuid.uuid4().hex
    marked = deltas.select(
        *KEYS, "documents", "tokens", F.lit(deltas.count()).cast("long").alias("groups"), F.lit(batch).alias("batch"),
        F.lit(attempt).alias("attempt"),
    )
    marked.write.parquet(os.path.join(rollup, f"try-{attempt}"))


def read_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current `documents` and `tokens` per source, language and tokenizer version; groups in
    which no document is left are gone."""
    rows = spark.read.schema(DELTAS).option("recursiveFileLookup", "true").parquet(rollup)
    tries = rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("groups").alias("groups"))
    chosen = tries.where("n = groups").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        rows.join(chosen, ["batch", "attempt"])
        .groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0")
    )
