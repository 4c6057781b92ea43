"""Corpus preparation: from raw documents to packed training sequences.

Documents pass the quality rules, language identification and near-duplicate removal, and are
packed. Every stage takes all documents that the stage before kept; `run` writes each stage's
result as Parquet and reads it again for the next one.

Documents without an id are left out at the start, as later stages could not tell them apart. Rows
that repeat an id count as copies: one of them is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.columns import free_name
from tillwise.llm.languages import UNKNOWN, learn_languages, predicted_language
from tillwise.llm.line_quality import with_quality_rules
from tillwise.llm.packing import pack_documents
from tillwise.llm.queries import table, tokenizer
from tillwise.llm.simhash import near_duplicates
from tillwise.session import run_dir

# A document needs a main language that wrote at least this share of it.
MIN_LANGUAGE_SHARE = 0.4


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and common lines from the others."""
    rules = free_name(docs, "_quality")
    checked = with_quality_rules(docs.where("doc_id is not null"), out=rules).where(F.col(f"{rules}.kept"))
    text = F.coalesce(f"{rules}.clean_text", "text")
    return checked.withColumn("n_chars", F.length(text).cast("long")).withColumn("text", text).select(docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; name the language where the source did not.

    If no document names its language there are none to tell apart, and all texts with a letter stay.
    """
    model = learn_languages(docs)
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "_language")
    found = docs.withColumn(name, predicted_language(model, F.col("text")))
    kept = found.where((F.col(f"{name}.lang_pred") != UNKNOWN) & (F.col(f"{name}.score") >= MIN_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", f"{name}.lang_pred")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates, once."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs, root = table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline", sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
