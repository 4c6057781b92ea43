"""The operators applied to the tables of a folder: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.chat_format import conversation_digests, format_conversations, text_part
from tillwise.llm.languages import learn_languages, predicted_language
from tillwise.llm.line_quality import with_quality_rules
from tillwise.llm.maxent import score_texts
from tillwise.llm.packing import pack_documents
from tillwise.llm.pieces import with_decoded, with_pieces
from tillwise.llm.simhash import near_duplicates
from tillwise.llm.table_kmeans import cluster_vectors
from tillwise.llm.token_files import read_token_file, write_token_file
from tillwise.llm.token_totals import commit_changes, read_totals, with_token_counts
from tillwise.llm.toxicity import learn_toxicity, toxicity
from tillwise.llm.vector_graph import nearest_neighbours
from tillwise.session import checkpoint_root, run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and list from it where each document lies."""
    path = run_dir(spark, "token_file", folder)
    write_token_file(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"))
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents per source and language.

    All documents enter with an estimate of a token per four characters; exact counts then
    revise the estimates. Documents labelled toxic are withdrawn and entered again, so the totals
    cover them too.
    """
    checkpoint_root(spark)
    documents = table(spark, folder, "documents").withColumn("tokenizer", F.lit("word_bpe_49k"))
    counted = with_token_counts(documents, tokenizer("word_bpe_49k.json"))
    estimate = F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4)
    counts = counted.select("doc_id", "source", "lang", "tokenizer", estimate.alias("old_tokens"), "n_tokens").checkpoint()
    rollup = run_dir(spark, "token_totals", folder)
    added = counts.select("source", "lang", "tokenizer", F.lit("insert").alias("change"), F.col("old_tokens").alias("n_tokens"), F.lit(0).alias("old_tokens"))
    commit_changes(added, rollup, "estimates")
    commit_changes(counts.withColumn("change", F.lit("revise")), rollup, "exact counts")
    toxic = table(spark, folder, "labels").where("toxic = 1").select("doc_id").distinct()
    withdrawn = counts.join(toxic, "doc_id", "left_semi").withColumn("old_tokens", F.col("n_tokens"))
    commit_changes(withdrawn.withColumn("change", F.lit("delete")), rollup, "toxic documents withdrawn")
    commit_changes(withdrawn.withColumn("change", F.lit("insert")), rollup, "toxic documents entered again")
    return read_totals(spark, rollup)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain text turns and digest what the strings hold."""
    turns = conversations.withColumn("parts", text_part(F.col("text")))
    return conversation_digests(format_conversations(turns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    checked = with_quality_rules(table(spark, folder, "documents"))
    return checked.select("doc_id", "_quality.*").drop("clean_text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, a row per piece."""
    packed = pack_documents(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), predicted_language(model, F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", "p.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and compare with the text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    decoded = with_decoded(with_pieces(documents, model := tokenizer("piece_bpe_32k.model")), model)
    return decoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them."""
    scored = score_texts(table(spark, folder, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 10 <> 0")
    return scored.withColumn("held_out", ~F.col("training")).drop("training")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, folder, "documents")
    model = learn_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 40 clusters of all embeddings after five rounds."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
