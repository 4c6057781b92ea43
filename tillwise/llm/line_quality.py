"""Quality rules with cross-document line frequency.

Lines that many different documents of a host share (navigation, notices, templates) are
removed; a document that mostly consists of such lines, or that fails the basic rules on
length and repetition, is rejected.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import free_name
from tillwise.operators.joins import maybe_broadcast
from tillwise.session import checkpoint_root, ship_package

# A line is common in a host, however large that is, if more documents than this have it.
COMMON_DOCUMENTS = 20

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document is depleted if common lines held more than this share of its words.
MAX_REMOVED_PERCENT = 50

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

RULES = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "n_removed_words:long,base_failed:boolean,kept:boolean,clean_text:string>"
)
ARROW_RULES = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("clean_text", pa.string())]
)


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def common_lines(documents: DataFrame, host: Column, text: Column, min_documents: int) -> DataFrame:
    """The numbers (`removed`) of each text's lines that more than `min_documents` texts of its
    `host` have; a text without such lines has no row. Exact copies of a text count as one and
    share a row, which `copy`, the hash of the text, names.
    """
    texts = documents.select(host.alias("host"), F.xxhash64(text).alias("copy"), text.alias("text"))
    lines = texts.select("host", "copy", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(r"line rlike '\\S'")
    lines = lines.withColumn("line", line_hash(F.col("line")))
    seen = lines.select("host", "copy", "line").distinct()
    counts = seen.groupBy("host", "line").agg(F.count("copy").alias("n")).where(F.col("n") > min_documents)
    common = maybe_broadcast(counts.select("host", "line").checkpoint())
    return lines.join(common, ["host", "line"]).groupBy("host", "copy").agg(F.collect_set("number").alias("removed"))


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, upto = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def text_rules(text: str | None, removed: list[int] | None, max_removed: int = MAX_REMOVED_PERCENT) -> dict:
    """The rules for one text; `removed` lists the numbers of its common lines."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = text.split("\n")
    filled = Counter(line for line in lines if line.strip(BLANKS))
    repeated = repeated_words(words)
    gone = set(removed or ())
    n_removed = sum(len(lines[i].encode("utf-8", "surrogatepass").split()) for i in gone)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    return {
        "n_words": n, "word_chars": len(text) - sum(map(text.count, BLANKS)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": sum(filled.values()) - len(filled), "n_repeat_words": repeated, "n_removed_words": n_removed,
        "base_failed": failed, "kept": not failed and 100 * n_removed <= max_removed * n,
        "clean_text": "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else None,
    }


def with_quality_rules(
    documents: DataFrame, host_col: str = "source", text_col: str = "text", out: str = "_quality",
    min_documents: int = COMMON_DOCUMENTS,
) -> DataFrame:
    """Add the struct `out` to every row: word and line counts, `base_failed`, `kept`, and
    `clean_text` (the text without common lines; null if it has none).

    A null host is a host of its own, a null text is empty and fails. All other columns and
    all rows stay as they are.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    host, text = F.coalesce(F.col(host_col).cast("string"), F.lit("")), F.col(text_col)
    common = common_lines(documents, host, text, min_documents).checkpoint()
    host_name, copy_name, removed_name = (free_name(documents, n) for n in ("_host", "_copy", "_removed"))
    common = common.select(F.col("host").alias(host_name), F.col("copy").alias(copy_name), F.col("removed").alias(removed_name))

    def rules(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array([text_rules(t, r) for t, r in zip(texts.to_pylist(), removed.to_pylist())], type=ARROW_RULES)

    # Not deterministic to the planner, so that a filter on the result does not run it twice.
    checked = F.arrow_udf(rules, RULES).asNondeterministic()
    # Hashing the numbers spares a sort of the texts where both sides are shuffled.
    keyed = documents.withColumn(host_name, host).withColumn(copy_name, F.xxhash64(text))
    joined = keyed.join(maybe_broadcast(common.hint("shuffle_hash")), [host_name, copy_name], "left")
    return joined.withColumn(out, checked(text, F.col(removed_name))).drop(host_name, copy_name, removed_name)
