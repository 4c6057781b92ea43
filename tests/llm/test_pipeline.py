"""Every stage of the corpus pipeline on small documents made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _host string, _quality int, _language string"
STAGES = dict(pipeline.STAGES)


def text(i, n=80):
    return " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[k % 10]}{'uvwxyz'[(i * k) % 6]}{'abcdefghij'[(k // 10 + i) % 10]}" for k in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "site", len(t or ""), "h", 7, "x") for i, t, lang in rows], SCHEMA)


def kept(frame):
    return sorted(frame.select("doc_id").toPandas().doc_id.tolist())


@pytest.fixture
def stages(spark):
    return lambda name, docs: STAGES[name](spark, docs, "")


def test_quality_stage_keeps_columns_and_clean_documents(spark, stages):
    docs = documents(spark, [(1, text(1), "en"), (2, "too short", "en"), (None, text(3), "en"), (4, None, None)])
    out = stages("quality rules", docs)
    assert out.columns == docs.columns and kept(out) == [1]
    assert out.select("_host", "_quality", "_language", "text").first() == ("h", 7, "x", text(1))


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_stage_keeps_documents_with_and_without_labels(spark, stages, lang):
    docs = documents(spark, [(1, text(1), lang), (2, text(2), lang), (3, text(3), None), (4, "12 34 !", lang), (5, None, lang), (6, "", lang)])
    out = stages("language identification", docs)
    assert out.columns == docs.columns and kept(out) == [1, 2, 3]
    assert {r.lang for r in out.collect()} == {lang}


def test_one_row_of_every_group_of_copies_stays(spark, stages):
    docs = documents(spark, [(2, text(2), "en"), (2, text(2), "en"), (5, text(2).upper(), "en"), (7, text(7), "en"), (7, text(7), "en")])
    out = stages("near duplicates", docs)
    assert out.columns == docs.columns and kept(out) == [2, 7]


def test_stages_accept_no_documents(spark, stages):
    docs = documents(spark, [(1, None, None)]).limit(0)
    for name, _ in pipeline.STAGES[:-1]:
        assert stages(name, docs).count() == 0


def test_whole_pipeline_packs_every_clean_document_once(spark, tmp_path):
    rows = [(i, text(i, 60 + 7 * i), None) for i in range(8)] + [(3, text(3, 81), None), (20, text(4, 88), None), (21, "short", None)]
    documents(spark, rows).withColumn("lang", F.lit(None).cast("string")).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path))
    assert sorted({r.doc_id for r in pieces.collect()}) == list(range(8))
    assert pieces.groupBy("doc_id", "start").count().where("count > 1").count() == 0
