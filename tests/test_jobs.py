"""Whole runs write the same tables the single queries return."""

import os
import tempfile

import pandas as pd

from tests.compare import assert_same_rows
from tillwise import api
from tillwise.plans import jobs
from tillwise.sources.tables import read_table


def test_dashboard_refresh_writes_every_mart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tillwise-test-dash-")
    written = {r.table: r.rows for r in jobs.dashboard_refresh(spark, folder, out).collect()}
    assert set(written) == set(jobs.dashboard_tables(api.clean_purchases(spark, folder)))
    for name in ["mart_rfm_segment", "mart_store_churn", "mart_promotion"]:
        got = [r.asDict() for r in read_table(spark, out, name).collect()]
        expected = [r.asDict() for r in getattr(api, name)(spark, folder).collect()]
        assert written[name] == len(expected)
        key = list(expected[0])[:1]
        assert_same_rows(got, pd.DataFrame(expected), key)


def test_segmentation_run_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="tillwise-test-seg-")
    scored = jobs.segmentation_run(spark, folder, out)
    assert scored.count() == api.rfm_scores(spark, folder).count()
    for name in ["purchases", "quarantined_purchases", "load_validation_report", "rfm_segment_summary", "churn_by_segment"]:
        assert read_table(spark, out, name).count() > 0, name
