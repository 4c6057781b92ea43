"""Tables that stay between calls: marts, purchases, stream progress and CSV exports."""

import csv
import datetime as dt
import os

import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.rows import log_frame
from tillwise import api
from tillwise.plans import cleaning, jobs
from tillwise.session import tables_dir
from tillwise.sources.csv_exports import clean_names, read_csv_exports
from tillwise.sources.landing import TXN_LOG_SCHEMA

ROWS = [
    {"transaction_id": i, "customer_id": i % 4, "promotion_type": ["BOGO", "None"][i % 2], "transaction_date": f"{1 + i % 9}/3/2024 10:00"}
    for i in range(40)
]


def landed(spark, folder, rows):
    log_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "txn_log.parquet"))


def test_a_second_call_replaces_the_mart(spark, tmp_path):
    folder = str(tmp_path)
    landed(spark, folder, ROWS)
    api.mart_gender(spark, folder)
    landed(spark, folder, ROWS[:2])
    assert [r.total_customers for r in api.mart_gender(spark, folder).collect()] == [2]
    where = os.path.join(tables_dir(spark, folder), "dashboard")
    assert os.listdir(where) == ["mart_gender"]
    assert spark.read.parquet(os.path.join(where, "mart_gender")).count() == 1


def test_purchases_are_written(spark, tmp_path):
    folder = str(tmp_path)
    landed(spark, folder, ROWS + [{"transaction_id": 99, "transaction_date": "n/a"}])
    for _ in range(2):
        assert api.clean_purchases(spark, folder).count() == 41
        assert api.quarantined_purchases(spark, folder).count() == 1
    where = tables_dir(spark, folder)
    assert set(os.listdir(where)) == {"purchases", "quarantined_purchases", "load_validation_report"}


def test_dashboard_totals_agree(spark, tmp_path):
    # One amount far beyond any real price.
    landed(spark, str(tmp_path), ROWS + [{"transaction_id": 98, "customer_id": 2, "unit_price": "1e35"}])
    first, second = ({r.mart: (r.rows, r.total) for r in api.dashboard_totals(spark, str(tmp_path)).collect()} for _ in range(2))
    assert first == second and set(first) == set(jobs.COUNT_COLUMNS)
    totals = {m: t for m, (_, t) in first.items()}
    assert totals["mart_promotion"] == totals["mart_store_promotion"] == 41
    assert {t for m, t in totals.items() if m not in ("mart_promotion", "mart_store_promotion")} == {4}


def test_streams_go_on_where_they_stopped(spark, tmp_path):
    folder = str(tmp_path)

    def land(rows, name):
        import pyarrow.parquet as pq

        pq.write_table(log_frame(spark, rows).toArrow(), os.path.join(folder, name))

    land(ROWS[:20], "txn_log_1.parquet")
    assert api.stream_ingest_purchases(spark, folder).count() == 20
    assert sum(r.purchases for r in api.stream_customer_recency(spark, folder).collect()) == 20
    land(ROWS[10:], "txn_log_2.parquet")
    assert api.stream_ingest_purchases(spark, folder).count() == 40
    assert sum(r.purchases for r in api.stream_customer_recency(spark, folder).collect()) == 40
    assert sum(r.purchases for r in api.stream_daily_store_revenue(spark, folder).collect()) == 40
    batches = os.listdir(os.path.join(tables_dir(spark, folder), "stream_ingest", "_checkpoint", "commits"))
    assert len([b for b in batches if b.isdigit()]) == 2


def test_header_names():
    assert clean_names(["Customer Id", " CUSTOMER ID", "customer-id", "Unit  Price"]) == ["customer_id", "customer_id_2", "customer_id_3", "unit_price"]


def test_csv_exports_equal_the_log(spark, tmp_path):
    # Made-up texts that could break a line or a field.
    texts = [' "Larkmoor", NV ', "two\nlines", "back\\slash\\", "É, ü\r\nx", '"', None, "a,b"]
    rows = [{"transaction_id": 2**53 + i, "store_location": t, "loaded_at": dt.datetime(2024, 1, 1, 2, 3, 4, 5006)} for i, t in enumerate(texts)]
    rows += [{"transaction_id": i, "promotion_type": t} for i, t in enumerate([" BOGO\t", "% Discount", "Coupon"])]
    log = log_frame(spark, rows)
    names = [f.name for f in TXN_LOG_SCHEMA.fields]
    for n, (part, order) in enumerate([(rows[:5], names), (rows[5:], names[::-1])]):
        with open(tmp_path / f"export{n}.csv", "w", newline="", encoding="utf-8-sig" if n else "utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow([c.replace("_", [" ", "-"][n]).title() for c in order])
            for r in log_frame(spark, part).select(order).collect():
                out.writerow(["" if v is None else str(v) for v in r])
    (tmp_path / "empty.csv").write_text("")
    got = [r.asDict() for r in read_csv_exports(spark, str(tmp_path)).collect()]
    assert_same_rows(got, pd.DataFrame([r.asDict() for r in log.collect()]), ["transaction_id"])
    cleaned = [r.asDict() for r in api.load_csv_exports(spark, str(tmp_path)).collect()]
    assert_same_rows(cleaned, pd.DataFrame([r.asDict() for r in cleaning.clean_purchases(log).collect()]), ["transaction_id"])


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_full_analysis_tables_agree(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    everyone = api.full_analysis_job(spark, folder).collect()
    read = lambda name: spark.read.parquet(os.path.join(tables_dir(spark, folder), "full_analysis", name)).collect()
    expected = {r.customer_id: r for r in api.rfm_scores(spark, folder).collect()}
    assert {r.customer_id: (r.segment, r.monetary) for r in everyone} == {c: (r.segment, r.monetary) for c, r in expected.items()}
    assert sum(r["size"] for r in read("cluster_centroids")) == len(everyone) == sum(r.n for r in read("churn_by_cluster"))
    sizes = {r.cluster: r["size"] for r in read("cluster_profile_raw")}
    assert all(sum(r.cluster == c for r in everyone) == n for c, n in sizes.items())
    assert sum(r.n_customers for r in read("rfm_segment_summary")) == len(everyone)
