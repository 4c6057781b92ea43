import os
import tempfile

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tests.rows import log_frame
from tillwise import api
from tillwise.plans import cleaning
from tillwise.sources import landing
from tillwise.streaming import purchases as live


def test_ingest_survives_restarts_and_repeated_files(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    log = landing.read_txn_log(spark, src)
    landing_dir = tempfile.mkdtemp(prefix="tillwise-landing-")
    out = tempfile.mkdtemp(prefix="tillwise-stream-")
    table, ckpt = os.path.join(out, "purchases"), os.path.join(out, "_checkpoint")
    # land the log as four files; the last one is a repeat of the second
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=3)

    def land(part, name):
        pq.write_table(part.toArrow(), os.path.join(landing_dir, name))

    for i, part in enumerate(parts[:2]):
        land(part, f"batch{i}.parquet")
    live.ingest_purchases(spark, landing_dir, table, ckpt, pattern="*.parquet", files_per_trigger=1)
    first = live.read_ingested(spark, table).count()
    land(parts[2], "batch2.parquet")
    land(parts[1], "batch3.parquet")
    live.ingest_purchases(spark, landing_dir, table, ckpt, pattern="*.parquet", files_per_trigger=1)
    got = [r.asDict() for r in live.read_ingested(spark, table).collect()]
    expected = cleaning.clean_purchases(log).toPandas()
    assert first < len(got)
    assert_same_rows(got, expected, ["transaction_id"])


def _log_in_a_folder(spark, rows):
    """A landing folder whose purchase log is a folder of several files."""
    source = tempfile.mkdtemp(prefix="tillwise-landing-")
    log_frame(spark, rows).repartition(3, "transaction_id").write.parquet(os.path.join(source, "txn_log.parquet"))
    return source


def test_customer_recency_of_a_log_in_a_folder(spark):
    source = _log_in_a_folder(spark, [{"transaction_id": i, "customer_id": i % 2} for i in (1, 2, 3, 3)])
    got = {r["customer_id"]: (r["purchases"], r["revenue"]) for r in api.stream_customer_recency(spark, source).collect()}
    assert got == {0: (1, 10.0), 1: (2, 20.0)}


def test_store_revenue_of_a_log_in_a_folder(spark):
    source = _log_in_a_folder(spark, [{"transaction_id": i} for i in (1, 2, 3, 3)])
    (got,) = api.stream_daily_store_revenue(spark, source).collect()
    assert (got["store_location"], got["purchases"], got["revenue"]) == ("Larkmoor, NV", 3, 30.0)


def test_ingest_of_a_log_in_a_folder(spark):
    source = _log_in_a_folder(spark, [{"transaction_id": i} for i in (1, 2, 3, 3)])
    assert sorted(r["transaction_id"] for r in api.stream_ingest_purchases(spark, source).collect()) == [1, 2, 3]
    log_frame(spark, [{"transaction_id": i} for i in (3, 4)]).write.mode("append").parquet(os.path.join(source, "txn_log.parquet"))
    assert sorted(r["transaction_id"] for r in api.stream_ingest_purchases(spark, source).collect()) == [1, 2, 3, 4]
