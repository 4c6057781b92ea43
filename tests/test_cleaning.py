import datetime as dt

from pyspark.sql import functions as F

from tests.rows import log_frame
from tillwise.functions import parsing, text
from tillwise.plans import cleaning


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_purchase_time_layouts(spark):
    values = ["3/31/2024 21:46", "1/2/2024", "2024-01-02 03:04:05", "2024-01-02", "bad", None,
              "3/31/2024 21:46:07", "2024-01-02 03:04", "13/45/2024", "2024-02-30", "n/a", ""]
    got = _one_col(spark, values, parsing.parse_purchase_time)
    assert got == [
        dt.datetime(2024, 3, 31, 21, 46), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2), None, None, dt.datetime(2024, 3, 31, 21, 46, 7), dt.datetime(2024, 1, 2, 3, 4),
        None, None, None, None,
    ]
    layouts = _one_col(spark, values, parsing.purchase_time_layout)
    assert layouts == ["mdy_hm", "mdy", "ymd_hms", "ymd", None, None, "mdy_hms", "ymd_hm", None, None, None, None]


def test_numbers(spark):
    values = ["41.0", " 12", "-2", "1e3", "NA", "N/A", "two", "1,5", "$52,000", "", None, "1d", "NaN", "Infinity", " 7\t"]
    got = _one_col(spark, values, parsing.parse_number)
    assert got == [41.0, 12.0, -2.0, 1000.0, None, None, None, None, None, None, None, None, None, None, 7.0]


def test_gender(spark):
    values = ["m", "Male", "FEMALE", "x", None, "", " male", "f", "MALE", "Non-binary", "prefer not to say"]
    got = _one_col(spark, values, text.normalise_gender)
    assert got == ["Male", "Male", "Female", "Other/Unknown", "Other/Unknown", "Other/Unknown", "Other/Unknown",
                   "Female", "Male", "Other/Unknown", "Other/Unknown"]


def test_promotion(spark):
    values = [" BOGO ", "buy one get one", "% Discount", "", None, "None", "Loyalty", "\tbogo ",
              "percentage  discount", "PERCENT DISCOUNT", " none "]
    got = _one_col(spark, values, text.normalise_promotion_type)
    assert got == ["BOGO", "BOGO", "Percentage Discount", "None", "None", "None", "Loyalty", "BOGO",
                   "percentage  discount", "Percentage Discount", "None"]


def test_store(spark):
    values = ["  New   York ", "", None, "Larkmoor,  NV\t", "\t"]
    assert _one_col(spark, values, text.normalise_store_location) == ["New York", None, None, "Larkmoor, NV", None]


def test_clean_purchases_drops_repeats_and_types(spark):
    # Made-up landed rows: id 1 landed twice, id 2 has unreadable amounts.
    log = log_frame(spark, [
        {"transaction_id": 1, "quantity_sold": "2", "unit_price": "1.50"},
        {"transaction_id": 1, "quantity_sold": "2", "unit_price": "1.50"},
        {"transaction_id": 2, "quantity_sold": "two", "unit_price": "3.00", "customer_id": None},
    ])
    rows = {r.transaction_id: r for r in cleaning.clean_purchases(log).collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].revenue == 3.0 and rows[2].revenue is None and rows[2].unit_price == 3.0
    report = {r.column_name: r for r in cleaning.load_validation_report(log).collect()}
    assert report["quantity_sold"].rows == 2 and report["quantity_sold"].unreadable == 1
    assert report["customer_id"].missing == 1 and report["customer_id"].unreadable == 0
    quarantined = cleaning.quarantined_purchases(log).collect()
    assert [(r.transaction_id, r.reason) for r in quarantined] == [(2, "no_customer")]


def test_load_audit_counts_repeats_and_late_rows(spark):
    # Made-up rows of one landing file: a repeat, a row 3 days late, an unreadable time.
    log = log_frame(spark, [
        {"transaction_id": 1, "transaction_date": "12/30/2024 23:00"},
        {"transaction_id": 1, "transaction_date": "12/30/2024 23:00"},
        {"transaction_id": 2, "transaction_date": "12/27/2024 23:00"},
        {"transaction_id": 3, "transaction_date": "n/a"},
    ])
    (row,) = cleaning.load_audit_by_file(log).collect()
    assert (row.rows, row.distinct_transactions, row.repeated_rows, row.late_rows) == (4, 3, 1, 1)


def test_only_unusable_purchases_are_searched_for_copies(spark):
    found = cleaning.quarantined_purchases(log_frame(spark, [{"transaction_id": 1}]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")  # the plan lists the last step first


def test_load_report_drops_copies_without_a_sort(spark):
    report = cleaning.load_validation_report(log_frame(spark, [{"transaction_id": 1}]))
    assert "SortAggregate" not in report._jdf.queryExecution().executedPlan().toString()
