import datetime as dt

from tests.rows import log_frame
from tillwise.plans import churn, cleaning, customers, promo, rfm


def test_modal_gender_ties_and_last_known_age(spark):
    # Made-up purchases of customer 1: genders tie (a,b) and ages with one undated row.
    log = log_frame(spark, [
        {"transaction_id": 1, "customer_gender": "M", "customer_age": "20", "transaction_date": "1/1/2024"},
        {"transaction_id": 2, "customer_gender": "F", "customer_age": "30", "transaction_date": "n/a"},
        {"transaction_id": 3, "customer_gender": "M", "customer_age": "NA", "transaction_date": "2/1/2024"},
        {"transaction_id": 4, "customer_gender": "F", "customer_age": "40", "transaction_date": "3/1/2024"},
        {"transaction_id": 5, "customer_id": 2, "customer_age": "20", "transaction_date": "1/1/2024"},
        {"transaction_id": 6, "customer_id": 2, "customer_age": "25", "transaction_date": "1/1/2024"},
        {"transaction_id": 7, "customer_id": None, "customer_age": "-1"},
    ])
    purchases = cleaning.clean_purchases(log)
    prof = {r.customer_id: r for r in customers.customer_profile(purchases).collect()}
    assert prof[1].gender == "Female" and prof[1].age == 30.0 and prof[1].purchases == 4
    assert prof[2].age == 25.0
    attrs = {r.customer_id: r for r in customers.customer_attributes(purchases).collect()}
    assert attrs[1].age_bin == "30–39" and attrs[1].bin_order == 3
    assert attrs[None].age_bin == "Unknown age" and attrs[None].bin_order == 4


def test_age_bins(spark):
    ages = ["0", "9", "10", "79", None, "-1"]
    log = log_frame(spark, [{"transaction_id": i, "customer_id": i, "customer_age": a} for i, a in enumerate(ages)])
    attrs = {r.customer_id: r.age_bin for r in customers.customer_attributes(cleaning.clean_purchases(log)).collect()}
    assert [attrs[i] for i in range(6)] == ["0–9", "0–9", "10–19", "70–79", "Unknown age", "Unknown age"]
    summary = {r.age_bin: (r.n_customers, r.bin_order) for r in customers.age_bin_summary(
        customers.customer_attributes(cleaning.clean_purchases(log))).collect()}
    assert summary == {"0–9": (2, 0), "10–19": (1, 1), "70–79": (1, 7), "Unknown age": (2, 8)}


def test_segment_rules():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(4, 4, 4), (4, 2, 2), (3, 3, 3), (2, 2, 2), (4, 3, 2)], "r int, f int, m int")
    got = [r[0] for r in df.select(rfm.segment_of(df.r, df.f, df.m)).collect()]
    assert got == ["Loyal", "New Customers", "Promising", "Hibernating", "Mixed"]


def test_recency_and_monetary(spark):
    # Made-up purchases: customer 2 has only unreadable revenue.
    log = log_frame(spark, [
        {"transaction_id": 1, "customer_id": 1, "transaction_date": "12/31/2024 10:00", "quantity_sold": "2", "unit_price": "5.00"},
        {"transaction_id": 2, "customer_id": 2, "transaction_date": "12/1/2024", "quantity_sold": "NA"},
    ])
    table = {r.customer_id: r for r in rfm.customer_rfm(cleaning.clean_purchases(log)).collect()}
    assert table[1].recency_days == 1 and table[1].monetary == 10.0
    assert table[2].recency_days == 31 and table[2].monetary == 0.0


def test_churn_edges(spark):
    rows = [(1, dt.date(2024, 1, 1), 90), (2, dt.date(2024, 1, 1), 91)]
    table = spark.createDataFrame(rows, "customer_id long, last_purchase date, recency_days int")
    flags = {r.customer_id: r for r in churn.churn_flags(table).collect()}
    assert (flags[1].churn_flag, flags[1].days_over_churn) == (False, 0.0)
    assert (flags[2].churn_flag, flags[2].days_over_churn) == (True, 1.0)
    assert flags[1].est_churn_date == dt.date(2024, 3, 31)
    mean = {r.customer_id: r for r in churn.churn_flags_mean(table).collect()}
    assert mean[1].threshold == 90.5 and mean[2].churn_flag and mean[2].days_over_churn == 0.5
    assert mean[1].est_churn_date == dt.date(2024, 3, 31)


def test_nobody_churned(spark):
    table = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5)], "customer_id long, last_purchase date, recency_days int")
    attrs = spark.createDataFrame([(1, "Male")], "customer_id long, gender string")
    (row,) = churn.churn_breakdown(churn.churn_flags(table), attrs, "gender", "Other/Unknown").collect()
    assert row.churned == 0 and row.churn_rate == 0.0 and row.churn_pct is None


def test_promo_tier_edges(spark):
    # Made-up customers with 3/5, 1/5 and 0/5 discount purchases.
    rows = []
    tid = 0
    for cust, promos in [(1, 3), (2, 1), (3, 0)]:
        for i in range(5):
            tid += 1
            rows.append({"transaction_id": tid, "customer_id": cust, "promotion_type": "bogo" if i < promos else "Coupon"})
    tiers = {r.customer_id: r.promo_segment for r in promo.customer_promo_tier(cleaning.clean_purchases(log_frame(spark, rows))).collect()}
    assert tiers == {1: "Heavy Promotion User", 2: "Medium Promotion User", 3: "Light Promotion User"}


def test_tertiles(spark):
    df = spark.createDataFrame([(i, 0.1 * (i % 3)) for i in range(7)] + [(None, 0.0)], "customer_id long, promo_txn_rate double")
    got = {r.customer_id: r.tertile for r in promo.promo_tertile_tiers(df).collect()}
    sizes = [list(got.values()).count(t) for t in (1, 2, 3)]
    assert sizes == [3, 3, 2] and got[None] == 1


def test_loyalty_is_the_latest_recorded_level(spark):
    from datetime import datetime

    from tillwise.plans import customers

    rows = [
        (1, 10, datetime(2024, 1, 1), "Bronze"),
        (2, 10, datetime(2024, 3, 1), "Gold"),
        (3, 10, datetime(2024, 5, 1), None),  # newest purchase records no level
        (4, 20, None, "Silver"),  # undated purchases count as the latest
        (5, 20, datetime(2024, 6, 1), "Platinum"),
        (6, 30, datetime(2024, 6, 1), None),
        (7, 40, datetime(2024, 6, 1), "Diamond"),
    ]
    df = spark.createDataFrame(rows, "transaction_id long, customer_id long, transaction_ts timestamp, loyalty_level string")
    got = {r.customer_id: (r.loyalty_level, r.level_order) for r in customers.customer_loyalty(df).collect()}
    assert got == {10: ("Gold", 3), 20: ("Silver", 2), 30: ("Unknown", 5), 40: ("Diamond", 5)}
