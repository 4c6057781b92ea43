import datetime as dt

from tests.rows import log_frame
from tillwise.plans import cleaning, rfm, segments


def test_days_between_purchases_equals_consecutive_gaps(spark):
    # Made-up purchases: same-day repeats, a repeated landed row, an unreadable time,
    # a missing customer and a customer who bought on one day only.
    log = log_frame(spark, [
        {"transaction_id": 1, "customer_id": 1, "transaction_date": "1/1/2024 09:00"},
        {"transaction_id": 2, "customer_id": 1, "transaction_date": "1/1/2024 17:30"},
        {"transaction_id": 3, "customer_id": 1, "transaction_date": "2024-01-04"},
        {"transaction_id": 4, "customer_id": 1, "transaction_date": "1/10/2024"},
        {"transaction_id": 4, "customer_id": 1, "transaction_date": "1/10/2024"},
        {"transaction_id": 5, "customer_id": 2, "transaction_date": "3/5/2024 10:00"},
        {"transaction_id": 6, "customer_id": 2, "transaction_date": "3/5/2024 11:00"},
        {"transaction_id": 7, "customer_id": 3, "transaction_date": "2/1/2024"},
        {"transaction_id": 8, "customer_id": 3, "transaction_date": "3/2/2024"},
        {"transaction_id": 9, "customer_id": 3, "transaction_date": "not a date"},
        {"transaction_id": 10, "customer_id": None, "transaction_date": "1/2/2024"},
        {"transaction_id": 11, "customer_id": 4, "transaction_date": "1/1/2024"},
        {"transaction_id": 12, "customer_id": 4, "transaction_date": "6/30/2024"},
        {"transaction_id": 13, "customer_id": 4, "transaction_date": "12/31/2024"},
    ])
    purchases = cleaning.clean_purchases(log)
    seg_of = {r.customer_id: r.segment for r in rfm.rfm_scores(rfm.customer_rfm(purchases)).collect()}
    days: dict[int, set] = {}
    for r in purchases.collect():
        if r.customer_id is not None and r.transaction_ts is not None:
            days.setdefault(r.customer_id, set()).add(r.transaction_ts.date())
    expected: dict[str, list] = {}
    for c, ds in days.items():
        ds = sorted(ds)
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        expected.setdefault(seg_of[c], []).append(sum(gaps) / len(gaps) if gaps else None)
    got = {r.segment: r for r in segments.purchase_interval_by_segment(purchases).collect()}
    assert set(got) == set(expected)
    for seg, values in expected.items():
        repeat = [v for v in values if v is not None]
        assert got[seg].customers == len(values)
        assert got[seg].repeat_customers == len(repeat)
        assert got[seg].pct_repeat == round(100.0 * len(repeat) / len(values), 2)
        if repeat:
            assert abs(got[seg].mean_days_between - round(sum(repeat) / len(repeat), 2)) < 1e-9
        else:
            assert got[seg].mean_days_between is None
    assert days[1] == {dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 10)}
