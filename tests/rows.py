"""Builders of small landed logs for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillwise.sources.landing import TXN_LOG_SCHEMA

DEFAULTS = {
    "product_id": 1,
    "product_name": "Test item",
    "category": "Grocery",
    "quantity_sold": "1",
    "unit_price": "10.00",
    "transaction_date": "1/1/2024 10:00",
    "store_id": 101,
    "store_location": "Larkmoor, NV",
    "customer_age": "30",
    "customer_gender": "F",
    "customer_income": "50000.00",
    "customer_loyalty_level": "Gold",
    "payment_method": "Cash",
    "promotion_applied": "False",
    "promotion_type": "None",
    "loaded_at": dt.datetime(2024, 12, 31, 0, 0),
    "source_file": "landing/test_0.csv",
}


def log_frame(spark: SparkSession, rows: list[dict]):
    """A landed log; each row needs transaction_id, other fields default."""
    names = [f.name for f in TXN_LOG_SCHEMA.fields]
    data = []
    for r in rows:
        full = {**DEFAULTS, "customer_id": 1, **r}
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, TXN_LOG_SCHEMA)
