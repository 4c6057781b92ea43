"""Readers for the landed purchase feeds and the store list.

Columns the point-of-sale export writes as free text are read as text with a fixed
schema; nothing is inferred from the files. Cleaning and typing happen in
`tillwise.plans.cleaning`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_LOG = "txn_log"
TXN_RESEND = "txn_resend"
STORE_REF = "store_ref"

_TEXT_FIELDS = [
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("quantity_sold", T.StringType()),
    ("unit_price", T.StringType()),
    ("transaction_date", T.StringType()),
    ("store_id", T.LongType()),
    ("store_location", T.StringType()),
    ("customer_age", T.StringType()),
    ("customer_gender", T.StringType()),
    ("customer_income", T.StringType()),
    ("customer_loyalty_level", T.StringType()),
    ("payment_method", T.StringType()),
    ("promotion_applied", T.StringType()),
    ("promotion_type", T.StringType()),
    ("loaded_at", T.TimestampNTZType()),
]

# Landed point-of-sale rows: ids as integers, every business value as the text the till wrote.
TXN_LOG_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in _TEXT_FIELDS] + [T.StructField("source_file", T.StringType())]
)

# Re-sent and corrected rows: the same columns plus the revision number and a cancel flag.
TXN_RESEND_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in _TEXT_FIELDS]
    + [
        T.StructField("revision", T.IntegerType()),
        T.StructField("is_void", T.BooleanType()),
        T.StructField("source_file", T.StringType()),
    ]
)

STORE_REF_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("floor_area_sqft", T.IntegerType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    """Path of a table in a folder of parquet tables (`<name>.parquet`, a file or a folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def spread_small_input(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Hash-partition a scan on `key` when it yields fewer splits than the cluster has cores.

    A landing folder at scale has far more splits than cores and is left alone. A small
    input (one file, one row group) would otherwise be cleaned by a single task; spreading
    it on transaction_id also lets the later deduplication reuse the partitioning.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def read_txn_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed purchase log, with the fixed landing schema."""
    return spread_small_input(spark.read.schema(TXN_LOG_SCHEMA).parquet(table_path(source_dir, TXN_LOG)))


def read_txn_resend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed of re-sent and corrected purchases."""
    return spread_small_input(spark.read.schema(TXN_RESEND_SCHEMA).parquet(table_path(source_dir, TXN_RESEND)))


def read_store_ref(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store list (a few rows)."""
    return spark.read.schema(STORE_REF_SCHEMA).parquet(table_path(source_dir, STORE_REF))
