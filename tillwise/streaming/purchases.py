"""Continuous ingest of landed purchase files and live per-store / per-customer totals.

All three jobs read the landing folder as a file stream with the fixed landing
schema, clean each row, and drop repeated transaction_ids with streaming
deduplication, whose state lives in the query checkpoint. A restart resumes from the
checkpoint, so files are neither skipped nor counted twice.

- `ingest_purchases` appends the cleaned purchases to a parquet table through the
  file sink, which commits each micro-batch exactly once.
- `daily_store_revenue` and `customer_recency` keep running aggregates in update
  mode; every micro-batch writes the changed rows to its own `batch_id=` partition
  (rewritten whole if the batch is replayed), and readers take the newest row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import text
from tillwise.plans.cleaning import PURCHASE_COLUMNS, cleaned
from tillwise.sources.landing import TXN_LOG_SCHEMA

DEFAULT_FILES_PER_TRIGGER = 50


def landed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Landed purchases in `folder` as a stream: files whose names match `pattern`, and all files in
    folders whose names do, as Spark writes tables."""
    reader = spark.readStream.schema(TXN_LOG_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    return reader.parquet(os.path.join(folder, pattern))


def _ensure_state_store(spark: SparkSession) -> None:
    """Deduplication state grows with the purchases seen; keep it in RocksDB (on disk)
    unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def deduplicated_purchases(stream: DataFrame) -> DataFrame:
    """Cleaned purchases of the stream, each transaction_id once across all batches and restarts."""
    return cleaned(stream).dropDuplicates(["transaction_id"])


def ingest_purchases(spark: SparkSession, folder: str, table: str, checkpoint: str, pattern: str = "*.parquet", files_per_trigger: int | None = None) -> None:
    """Process every file landed so far into the purchase table, then stop."""
    _ensure_state_store(spark)
    purchases = deduplicated_purchases(landed_stream(spark, folder, pattern, files_per_trigger))
    query = (
        purchases.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*PURCHASE_COLUMNS)


def _upsert_batches(updates: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(updates, f"batch_id={batch_id}")
        )

    return write


def _run_aggregate(spark: SparkSession, aggregated: DataFrame, updates: str, checkpoint: str) -> None:
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(updates))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_store_revenue_stream(purchases: DataFrame) -> DataFrame:
    dated = purchases.where(F.col("transaction_ts").isNotNull())
    return dated.groupBy(
        text.store_or_unknown(F.col("store_location")).alias("store_location"), F.to_date("transaction_ts").alias("day")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def customer_recency_stream(purchases: DataFrame) -> DataFrame:
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("transaction_ts").isNotNull())
    return known.groupBy("customer_id").agg(
        F.max(F.to_date("transaction_ts")).alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def update_daily_store_revenue(spark: SparkSession, folder: str, updates: str, checkpoint: str, pattern: str = "*.parquet", files_per_trigger: int | None = None) -> None:
    _ensure_state_store(spark)
    purchases = deduplicated_purchases(landed_stream(spark, folder, pattern, files_per_trigger))
    _run_aggregate(spark, daily_store_revenue_stream(purchases), updates, checkpoint)


def update_customer_recency(spark: SparkSession, folder: str, updates: str, checkpoint: str, pattern: str = "*.parquet", files_per_trigger: int | None = None) -> None:
    _ensure_state_store(spark)
    purchases = deduplicated_purchases(landed_stream(spark, folder, pattern, files_per_trigger))
    _run_aggregate(spark, customer_recency_stream(purchases), updates, checkpoint)


def latest_rows(spark: SparkSession, updates: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current totals: per key the row of the newest micro-batch that changed it."""
    rows = spark.read.parquet(updates)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
