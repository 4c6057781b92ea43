"""Result tables: parquet folders, written once into the folder of a run or replaced in the
lasting folder of an input."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import saved

# Independent result tables submitted to the scheduler at the same time.
CONCURRENT_WRITES = 4


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write `df` to `<folder>/<name>`; fails if that table already exists."""
    path = os.path.join(folder, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    try:
        read_table(spark, folder, name)
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` as the current table `<folder>/<name>` in place of an earlier one, and read it.

    `df` must not read that table itself.
    """
    df.write.mode("overwrite").parquet(os.path.join(folder, name))
    return read_table(df.sparkSession, folder, name)


def replace_changed(df: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    """Like `replace_table`, but write nothing if the current table has the same rows.

    `key` is unique in both.
    """
    spark = df.sparkSession
    if not table_exists(spark, folder, name):
        return replace_table(df, folder, name)
    df, old = saved(df), read_table(spark, folder, name)
    if old.columns == df.columns:
        digests = [t.select(F.col(key).alias("key"), F.xxhash64(*df.columns).alias(side)) for t, side in ((df, "new"), (old, "old"))]
        both = digests[0].join(digests[1], "key", "full")
        if both.where(~F.col("new").eqNullSafe(F.col("old"))).isEmpty():
            return old
    return replace_table(df, folder, name)


def write_tables(
    tables: dict[str, DataFrame], folder: str, after: Callable[[str], object] | None = None, replace: bool = False
) -> dict[str, object]:
    """Write independent tables as concurrent Spark jobs, each to `<folder>/<name>`.

    Small result tables leave most cores idle when written one after another; a few
    jobs in flight keep the cluster busy. With `replace`, earlier tables give way to the new ones. Returns per name the path, or `after(name)`
    when given (run in the same thread once that table is written). A failed write
    raises after the others finish.
    """

    def one(name: str) -> object:
        path = os.path.join(folder, name)
        if replace:
            replace_table(tables[name], folder, name)
        else:
            write_table(tables[name], folder, name)
        return after(name) if after is not None else path

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(one, name) for name in tables}
    return {name: f.result() for name, f in futures.items()}
