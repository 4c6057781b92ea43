"""Purchase logs exported as CSV files with hand-written headers.

Headers differ in case, spacing and column order from file to file, so columns are found by name.
Files with the same header are read together, as text, and brought into the landing schema.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.landing import TXN_LOG_SCHEMA

# Headers read at the same time.
READERS = 16

# Fields may hold commas, quotes (written twice), backslashes, line breaks and outer blanks.
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def clean_names(header: list[str]) -> list[str]:
    """Lower-case words joined by single underscores; a name that occurs again gets _2, _3, ...

    >>> clean_names(["Customer Id", " CUSTOMER  ID", "unit-price", ""])
    ['customer_id', 'customer_id_2', 'unit_price', 'x']
    """
    names: list[str] = []
    for text in header:
        base = re.sub(r"[\W_]+", "_", text.lower()).strip("_") or "x"
        name, n = base, 1
        while name in names:
            n += 1
            name = f"{base}_{n}"
        names.append(name)
    return names


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The cells of a file's first line; empty for an empty file."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("﻿")]), ()))


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files of a folder as one landed log.

    Columns that a file lacks are null, others than those of the log are left out, and ids or load
    times that cannot be read are null. An empty field is null. A header holds no line breaks.
    """
    files = spark.read.text(folder).inputFiles()
    with ThreadPoolExecutor(READERS) as pool:
        headers = list(pool.map(lambda f: read_header(spark, f), files))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        if header:
            layouts.setdefault(header, []).append(file)
    parts = [_landed(spark, clean_names(list(header)), paths) for header, paths in sorted(layouts.items())]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], TXN_LOG_SCHEMA))


def _landed(spark: SparkSession, names: list[str], paths: list[str]) -> DataFrame:
    text = spark.read.options(**CSV_OPTIONS, header="true").schema(", ".join(f"`{n}` string" for n in names)).csv(paths)
    return text.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in TXN_LOG_SCHEMA.fields
        ]
    )
