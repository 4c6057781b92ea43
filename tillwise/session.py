"""Session helpers: a configured local session and the shared folders a run writes to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tillwise.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillwise") -> SparkSession:
    """Session for local runs: UTC clock, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints, from `spark.checkpoint.dir`.

    On a cluster this setting must name a shared folder. Only a local session that lacks
    it gets a fresh folder of its own, so that lineage cutting also works in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if "/" in current else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="tillwise-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def saved(df: DataFrame) -> DataFrame:
    """The rows computed now and kept in the checkpoint folder, for tables that are read again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Where runs write their tables: `tillwise.output.dir`, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "tillwise-tables")


def input_tag(source_dir: str) -> str:
    """Short name for an input folder."""
    return hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]


def tables_dir(spark: SparkSession, source_dir: str) -> str:
    """The lasting folder of the tables derived from one input folder.

    It is the same in every session with the same settings, so that a later session or a
    dashboard finds the tables there; a new run replaces them.
    """
    return os.path.join(output_root(spark), "current", input_tag(source_dir))


def run_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """A new output folder for one run of a job over one input folder.

    `<output root>/<job>/<input tag>/<run id>`: every run writes to a folder of its own,
    so a run never replaces or deletes what an earlier run wrote.
    """
    run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return os.path.join(output_root(spark), job, input_tag(source_dir), run_id)


def ship_package(spark: SparkSession) -> None:
    """Make `tillwise` importable in executor Python workers (once per SparkContext).

    Operators that run pandas code on executors call this. In a local session the
    package is zipped and distributed with `addPyFile`, as `--py-files` would do. On a
    cluster the package is expected on the executors already (`--py-files` or the
    executor image), so nothing is written to a machine-local folder.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tillwise_shipped", False) or not sc.master.startswith("local"):
        return
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tillwise-pkg-"), "tillwise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    sc._tillwise_shipped = True
