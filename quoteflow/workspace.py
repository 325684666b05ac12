"""Where jobs keep checkpoints and intermediate tables.

Everything a job writes for its own use goes under the folder the cluster names
in ``spark.checkpoint.dir``: a shared file system every executor can reach, so
a lost executor never takes a checkpoint with it.  Only a local-mode session
with no such setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Longer tables are never broadcast, however small their files are.
MOST_BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on a shared file system before running jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="quoteflow-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def shuffled_if_long(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has ``rows`` rows, with joins told to shuffle it if it is too long to send to every executor."""
    return df.hint("merge") if rows > MOST_BROADCAST_ROWS else df


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Pandas functions run in Python workers and refer to this package's
    modules.  On a local master, a zip of the package is added to the
    session's Python path once per Spark context, as ``--py-files`` would.  On
    a cluster, install the package on the executors or pass it with
    ``--py-files``; nothing is shipped from the driver's disk.
    """
    sc = spark.sparkContext
    if getattr(sc, "_quoteflow_shipped", False) or not sc.master.startswith("local"):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="quoteflow-lib-"), "quoteflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._quoteflow_shipped = True


def output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """``out_dir`` without a trailing slash, or a fresh folder in the shared checkpoint area."""
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, label)
