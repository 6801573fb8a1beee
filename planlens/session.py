"""Where jobs keep durable intermediate results and publications.

Lineage is cut and results are published under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a local master with no such
setting a fresh private folder is taken, so tests and single-machine runs
work unchanged; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local masters."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="planlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_root(spark: SparkSession, name: str) -> str:
    """The folder for one kind of durable output, the same for every application.

    It lies in the configured shared folder itself, as Spark's own checkpoint
    folder is a new one in each application.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = (configured or checkpoint_root(spark)).rstrip("/")
    return f"{root}/planlens/{name}"


def publication_root(spark: SparkSession, data_dir: str, kind: str = "published") -> str:
    """Where publications of one data folder lie: the same for every application, another for each folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    place = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{work_root(spark, kind)}/{path.getName()}-{hashlib.sha256(place.encode()).hexdigest()[:16]}"


def new_run_id() -> str:
    """A unique, sortable-enough id for one run's output location."""
    return f"{os.getpid()}-{uuid.uuid4().hex[:12]}"
