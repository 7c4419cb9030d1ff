"""Session helpers: a tuned local session for tests and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "foldwise") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...): written tables and stream checkpoints must
    survive the loss of any executor. Only a local-mode session without the setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running foldwise jobs")
    folder = tempfile.mkdtemp(prefix="foldwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run used, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "foldwise", f"{name}-{uuid.uuid4().hex[:12]}")
