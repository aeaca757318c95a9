"""Spark session and working-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "shopsignals", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the jobs of this package.

    Times are wall-clock values, so the session time zone is pinned to UTC and
    adaptive query execution is switched on for runtime re-planning (partition
    coalescing, skew-join splitting, join strategy changes).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (a test run), a fresh
    folder is made and set as the checkpoint directory. On a cluster a shared
    folder must be configured: a machine-local folder would not survive the
    loss of the machine, so none is made up.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="shopsignals-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for job outputs."""
    root = checkpoint_root(spark)
    path = os.path.join(_strip_scheme(root), "shopsignals-work", f"{name}-{uuid.uuid4().hex[:12]}")
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
