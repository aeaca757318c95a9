"""Parquet tables by name under a folder, and overwriting Parquet sinks."""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import DataFrame, SparkSession

# The nine columns of a shop event row, in export order.
EVENT_COLUMNS = [
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A short text that changes when the files of a table do (path, size or time)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread_rows(df: DataFrame, fewest: int = 10_000, most: int = 1_000_000) -> DataFrame:
    """``df`` dealt evenly over all cores, for models that pass over its rows many times.

    Each file of a stored table is often read by a single task, and one file can
    hold most rows. Partitions get ``fewest`` to ``most`` rows, as far as possible.
    """
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    rounds = max(1, math.ceil(rows / (cores * most)))
    return df.repartition(max(1, min(cores * rounds, rows // fewest)))
