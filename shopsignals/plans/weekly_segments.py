"""Let the segments follow behaviour: refit their centroids week by week, each from where the last ended."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, functions as F

from shopsignals.functions.timeparse import week_start
from shopsignals.operators.labels import SEGMENT_FEATURES
from shopsignals.operators.segments import CLUSTER, nearest, z_name
from shopsignals.sources.tables import write_table

Centroids = dict[int, tuple[float, ...]]


def refit_centroids(z: DataFrame, start: Centroids) -> tuple[Centroids, dict[int, int]]:
    """Lloyd steps from ``start`` until no session changes its cluster; ids keep their meaning.

    A centroid without sessions stays where it is. Each step is one aggregate
    over ``z``; only centroids and counts reach the driver. Where rounding keeps tied sessions moving
    to and fro, the error stops falling, and that ends the steps too.
    """
    features = tuple(SEGMENT_FEATURES)
    before, centroids, errors = None, dict(start), []
    while True:
        now = nearest(features, centroids)
        changed = F.lit(True) if before is None else now["id"] != nearest(features, before)["id"]
        stats = (z.select(now.alias("to"), changed.alias("changed"), *map(z_name, features))
                 .groupBy("to.id").agg(F.count(F.lit(1)).alias("n"), F.count_if("changed").alias("changed"),
                                       F.sum("to.d").alias("error"), *[F.avg(z_name(f)).alias(f) for f in features])
                 .collect())
        errors.append(sum(r["error"] for r in stats))
        if not any(r["changed"] for r in stats) or len(errors) > 2 and errors[-1] >= errors[-3]:
            return centroids, {r["id"]: r["n"] for r in stats}
        before, centroids = centroids, centroids | {r["id"]: tuple(r[f] for f in features) for r in stats}


def refit_weekly(z: DataFrame, start: Centroids, out_dir: str) -> DataFrame:
    """Refit the centroids for every week of ``session_start`` in order, and write them to ``out_dir/weekly_centroids``.

    ``z`` has the standardised features and ``session_start``. Returns a row per week and cluster:
    ``n_sessions``, ``centroid`` and ``moved``, the distance from where it started the week.
    """
    spark = z.sparkSession
    by_week = os.path.join(out_dir, "sessions_by_week")
    write_table(z.select(week_start(F.col("session_start")).alias("week_start"), *map(z_name, SEGMENT_FEATURES)),
                by_week, partition_by=["week_start"])
    sessions = spark.read.schema("week_start date, " + ", ".join(f"{z_name(f)} double" for f in SEGMENT_FEATURES)) \
        .parquet(by_week)
    rows, centroids = [], start
    for week in sorted(r[0] for r in sessions.select("week_start").distinct().collect()):
        week_sessions = sessions.where(F.col("week_start") == F.lit(week)).persist()
        try:
            ended, sizes = refit_centroids(week_sessions, centroids)
        finally:
            week_sessions.unpersist()
        rows += [(week, i, sizes.get(i, 0), list(c), math.dist(c, centroids[i])) for i, c in sorted(ended.items())]
        centroids = ended
    path = os.path.join(out_dir, "weekly_centroids")
    write_table(spark.createDataFrame(
        rows, f"week_start date, {CLUSTER} int, n_sessions bigint, centroid array<double>, moved double"), path)
    return spark.read.parquet(path)
