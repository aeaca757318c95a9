"""Segment sessions: drop incomplete and non-finite rows, z-score, k-means, renumber, save.

Artefacts written under ``out_dir``:

* ``segments``  -- eligible sessions with their eleven features and ``psychographic_cluster``
* ``scaler``    -- position, feature, mean and population std of the eight features
* ``centroids`` -- cluster id, centroid (z-space), size and within-cluster squared error
* ``profile``   -- per-cluster unscaled feature means (rounded)
* ``report``    -- complete rows, eligible rows and rows dropped as non-finite
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from shopsignals.operators.features import FEATURE_COLUMNS
from shopsignals.operators.labels import complete_cases, eligible_sessions
from shopsignals.operators.segments import (
    CLUSTER, K, KMEANS_MAX_ITER, KMEANS_SEED, KMeansFit, assign_segments, centroid_frame,
    fit_kmeans, renumbered, scaler_fit, segment_profile, standardize,
)
from shopsignals.sources.tables import write_table


def segment_sessions(features: DataFrame, out_dir: str, k: int = K, seed: int = KMEANS_SEED,
                     max_iter: int = KMEANS_MAX_ITER,
                     on_non_finite: str = "drop") -> DataFrame:
    """Cluster eligible sessions and write segments, scaler, centroids, profile and a report.

    ``on_non_finite='error'`` refuses input with NaN or infinite features
    instead of dropping (and counting) those rows.
    """
    spark = features.sparkSession
    complete = complete_cases(features)
    eligible = eligible_sessions(features)
    n_complete = complete.count()
    n_eligible = eligible.count()
    if on_non_finite == "error" and n_eligible != n_complete:
        raise ValueError(f"{n_complete - n_eligible} sessions have non-finite features")
    spark.createDataFrame([(n_complete, n_eligible, n_complete - n_eligible)],
                          "complete_rows bigint, eligible_rows bigint, dropped_non_finite bigint") \
        .write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    scaler_path = os.path.join(out_dir, "scaler")
    write_table(scaler_fit(eligible), scaler_path)
    moments = spark.read.parquet(scaler_path)
    z = standardize(eligible, moments, keep=FEATURE_COLUMNS)
    segments_path = os.path.join(out_dir, "segments")
    if n_eligible == 0:
        write_table(eligible.withColumn(CLUSTER, eligible["session_depth"].cast("int")),
                    segments_path)
        write_table(centroid_frame(spark, KMeansFit((), {}, {}, {}, {}, 0)), os.path.join(out_dir, "centroids"))
        result = spark.read.parquet(segments_path)
        write_table(segment_profile(result), os.path.join(out_dir, "profile"))
        return result
    fit = renumbered(fit_kmeans(z, k=k, seed=seed, max_iter=max_iter))
    write_table(centroid_frame(spark, fit), os.path.join(out_dir, "centroids"))
    segmented = assign_segments(z, fit.centroids).select(*FEATURE_COLUMNS, CLUSTER)
    write_table(segmented, segments_path)
    result = spark.read.parquet(segments_path)
    write_table(segment_profile(result), os.path.join(out_dir, "profile"))
    return result
