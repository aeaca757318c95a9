"""Models that pass over their rows many times do so on all cores, however the rows are stored."""

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from shopsignals.operators import segments
from shopsignals.operators.labels import SEGMENT_FEATURES
from shopsignals.sources.tables import spread_rows


class Stop(Exception):
    """Ends a fit once its input is known."""


def _sizes(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]


@pytest.fixture()
def one_file(spark, scratch):
    """Made-up sessions, all in one file."""
    rows = spark.range(90_000).coalesce(1).select(
        F.col("id").cast("string").alias("user_session"), F.lit("train").alias("split"),
        (F.col("id") % 7 == 0).cast("int").alias("is_purchased"),
        *(F.rand(k).alias(c) for k, c in enumerate(segments.PROFILED)),
        *(F.rand(9).alias(segments.z_name(c)) for c in SEGMENT_FEATURES))
    rows.write.parquet(f"{scratch}/rows")
    return spark.read.parquet(f"{scratch}/rows")


def test_rows_are_dealt_evenly_and_kept(spark):
    same = spark.range(40_000, numPartitions=1).select((F.col("id") % 5).alias("v"))
    dealt = spread_rows(same, fewest=100)
    sizes = _sizes(dealt)
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) <= 1.1 * min(sizes)
    assert {r["count"] for r in dealt.groupBy("v").count().collect()} == {8000}
    assert len(_sizes(spread_rows(same, fewest=100, most=1000))) >= 40
    assert _sizes(spread_rows(same.limit(50))) == [50]


def _partitions_seen(monkeypatch, owner, name, place, run):
    seen = []

    def fit(*args, **_):
        seen.extend(_sizes(args[place]))
        raise Stop

    monkeypatch.setattr(owner, name, fit)
    with pytest.raises(Stop):
        run()
    return len(seen)


def test_clusters_are_fitted_on_all_cores(spark, one_file, monkeypatch):
    n = _partitions_seen(monkeypatch, KMeans, "fit", 1, lambda: segments.fit_kmeans(one_file))
    assert n == min(9, spark.sparkContext.defaultParallelism)
