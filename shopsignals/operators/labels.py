"""Training population, engagement label and the stratified train/test split.

* ``complete_cases`` keeps feature rows without nulls (NaN and infinities are
  values, not nulls, and stay); ``eligible_sessions`` further requires all
  segmentation features to be finite.
* ``depth_quantile`` is the exact nearest-rank quantile. It runs on the
  histogram of distinct depths, whose size is at most sqrt(2 x total views),
  so the running sum over it is small whatever the number of sessions.
* ``depth_quantile_approx`` uses Spark's mergeable quantile sketch.
* ``stratified_split`` ranks sessions within each class by a seeded hash. The
  rank is computed per hash-range bucket plus the class's offset of earlier
  buckets, so no window ever holds a whole class in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window, functions as F

from shopsignals.functions.arith import is_finite
from shopsignals.operators.features import FEATURE_COLUMNS

# The eight segmentation features, in scaler and centroid order.
SEGMENT_FEATURES = [
    "session_depth", "session_avg_hesitation_time", "return_visit_frequency",
    "hist_avg_purchase_price", "cart_churn_rate", "category_focus_ratio",
    "relative_price_anchor", "is_weekend",
]
# Features that can hold NaN or an infinity, in reporting order.
RATIO_FEATURES = [
    "session_avg_hesitation_time", "hist_avg_purchase_price", "cart_churn_rate",
    "category_focus_ratio", "relative_price_anchor",
]
DEPTH_QUANTILE = 0.85
TEST_SHARE = 0.2
SPLIT_SEED = 42
LABEL = "is_purchased"


def complete_cases(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no null in any of ``columns`` (default: the eleven feature columns)."""
    cond = F.lit(True)
    for c in columns or FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def _all_finite(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(F.col(c))
    return cond


def non_finite_sessions(complete: DataFrame) -> DataFrame:
    """Complete sessions with a NaN or infinite ratio feature, naming those columns."""
    bad = F.array_compact(F.array(*[F.when(~is_finite(F.col(c)), F.lit(c))
                                    for c in RATIO_FEATURES]))
    return (complete.select("user_session", "user_id", bad.alias("bad_columns"))
            .where(F.size("bad_columns") > 0))


def eligible_sessions(features: DataFrame) -> DataFrame:
    """Complete sessions whose segmentation features are all finite."""
    return complete_cases(features).where(_all_finite(RATIO_FEATURES))


def depth_quantile(eligible: DataFrame, q: float = DEPTH_QUANTILE,
                   column: str = "session_depth") -> DataFrame:
    """One row: the value at zero-based index floor((n-1)q + 0.5) of the sorted column, and n."""
    hist = eligible.groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    ordered = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = hist.select(column, F.sum("c").over(ordered).alias("cum"),
                         F.sum("c").over(everything).alias("n"))
    rank = F.floor((F.col("n") - 1) * F.lit(float(q)) + F.lit(0.5))
    return ranked.agg(
        F.min(F.when(F.col("cum") > rank, F.col(column))).cast("bigint").alias("depth_threshold"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n_sessions"))


def depth_quantile_approx(eligible: DataFrame, q: float = DEPTH_QUANTILE,
                          column: str = "session_depth", accuracy: int = 10000) -> DataFrame:
    """One row: a value whose rank is within n/accuracy of the exact quantile's rank, and n.

    The sketch is asked for the rank the exact definition targets, so small
    inputs (fewer than ``accuracy`` rows) get the exact value.
    """
    n = eligible.count()
    if n == 0:
        return eligible.agg(F.lit(None).cast("bigint").alias("depth_threshold"),
                            F.lit(0).cast("bigint").alias("n_sessions"))
    rank = math.floor((n - 1) * q + 0.5)
    target = min(1.0, (rank + 0.5) / n)
    return eligible.agg(
        F.percentile_approx(column, target, accuracy).cast("bigint").alias("depth_threshold"),
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"))


def engagement_label(eligible: DataFrame, threshold: DataFrame,
                     column: str = "session_depth") -> DataFrame:
    """Sessions with ``is_purchased`` = 1 when depth is at or above the one-row threshold.

    The threshold enters as a scalar subquery, evaluated once, not as a join.
    """
    thr = threshold.select("depth_threshold").scalar()
    return eligible.withColumn(LABEL, (F.col(column) >= thr).cast("int"))


def _quotas(class_counts: dict, test_share: float) -> dict:
    n = sum(class_counts.values())
    share = Fraction(str(test_share))
    n_test = math.ceil(share * n)
    exact = {c: Fraction(n_test * k, n) for c, k in class_counts.items()}
    quota = {c: math.floor(x) for c, x in exact.items()}
    left = n_test - sum(quota.values())
    by_remainder = sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))
    for c in by_remainder[:left]:
        quota[c] += 1
    return quota


def stratified_split(labelled: DataFrame, label: str = LABEL, key: str = "user_session",
                     test_share: float = TEST_SHARE, seed: int = SPLIT_SEED,
                     rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``split``: exactly each class's quota of rows is ``test``, the rest ``train``.

    ``n_test = ceil(test_share * n)`` is shared between classes by largest
    remainder. Within a class, rows are ordered by ``xxhash64(seed, key)`` and
    then by key, so the choice depends only on the seed and the keys, never on
    row order or partitioning.
    """
    class_counts = {r[label]: r["n"] for r in
                    labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not class_counts:
        return labelled.withColumn("split", F.lit("train"))
    quota = _quotas(class_counts, test_share)
    n = sum(class_counts.values())
    bits = max(0, math.ceil(math.log2(max(1, n / rows_per_bucket))))
    h = F.xxhash64(F.lit(seed), F.col(key))
    bucket = F.shiftright(h, 64 - bits) if bits > 0 else F.lit(0).cast("bigint")
    rows = labelled.withColumns({"_h": h, "_b": bucket})
    sizes = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # offsets has at most (classes x 2^bits) rows, about n / rows_per_bucket per class
    ranked = rows.join(F.broadcast(offsets), [label, "_b"])
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    rank = F.col("_offset") + F.row_number().over(within)
    quota_map = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))])
    is_test = rank <= F.element_at(quota_map, F.col(label))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")) \
                 .drop("_h", "_b", "_offset")
