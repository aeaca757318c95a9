"""Do scoring requests carry the feature values that the feature table holds?"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopsignals.functions.arith import is_finite
from shopsignals.operators.decisions import FLOAT_FIELDS, valid_requests, validate_requests


def serving_feature_skew(requests: DataFrame, features: DataFrame) -> DataFrame:
    """One row per feature that requests carry: its mean in requests and in the table, and how far they are apart.

    Valid requests count once each, against the feature row of their session; those without a known
    session are left out, as are table values that are null or not finite.
    """
    sessions = requests.groupBy("request_id").agg(F.first("user_session").alias("user_session"))
    sent = valid_requests(validate_requests(requests)).join(sessions, "request_id").select(
        "user_session", *[F.col(f).cast("double").alias(f"sent_{f}") for f in FLOAT_FIELDS])
    stored = features.select("user_session", *[F.col(f).cast("double").alias(f) for f in FLOAT_FIELDS])
    stats = []
    for f in FLOAT_FIELDS:
        known = F.when(is_finite(F.col(f)), F.col(f))
        given = F.when(known.isNotNull(), F.col(f"sent_{f}"))
        stats.append(F.struct(F.lit(f).alias("feature"), F.count(known).alias("n_compared"),
                              F.avg(given).alias("request_mean"), F.avg(known).alias("table_mean"),
                              F.avg(F.abs(given - known)).alias("mean_abs_difference")))
    return sent.join(stored, "user_session").agg(F.array(*stats).alias("rows")).select(F.inline("rows"))
