"""Build the session feature tables from explicit event inputs and write them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from shopsignals.operators.at_cart import features_at_cart, first_carts
from shopsignals.operators.features import session_features
from shopsignals.sources.tables import write_table


def build_feature_table(events: DataFrame, out_path: str) -> DataFrame:
    """Write ``session_features(events)`` as Parquet at ``out_path`` (replacing it) and read it back.

    Only the given events are read, never an earlier output of this job.
    """
    write_table(session_features(events), out_path)
    return events.sparkSession.read.parquet(out_path)


def build_features_at_cart(events: DataFrame, out_dir: str) -> DataFrame:
    """Write ``features_at_cart(events)`` to ``out_dir/features`` (replacing it) and read it back.

    The first carts, which several steps need, are found once and kept in ``out_dir/carts``.
    """
    spark = events.sparkSession
    carts, features = (os.path.join(out_dir, name) for name in ("carts", "features"))
    write_table(first_carts(events), carts)
    write_table(features_at_cart(events, spark.read.parquet(carts)), features)
    return spark.read.parquet(features)
