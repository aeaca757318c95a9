"""Validation of the raw event log: repeats, unreadable values, keys and skew.

``event_quality_report`` shuffles whole rows once, to count the distinct ones.
Every other figure comes from an aggregate over the few columns it needs, and
the one-row results are combined with scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopsignals.functions.timeparse import parse_event_time_text
from shopsignals.operators.events import KNOWN_TYPES
from shopsignals.operators.features import first_row_key
from shopsignals.sources.tables import EVENT_COLUMNS


def event_quality_report(events: DataFrame) -> DataFrame:
    """One row: row counts, exact repeats, bad times, unknown types, null keys, heaviest session."""
    # dealt first: most rows are distinct, and those of a whole file would fill the memory of its task
    distinct = events.select(*EVENT_COLUMNS).repartition(*EVENT_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    bad_time = parse_event_time_text(F.col("event_time")).isNull()
    unknown = ~F.coalesce(F.col("event_type").isin(*KNOWN_TYPES), F.lit(False))
    overall = events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad_time).alias("n_bad_time"),
        F.count_if(unknown).alias("n_unknown_type"),
        F.count_if(F.col("user_session").isNull()).alias("n_null_session"),
        F.count_if(F.col("user_id").isNull()).alias("n_null_user"))
    per_session = (events.where(F.col("user_session").isNotNull())
                   .groupBy("user_session").agg(F.count(F.lit(1)).alias("_rows")))
    sessions = per_session.agg(F.count(F.lit(1)).alias("n_sessions"),
                               F.max("_rows").alias("_top_rows"))
    users = (events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
             .agg(F.count(F.lit(1)).alias("n_users")))
    top_rows = sessions.select("_top_rows").scalar()
    share = F.when(F.col("n_rows") > 0, F.coalesce(top_rows, F.lit(0)) / F.col("n_rows"))
    return overall.select(
        "n_rows", distinct.select("n_distinct_rows").scalar().cast("bigint").alias("n_distinct_rows"),
        "n_bad_time", "n_unknown_type", "n_null_session", "n_null_user",
        sessions.select("n_sessions").scalar().cast("bigint").alias("n_sessions"),
        users.select("n_users").scalar().cast("bigint").alias("n_users"),
        share.cast("double").alias("top_session_share"))


def session_user_conflicts(events: DataFrame) -> DataFrame:
    """Sessions whose rows carry several user ids or a null one, with the user chosen for them."""
    ev = events.select("event_time", "user_id", "user_session") \
        .where(F.col("user_session").isNotNull()) \
        .withColumn("event_time", parse_event_time_text(F.col("event_time")))
    per_user = (ev.groupBy("user_session", "user_id")
                .agg(F.count(F.lit(1)).alias("_rows"), F.min("event_time").alias("_start"),
                     F.count_if(F.col("event_time").isNull()).alias("_no_time")))
    per_session = (per_user.groupBy("user_session")
                   .agg(F.count("user_id").alias("n_users"),
                        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("_rows"))),
                                   F.lit(0)).alias("n_null_user_rows"),
                        F.min(first_row_key(F.col("_start"), F.col("_no_time"))).getField("user_id").alias("chosen_user_id")))
    return per_session.where((F.col("n_users") > 1) | (F.col("n_null_user_rows") > 0)) \
        .select("user_session", F.col("n_users").cast("bigint"),
                F.col("n_null_user_rows").cast("bigint"), "chosen_user_id")
