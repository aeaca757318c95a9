"""Session features as they were known at the session's first cart, and whether a purchase followed.

A model trained on whole sessions learns from what happened after the moment
at which it has to decide. Here nothing later than the first cart enters a
feature, from this session or any other; only the label looks ahead.

* Session values: rows after the cart are dropped, the rest goes through the
  same aggregates as the session feature table.
* User values are running totals up to the cart: those of the days before from
  one row per user and day, those of the day itself from one row per user and
  second. A user with a large share of all rows is thereby many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopsignals.operators.events import CART, PURCHASE, REMOVE, parse_event_time
from shopsignals.operators.features import (
    FEATURE_COLUMNS, features_from_parts, session_product_partials, sessions_from_partials,
    user_ratios,
)

TALLIES = ["total_carts", "total_removes", "purchase_sum", "purchase_n"]


def _timed(events: DataFrame) -> DataFrame:
    return parse_event_time(events).where(F.col("event_time").isNotNull())


def _when(kind: str, value: Column) -> Column:
    return F.when(F.col("event_type") == F.lit(kind), value)


def first_carts(events: DataFrame) -> DataFrame:
    """Sessions with a cart: ``user_id`` of the first row, ``cart_time`` and ``last_purchase``."""
    ev = _timed(events.select("event_time", "event_type", "user_id", "user_session"))
    t = F.col("event_time")
    per_user = (ev.where(F.col("user_session").isNotNull()).groupBy("user_session", "user_id")
                .agg(F.min(t).alias("start"), F.min(_when(CART, t)).alias("cart_time"),
                     F.max(_when(PURCHASE, t)).alias("last_purchase")))
    return (per_user.groupBy("user_session")
            .agg(F.min(F.struct("start", "user_id")).getField("user_id").alias("user_id"),
                 F.min("cart_time").alias("cart_time"),
                 F.max("last_purchase").alias("last_purchase"))
            .where(F.col("cart_time").isNotNull()))


def rows_until_cart(events: DataFrame, carts: DataFrame) -> DataFrame:
    """Rows of sessions with a cart, up to its time.

    The session is stated anew after the join, so that the aggregates that
    follow spread a heavy session by product instead of keeping it in the join's task.
    """
    ev = _timed(events.select("event_time", "event_type", "product_id", "category_code", "price",
                              "user_id", "user_session"))
    known = F.when(F.col("event_time") <= F.col("cart_time"), F.col("user_session"))
    return (ev.join(carts.select("user_session", "cart_time"), "user_session")
            .withColumn("user_session", known).drop("cart_time")
            .where(F.col("user_session").isNotNull()))


def user_values_at(events: DataFrame, moments: DataFrame) -> DataFrame:
    """A user's values as known at a moment: rows of ``events`` up to and including it count.

    ``moments`` has distinct (``user_id``, ``event_time``) rows without nulls; they come back with
    ``return_visit_frequency``, ``hist_avg_purchase_price`` and ``cart_churn_rate``.
    """
    ev = _timed(events.select("event_time", "event_type", "price", "user_id")) \
        .where(F.col("user_id").isNotNull())
    day = F.to_date("event_time").alias("day")
    one = F.lit(1).cast("bigint")
    tally = [F.count(_when(CART, one)).alias("total_carts"),
             F.count(_when(REMOVE, one)).alias("total_removes"),
             F.sum(_when(PURCHASE, F.col("price"))).alias("purchase_sum"),
             F.count(_when(PURCHASE, F.col("price"))).alias("purchase_n")]
    asked = moments.select("user_id", "event_time")

    # totals of all earlier days; days that are only asked about take part without rows
    days = (ev.groupBy("user_id", day).agg(*tally, F.min("event_time").alias("first_time"))
            .unionByName(asked.select("user_id", day), allowMissingColumns=True)
            .groupBy("user_id", "day")
            .agg(*[F.sum(c).alias(c) for c in TALLIES], F.min("first_time").alias("first_time")))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "day", "first_time",
                         F.count("first_time").over(earlier).alias("days_before"),
                         *[F.sum(c).over(earlier).alias(f"{c}_before") for c in TALLIES])

    # running totals within the day; views change none, so they stay out
    acts = (ev.where(F.col("event_type").isin(CART, REMOVE, PURCHASE))
            .groupBy("user_id", "event_time").agg(*tally)
            .unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True))
    so_far = (Window.partitionBy("user_id", "day").orderBy("event_time")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = (acts.withColumn("day", day)
              .select("user_id", "day", "event_time", "asked",
                      *[F.sum(c).over(so_far).alias(c) for c in TALLIES]).where("asked"))

    def total(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"{c}_before"), F.lit(0))

    came_today = F.coalesce((F.col("first_time") <= F.col("event_time")).cast("bigint"), F.lit(0))
    return (within.join(before, ["user_id", "day"])
            .select("user_id", "event_time",
                    (F.col("days_before") + came_today).alias("return_visit_frequency"),
                    *[total(c).alias(c) for c in TALLIES])
            .select("user_id", "event_time", "return_visit_frequency", *user_ratios()))


def features_at_cart(events: DataFrame, carts: DataFrame | None = None) -> DataFrame:
    """Per session with a cart: the eleven features at its first cart, ``cart_time`` and ``purchased``.

    Rows without a session or a readable time take no part. ``carts`` is
    ``first_carts(events)``, for callers that have stored it.
    """
    carts = first_carts(events) if carts is None else carts
    sessions = sessions_from_partials(session_product_partials(rows_until_cart(events, carts)))
    moment = ["user_id", "event_time"]
    asked = (carts.where(F.col("user_id").isNotNull())
             .select("user_session", "user_id", F.col("cart_time").alias("event_time")))
    values = asked.join(user_values_at(events, asked.select(*moment).distinct()), moment)
    table = features_from_parts(sessions, values, on="user_session")
    outcome = carts.select("user_session", "cart_time", F.coalesce(
        (F.col("last_purchase") > F.col("cart_time")).cast("int"), F.lit(0)).alias("purchased"))
    return table.join(outcome, "user_session").select(*FEATURE_COLUMNS, "cart_time", "purchased")
