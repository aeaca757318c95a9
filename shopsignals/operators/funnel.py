"""Daily activity: shopping funnel and approximate distinct users and sessions.

Both reduce rows per (day, session) or per day with map-side combining before
any shuffle. Distinct counts per stage are taken over the (day, session)
table instead of ``count(distinct)``, which would expand every row once per
distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopsignals.operators.events import CART, PURCHASE, REMOVE, VIEW, parse_event_time


def _dated(events: DataFrame, columns: list[str]) -> DataFrame:
    ev = parse_event_time(events.select("event_time", *columns))
    return ev.where(F.col("event_time").isNotNull()) \
        .withColumn("event_date", F.to_date("event_time"))


def daily_funnel(events: DataFrame) -> DataFrame:
    """Per date: events per type, sessions reaching view, cart and purchase, purchase revenue."""
    ev = _dated(events, ["event_type", "price", "user_session"])
    t = F.col("event_type")
    per_session = (ev.groupBy("event_date", "user_session")
                   .agg(F.count_if(t == VIEW).alias("v"), F.count_if(t == CART).alias("c"),
                        F.count_if(t == REMOVE).alias("r"), F.count_if(t == PURCHASE).alias("p"),
                        F.sum(F.when(t == PURCHASE, F.col("price"))).alias("rev")))
    keyed = F.col("user_session").isNotNull()
    return (per_session.groupBy("event_date")
            .agg(F.sum("v").cast("bigint").alias("views"),
                 F.sum("c").cast("bigint").alias("carts"),
                 F.sum("r").cast("bigint").alias("removes"),
                 F.sum("p").cast("bigint").alias("purchases"),
                 F.count_if(keyed & (F.col("v") > 0)).alias("viewing_sessions"),
                 F.count_if(keyed & (F.col("c") > 0)).alias("carting_sessions"),
                 F.count_if(keyed & (F.col("p") > 0)).alias("buying_sessions"),
                 F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue")))


def daily_active_users_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per date: HyperLogLog sketch estimates of distinct users and sessions, and exact row counts.

    With ``lg_config_k=14`` the estimate's standard error is under 1%. Estimates are bounded by the day's row count.
    """
    ev = _dated(events, ["user_id", "user_session"])
    agg = ev.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("u"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_session", lg_config_k)).alias("s"),
        F.count(F.lit(1)).alias("event_rows"))
    return agg.select("event_date",
                      F.least(F.col("u"), F.col("event_rows")).cast("bigint").alias("active_users"),
                      F.least(F.col("s"), F.col("event_rows")).cast("bigint").alias("active_sessions"),
                      F.col("event_rows").cast("bigint"))


def category_abandonment(events: DataFrame) -> DataFrame:
    """Per category code: sessions that carted in it, those that also bought in it, the rest.

    A session counts for a category when it has a cart row there; it is a
    buyer when it also has a purchase row there. Rows are reduced per
    (category, session) before the per-category count; a null session is not
    counted and a null category is a category of its own.
    """
    t = F.col("event_type")
    ev = events.select("event_type", "category_code", "user_session") \
        .where(F.col("user_session").isNotNull() & t.isin(CART, PURCHASE))
    per_session = (ev.groupBy("category_code", "user_session")
                   .agg(F.max((t == CART).cast("int")).alias("c"),
                        F.max((t == PURCHASE).cast("int")).alias("p")))
    agg = (per_session.groupBy("category_code")
           .agg(F.count_if(F.col("c") == 1).alias("carting_sessions"),
                F.count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("buying_sessions")))
    carting = F.col("carting_sessions")
    return agg.where(carting > 0).select(
        "category_code", "carting_sessions", "buying_sessions",
        (carting - F.col("buying_sessions")).alias("abandoning_sessions"),
        ((carting - F.col("buying_sessions")) / carting).alias("abandonment_rate"))
