"""Per-user and per-session behavioural features of a shop event log.

The building blocks (``user_stats``, ``session_stats``, ``first_touches``,
``hesitation``, ``category_views``, ``category_focus``, ``price_anchor``,
``session_calendar``) each answer one question with a single grouped
aggregate. ``session_features`` composes the same definitions into the
eleven-column feature table, planned for large, skewed logs:

* Session-side values come from one scan. Rows are first dealt and reduced per
  (session, product, category, user, day), so even a
  crawler session holding a large share of all rows is spread over many tasks
  by product. The reduced rows are then hash-partitioned once by session;
  product- and category-level values are window aggregates inside that
  partitioning and a single session aggregate folds them, so the session
  side is one scan, two exchanges and no joins.
* User-side values are reduced per (user, day) and then per user, each step
  with map-side combining, and joined to the sessions on ``user_id``. No
  broadcast is forced: adaptive execution picks the join strategy from
  measured sizes and splits skewed partitions.

Event types match exactly (``'VIEW'`` or ``'view '`` are not views). Ratios
follow IEEE rules with NaN folded to 0.0 (``shopsignals.functions.ieee_ratio``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopsignals.functions.arith import ieee_ratio
from shopsignals.operators.events import CART, PURCHASE, REMOVE, VIEW, parse_event_time

# Output columns of the session feature table, in order.
FEATURE_COLUMNS = [
    "user_session", "user_id", "session_depth", "session_avg_hesitation_time",
    "return_visit_frequency", "hist_avg_purchase_price", "cart_churn_rate",
    "category_focus_ratio", "relative_price_anchor", "is_weekend", "time_of_day",
]

# Values used when a session has no value for a feature.
FEATURE_DEFAULTS = {
    "session_avg_hesitation_time": 0.0,
    "hist_avg_purchase_price": 0.0,
    "relative_price_anchor": 0.0,
    "category_focus_ratio": 0.0,
    "return_visit_frequency": 1,
    "cart_churn_rate": 0.0,
}

# Part-of-day labels by the session's start hour: before 7, before 18, otherwise.
LATE_NIGHT, WORKING_HOURS, EVENING = "late-night", "working-hours", "evening"


def _typed(events: DataFrame) -> DataFrame:
    return parse_event_time(events)


def _t() -> Column:
    return F.col("event_time")


def _is(kind: str) -> Column:
    return F.col("event_type") == F.lit(kind)


def first_row_key(start: Column, n_no_time: Column) -> Column:
    """Ordering key of one user's first row in a session: parsed time, then user id, nulls first.

    Taken from rows already reduced per user: the smallest of a struct cannot
    be kept in a hash aggregate, and would sort the raw log.
    """
    return F.struct(F.when(n_no_time == 0, start).alias("t"), F.col("user_id").alias("user_id"))


def weekend_flag(start: Column) -> Column:
    """Saturday or Sunday; null for a null start."""
    return F.dayofweek(start).isin(1, 7)


def day_part(start: Column) -> Column:
    hour = F.hour(start)
    return (F.when(hour < 7, F.lit(LATE_NIGHT))
            .when(hour < 18, F.lit(WORKING_HOURS))
            .otherwise(F.lit(EVENING)))


def hesitation_seconds(first_view: Column, first_action: Column) -> Column:
    """Whole seconds from first view to first action, truncated toward zero."""
    return F.timestamp_diff("SECOND", first_view, first_action)


def _cart_churn(removes: Column, carts: Column) -> Column:
    return ieee_ratio(removes, carts)


# ---------------------------------------------------------------- building blocks


def user_day_partials(events: DataFrame) -> DataFrame:
    """Per (user, calendar day of the parsed time): cart, remove and purchase tallies.

    A null time forms its own day, so it counts as one more active day.
    """
    ev = _typed(events.select("event_time", "event_type", "price", "user_id"))
    is_purchase = _is(PURCHASE)
    return (ev.groupBy("user_id", F.to_date(_t()).alias("day"))
            .agg(F.count_if(_is(CART)).alias("n_carts"),
                 F.count_if(_is(REMOVE)).alias("n_removes"),
                 F.sum(F.when(is_purchase, F.col("price"))).alias("purchase_sum"),
                 F.count(F.when(is_purchase, F.col("price"))).alias("purchase_n")))


def users_from_partials(user_days: DataFrame) -> DataFrame:
    agg = (user_days.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("return_visit_frequency"),
                F.sum("n_carts").alias("total_carts"),
                F.sum("n_removes").alias("total_removes"),
                F.sum("purchase_sum").alias("purchase_sum"),
                F.sum("purchase_n").alias("purchase_n")))
    return agg.select("user_id", "return_visit_frequency", "total_carts", "total_removes",
                      *user_ratios())


def user_ratios() -> list[Column]:
    """Mean purchase price and cart churn of a user's totals."""
    return [F.when(F.col("purchase_n") > 0, F.col("purchase_sum") / F.col("purchase_n"))
             .alias("hist_avg_purchase_price"),
            _cart_churn(F.col("total_removes"), F.col("total_carts")).alias("cart_churn_rate")]


def user_stats(events: DataFrame) -> DataFrame:
    """Per user over the whole log: active days, carts, removes, mean purchase price, churn."""
    return users_from_partials(user_day_partials(events))


def session_stats(events: DataFrame) -> DataFrame:
    """Per session: the user of its first row, its view count, start time and mean price."""
    ev = _typed(events.select("event_time", "event_type", "price", "user_id", "user_session"))
    per_user = (ev.groupBy("user_session", "user_id")
                .agg(F.count_if(_is(VIEW)).alias("n_views"),
                     F.min(_t()).alias("start"),
                     F.count_if(_t().isNull()).alias("n_no_time"),
                     F.sum("price").alias("price_sum"),
                     F.count("price").alias("price_n")))
    first_row = first_row_key(F.col("start"), F.col("n_no_time"))
    return (per_user.groupBy("user_session")
            .agg(F.min(first_row).getField("user_id").alias("user_id"),
                 F.sum("n_views").alias("session_depth"),
                 F.min("start").alias("session_start"),
                 F.when(F.sum("price_n") > 0, F.sum("price_sum") / F.sum("price_n"))
                  .alias("session_avg_price")))


def first_touches(events: DataFrame) -> DataFrame:
    """Per (session, product) among view/cart/purchase rows: first view and first action times."""
    ev = _typed(events.select("event_time", "event_type", "product_id", "user_session"))
    ev = ev.where(F.col("event_type").isin(VIEW, CART, PURCHASE))
    return (ev.groupBy("user_session", "product_id")
            .agg(F.min(F.when(_is(VIEW), _t())).alias("first_view_time"),
                 F.min(F.when(_is(CART) | _is(PURCHASE), _t())).alias("first_action_time")))


def hesitation(events: DataFrame) -> DataFrame:
    """Per session: mean whole seconds from first view to first action over products with both."""
    touches = first_touches(events)
    h = hesitation_seconds(F.col("first_view_time"), F.col("first_action_time"))
    return (touches.groupBy("user_session")
            .agg(F.avg(h).alias("session_avg_hesitation_time"),
                 F.count(h).alias("n_products")))


def category_views(events: DataFrame) -> DataFrame:
    """View rows counted per (session, category code); null values are groups of their own."""
    views = events.select("event_type", "category_code", "user_session").where(_is(VIEW))
    return (views.groupBy("user_session", "category_code")
            .agg(F.count(F.lit(1)).alias("cat_view_count")))


def category_focus(events: DataFrame) -> DataFrame:
    """Per session with views: the share of its views in its most viewed category."""
    cv = category_views(events)
    agg = (cv.groupBy("user_session")
           .agg(F.sum("cat_view_count").alias("session_views"),
                F.max("cat_view_count").alias("max_cat_view_count")))
    return agg.withColumn("category_focus_ratio",
                          F.col("max_cat_view_count") / F.col("session_views"))


def price_anchor(events: DataFrame) -> DataFrame:
    """Per session: its mean price relative to its user's mean purchase price."""
    sessions = session_stats(events).select("user_session", "user_id", "session_avg_price")
    users = user_stats(events).select("user_id", "hist_avg_purchase_price")
    joined = sessions.join(users, "user_id", "left")
    anchor = F.coalesce(ieee_ratio(F.col("session_avg_price"), F.col("hist_avg_purchase_price")),
                        F.lit(0.0))
    return joined.select("user_session", "user_id", "session_avg_price",
                         "hist_avg_purchase_price", anchor.alias("relative_price_anchor"))


def session_calendar(events: DataFrame) -> DataFrame:
    """Per session: start time, weekend flag and part of day."""
    ev = _typed(events.select("event_time", "user_session"))
    starts = ev.groupBy("user_session").agg(F.min(_t()).alias("session_start"))
    start = F.col("session_start")
    return starts.select("user_session", "session_start",
                         weekend_flag(start).alias("is_weekend"),
                         day_part(start).alias("time_of_day"))


# ---------------------------------------------------------------- fused feature table


def session_product_partials(events: DataFrame) -> DataFrame:
    """Every row reduced per (session, product, category code), user and day.

    These partial aggregates merge by sum and min, so they are also the state
    kept between batches by incremental maintenance of the feature table. Rows
    without a session get no product or category, as their hesitation and
    focus are never used: they shrink to a row per user and day.

    Rows are dealt by these keys before they are reduced. There are nearly as
    many groups as rows, so reducing a whole file first would fill the memory
    of its task and spill. The day keeps a key that holds many rows apart.
    """
    ev = _typed(events.select("event_time", "event_type", "product_id", "category_code",
                              "price", "user_id", "user_session"))
    keyed = F.col("user_session").isNotNull()
    groups = ["user_session", "product_id", "category_code", "user_id", "_day"]
    ev = ev.select(
        "user_session", *(F.when(keyed, F.col(c)).alias(c) for c in ("product_id", "category_code")), "user_id",
        F.to_date(_t()).alias("_day"), "event_time", "price", _is(VIEW).alias("_viewed"),
        (_is(CART) | _is(PURCHASE)).alias("_acted")).repartition(*groups)
    return (ev.groupBy(*groups)
            .agg(F.count_if("_viewed").alias("n_views"),
                 F.min(F.when(F.col("_viewed"), _t())).alias("first_view"),
                 F.min(F.when(F.col("_acted"), _t())).alias("first_action"),
                 F.min(_t()).alias("start"),
                 F.sum("price").alias("price_sum"),
                 F.count("price").alias("price_n"),
                 F.count_if(_t().isNull()).alias("n_no_time"))
            .withColumn("first_row", first_row_key(F.col("start"), F.col("n_no_time")))
            .drop("user_id", "_day", "n_no_time"))


def merge_session_product_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows that share a (session, product, category) key."""
    return (partials.groupBy("user_session", "product_id", "category_code")
            .agg(F.sum("n_views").alias("n_views"),
                 F.min("first_view").alias("first_view"),
                 F.min("first_action").alias("first_action"),
                 F.min("start").alias("start"),
                 F.sum("price_sum").alias("price_sum"),
                 F.sum("price_n").alias("price_n"),
                 F.min("first_row").alias("first_row")))


def merge_user_day_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows that share a (user, day) key."""
    return (partials.groupBy("user_id", "day")
            .agg(F.sum("n_carts").alias("n_carts"),
                 F.sum("n_removes").alias("n_removes"),
                 F.sum("purchase_sum").alias("purchase_sum"),
                 F.sum("purchase_n").alias("purchase_n")))


def sessions_from_partials(sp: DataFrame) -> DataFrame:
    """Session-level values (with ``session_start``) from session x product partials.

    The partials are hash-partitioned by session once. Product-level first
    touches and category-level view counts are window aggregates within that
    partitioning, and one session-keyed aggregate folds everything, so the
    plan keeps a single branch: no further exchange, join or second scan.
    """
    sp = sp.repartition("user_session")
    by_product = Window.partitionBy("user_session", "product_id").orderBy("category_code")
    whole_product = by_product.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_category = Window.partitionBy("user_session", "category_code")
    fv = F.min("first_view").over(whole_product)
    fa = F.min("first_action").over(whole_product)
    lead_row = F.row_number().over(by_product) == 1
    rows = sp.select(
        "user_session", "n_views", "start", "price_sum", "price_n", "first_row",
        F.when(lead_row, hesitation_seconds(fv, fa)).alias("hes"),
        F.sum("n_views").over(by_category).alias("cat_views"))
    return (rows.groupBy("user_session")
            .agg(F.min("first_row").getField("user_id").alias("user_id"),
                 F.sum("n_views").alias("session_depth"),
                 F.min("start").alias("session_start"),
                 F.when(F.sum("price_n") > 0, F.sum("price_sum") / F.sum("price_n"))
                  .alias("session_avg_price"),
                 F.avg("hes").alias("session_avg_hesitation_time"),
                 F.max(F.when(F.col("cat_views") > 0, F.col("cat_views")))
                  .alias("max_cat_view_count")))


def features_from_parts(sessions: DataFrame, users: DataFrame, keep_start: bool = False,
                        on: str = "user_id") -> DataFrame:
    """Join session values with user values and derive the eleven feature columns.

    User values are looked up by ``user_id``, or by ``user_session`` where each session has its own.
    """
    u = users.select(on, "return_visit_frequency", "hist_avg_purchase_price",
                     "cart_churn_rate")
    joined = sessions.join(u, on, "left")
    start = F.col("session_start")
    keyed = F.col("user_session").isNotNull()
    d = FEATURE_DEFAULTS
    cols = [
        F.col("user_session"),
        F.col("user_id"),
        F.col("session_depth"),
        F.coalesce(F.when(keyed, F.col("session_avg_hesitation_time")),
                   F.lit(d["session_avg_hesitation_time"])).alias("session_avg_hesitation_time"),
        F.coalesce(F.col("return_visit_frequency"),
                   F.lit(d["return_visit_frequency"]).cast("bigint")).alias("return_visit_frequency"),
        F.coalesce(F.col("hist_avg_purchase_price"),
                   F.lit(d["hist_avg_purchase_price"])).alias("hist_avg_purchase_price"),
        F.coalesce(F.col("cart_churn_rate"), F.lit(d["cart_churn_rate"])).alias("cart_churn_rate"),
        F.coalesce(F.when(keyed, ieee_ratio(F.col("max_cat_view_count"), F.col("session_depth"))),
                   F.lit(d["category_focus_ratio"])).alias("category_focus_ratio"),
        F.coalesce(ieee_ratio(F.col("session_avg_price"), F.col("hist_avg_purchase_price")),
                   F.lit(d["relative_price_anchor"])).alias("relative_price_anchor"),
        weekend_flag(start).alias("is_weekend"),
        day_part(start).alias("time_of_day"),
    ]
    if keep_start:
        cols.append(start)
    return joined.select(*cols)


def session_feature_table(events: DataFrame, keep_start: bool = False) -> DataFrame:
    """The session feature table; with ``keep_start`` also the ``session_start`` column."""
    sessions = sessions_from_partials(session_product_partials(events))
    users = users_from_partials(user_day_partials(events))
    return features_from_parts(sessions, users, keep_start=keep_start)


def session_features(events: DataFrame) -> DataFrame:
    """One row per session (the null session included) with the eleven behavioural features.

    The null session never matches the session-keyed joins, so its hesitation
    and focus are always the defaults; a null user matches no user values.
    """
    return session_feature_table(events)
