import math

from shopsignals.operators import features as feat
from tests.helpers import events_df, rows_by_key

INF = math.inf

# Edge cases made up for the test: null category winning focus, cart before view, removes
# without carts, a free purchase, an unreadable time, a null session and a null user.
EDGES = [
    ("2019-10-05 06:59:59 UTC", "view", 1, "a", 10, 1, "s1"),
    ("2019-10-05 07:00:59 UTC", "cart", 1, "a", 10, 1, "s1"),
    ("2019-10-05 07:01:00 UTC", "view", 2, None, 20, 1, "s1"),
    ("2019-10-05 07:02:00 UTC", "view", 3, None, 30, 1, "s1"),
    ("2019-10-05 07:03:00 UTC", "purchase", 2, None, 20, 1, "s1"),
    ("2019-10-07 07:00:00 UTC", "cart", 1, "a", 10, 1, "s2"),
    ("2019-10-07 07:00:30 UTC", "view", 1, "a", 10, 1, "s2"),
    ("2019-10-07 07:01:00 UTC", "remove_from_cart", 1, "a", 10, 1, "s2"),
    ("2019-10-06 18:00:00 UTC", "remove_from_cart", 4, "b", 5, 2, "s3"),
    ("2019-10-04 17:59:59 UTC", "view", 5, "b", 8, 3, "s4"),
    ("2019-10-04 18:00:09 UTC", "purchase", 6, "b", 0, 3, "s4"),
    ("not-a-time", "view", 7, "c", 4, 4, "s5"),
    ("2019-10-01 12:00:00 UTC", "view", 7, "c", 4, 4, None),
    ("2019-10-01 12:00:10 UTC", "cart", 7, "c", 4, 4, None),
    ("2019-10-02 09:00:00 UTC", "purchase", 8, "c", 50, None, "s6"),
]

EDGE_EXPECTED = {
    #        user depth hes    visits price churn focus   anchor weekend part
    "s1": (1, 3, 90.0, 2, 20.0, 0.5, 2 / 3, 0.9, True, "late-night"),
    "s2": (1, 1, -30.0, 2, 20.0, 0.5, 1.0, 0.5, False, "working-hours"),
    "s3": (2, 0, 0.0, 1, 0.0, INF, 0.0, 0.0, True, "evening"),
    "s4": (3, 1, 0.0, 1, 0.0, 0.0, 1.0, INF, False, "working-hours"),
    "s5": (4, 1, 0.0, 2, 0.0, 0.0, 1.0, 0.0, None, "evening"),
    "s6": (None, 0, 0.0, 1, 0.0, 0.0, 0.0, 0.0, False, "working-hours"),
    None: (4, 1, 0.0, 2, 0.0, 0.0, 0.0, 0.0, False, "working-hours"),
}


def test_edge_sessions(spark):
    df = feat.session_features(events_df(spark, EDGES))
    assert df.columns == feat.FEATURE_COLUMNS
    got = rows_by_key(df.collect(), "user_session")
    assert set(got) == set(EDGE_EXPECTED)
    names = feat.FEATURE_COLUMNS[1:]
    for key, exp in EDGE_EXPECTED.items():
        row = got[key]
        for name, value in zip(names, exp):
            actual = row[name]
            if isinstance(value, float) and not math.isinf(value):
                assert math.isclose(actual, value, rel_tol=1e-12), (key, name, actual, value)
            else:
                assert actual == value, (key, name, actual, value)


def test_building_blocks_on_edges(spark):
    ev = events_df(spark, EDGES)
    hes = rows_by_key(feat.hesitation(ev).collect(), "user_session")
    assert hes["s1"]["session_avg_hesitation_time"] == 90.0
    assert hes["s1"]["n_products"] == 2
    assert hes["s2"]["session_avg_hesitation_time"] == -30.0
    assert hes[None]["session_avg_hesitation_time"] == 10.0
    focus = rows_by_key(feat.category_focus(ev).collect(), "user_session")
    assert focus["s1"]["max_cat_view_count"] == 2 and focus["s1"]["session_views"] == 3
    assert "s3" not in focus
    users = rows_by_key(feat.user_stats(ev).collect(), "user_id")
    assert users[2]["cart_churn_rate"] == INF
    assert users[4]["return_visit_frequency"] == 2
    assert users[None]["hist_avg_purchase_price"] == 50.0
    anchor = rows_by_key(feat.price_anchor(ev).collect(), "user_session")
    assert anchor["s4"]["relative_price_anchor"] == INF
    assert math.isclose(anchor["s1"]["relative_price_anchor"], 0.9)
    cal = rows_by_key(feat.session_calendar(ev).collect(), "user_session")
    assert cal["s5"]["session_start"] is None and cal["s5"]["time_of_day"] == "evening"


def test_features_ignore_partitioning(spark):
    ev = events_df(spark, EDGES)
    a = sorted(map(str, feat.session_features(ev).collect()))
    b = sorted(map(str, feat.session_features(ev.repartition(5)).collect()))
    assert a == b


def test_features_ignore_row_order_on_real_rows(spark, sf001):
    from pyspark.sql import functions as F

    from shopsignals.sources import read_table
    from tests.helpers import assert_same_rows
    ev = read_table(spark, sf001, "shop_events")
    shuffled = ev.repartition(7, "price").orderBy(F.rand(11))
    assert_same_rows(feat.session_features(shuffled).collect(),
                     feat.session_features(ev).collect(), "user_session", rel=1e-12)


def test_features_ignore_session_time_zone(spark, sf001):
    from shopsignals.sources import read_table
    from tests.helpers import assert_same_rows
    ev = read_table(spark, sf001, "shop_events")
    before = feat.session_features(ev).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = feat.session_features(ev).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(after, before, "user_session", rel=1e-12)
