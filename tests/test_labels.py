import math

from pyspark.sql import functions as F

from shopsignals.operators import labels


def _depths(spark, values):
    return spark.createDataFrame([(f"s{i}", v) for i, v in enumerate(values)],
                                 "user_session string, session_depth long")


def test_nearest_rank_quantile(spark):
    for values, expected, positives in [(list(range(1, 6)), 4, 2), (list(range(1, 13)), 10, 3),
                                        ([1] * 10, 1, 10)]:
        df = _depths(spark, values)
        thr = labels.depth_quantile(df)
        row = thr.first()
        assert row.depth_threshold == expected and row.n_sessions == len(values)
        assert labels.depth_quantile_approx(df).first().depth_threshold == expected
        lab = labels.engagement_label(df, thr)
        assert lab.where(F.col("is_purchased") == 1).count() == positives


def test_quantile_of_nothing(spark):
    row = labels.depth_quantile(_depths(spark, []).where("false")).first()
    assert row.depth_threshold is None and row.n_sessions == 0


def test_quantile_ignores_order_and_partitions(spark):
    df = _depths(spark, [7, 3, 3, 9, 1, 4, 4, 4, 12, 0, 5])
    a = labels.depth_quantile(df).first()
    b = labels.depth_quantile(df.repartition(7)).first()
    assert a == b


def test_approx_rank_error(spark):
    values = [(i * 7919) % 1013 for i in range(5000)]
    df = _depths(spark, values)
    got = labels.depth_quantile_approx(df, accuracy=100).first().depth_threshold
    ordered = sorted(values)
    r = math.floor((len(values) - 1) * 0.85 + 0.5)
    ok = [i for i, v in enumerate(ordered) if v == got]
    assert ok and min(abs(i - r) for i in ok) <= 0.01 * len(values)


def test_split_quotas_and_determinism(spark):
    rows = [(f"u{i}", 1 if i < 15 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "user_session string, is_purchased int")
    split = labels.stratified_split(df)
    test = split.where(F.col("split") == "test")
    assert test.where("is_purchased = 1").count() == 3
    assert test.where("is_purchased = 0").count() == 17
    assert split.count() == 100 and split.select("user_session").distinct().count() == 100
    again = labels.stratified_split(df.repartition(5).orderBy(F.rand(3)))
    a = sorted((r.user_session, r.split) for r in split.collect())
    b = sorted((r.user_session, r.split) for r in again.collect())
    assert a == b


def test_split_with_buckets(spark):
    rows = [(f"u{i}", i % 3 == 0 and 1 or 0) for i in range(997)]
    df = spark.createDataFrame(rows, "user_session string, is_purchased int")
    split = labels.stratified_split(df, rows_per_bucket=50)
    one = labels.stratified_split(df)
    n_test = math.ceil(0.2 * 997)
    assert split.where("split = 'test'").count() == n_test
    a = sorted((r.user_session, r.split) for r in split.collect())
    b = sorted((r.user_session, r.split) for r in one.collect())
    assert a == b


def test_quotas_largest_remainder():
    assert labels._quotas({0: 85, 1: 15}, 0.2) == {0: 17, 1: 3}
    q = labels._quotas({0: 7, 1: 3}, 0.2)
    assert sum(q.values()) == 2


def test_complete_and_non_finite(spark):
    inf = float("inf")
    rows = [("a", 1, 1, 0.0, 1, 0.0, 0.0, 0.5, 0.0, True, "evening"),
            ("b", 2, 1, 0.0, 1, 0.0, inf, 0.5, inf, False, "evening"),
            ("c", None, 1, 0.0, 1, 0.0, 0.0, 0.5, 0.0, True, "evening"),
            ("d", 3, 1, 0.0, 1, 0.0, 0.0, 0.5, 0.0, None, "evening"),
            ("e", 4, 1, float("nan"), 1, 0.0, 0.0, 0.5, 0.0, True, "evening")]
    schema = ("user_session string, user_id long, session_depth long, "
              "session_avg_hesitation_time double, return_visit_frequency long, "
              "hist_avg_purchase_price double, cart_churn_rate double, "
              "category_focus_ratio double, relative_price_anchor double, is_weekend boolean, "
              "time_of_day string")
    df = spark.createDataFrame(rows, schema)
    complete = labels.complete_cases(df)
    assert sorted(r.user_session for r in complete.collect()) == ["a", "b", "e"]
    assert labels.complete_cases(complete).count() == 3
    bad = {r.user_session: r.bad_columns for r in labels.non_finite_sessions(complete).collect()}
    assert bad == {"b": ["cart_churn_rate", "relative_price_anchor"],
                   "e": ["session_avg_hesitation_time"]}
    assert [r.user_session for r in labels.eligible_sessions(df).collect()] == ["a"]
