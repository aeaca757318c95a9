"""Physical plans: no Python evaluation anywhere, and a bounded shape for the feature table."""

import pytest

from shopsignals import jobs
from shopsignals.operators import features as feat, funnel, quality
from shopsignals.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
CROSS_NODES = ("NestedLoopJoin", "CartesianProduct")

QUERIES = [jobs.session_features, jobs.user_stats, jobs.hesitation, jobs.category_focus,
           jobs.price_anchor, jobs.session_user_conflicts, jobs.event_quality_report,
           jobs.daily_funnel, jobs.daily_active_users_approx, jobs.validate_requests,
           jobs.route_nudges, jobs.ab_test_sessions, jobs.ab_test_tallies,
           jobs.ab_cumulative_by_week, jobs.csv_scan, jobs.depth_quantile, jobs.roc_auc,
           jobs.engagement_label, jobs.feature_summary, jobs.standardize, jobs.nudge_summary,
           jobs.classification_metrics, jobs.ab_test_by_time_of_day, jobs.non_finite_sessions]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cross_join_in_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in CROSS_NODES)


def test_feature_plan_shape(spark, sf001):
    df = feat.session_features(read_table(spark, sf001, "shop_events"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert plan.count("Exchange") <= 5


@pytest.mark.parametrize("fn", [feat.session_features, feat.session_stats, quality.session_user_conflicts])
def test_raw_rows_are_hashed_not_sorted(spark, sf001, fn):
    """The aggregate next to each scan keeps its groups in a hash table."""
    plan = fn(read_table(spark, sf001, "shop_events"))._jdf.queryExecution().sparkPlan().toString()
    above = [line for line in plan.splitlines() if "Aggregate" in line or "FileScan" in line]
    nearest = [above[k - 1] for k, line in enumerate(above) if "FileScan" in line]
    assert nearest and all("HashAggregate" in line and "Object" not in line for line in nearest)


def test_quality_report_shuffles_whole_rows_once(spark, sf001):
    plan = _plan(quality.event_quality_report(read_table(spark, sf001, "shop_events")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "brand" in line]
    assert len({line.split("Exchange")[1] for line in shuffles}) == 1


def test_quality_report_deals_whole_rows_before_comparing_them(spark, sf001):
    """Most rows are distinct, so a task must not gather those of a whole file first."""
    plan = _plan(quality.event_quality_report(read_table(spark, sf001, "shop_events")))
    assert all("REPARTITION_BY_COL" in line for line in plan.splitlines()
               if "Exchange hashpartitioning" in line and "brand" in line)


def test_session_rows_are_dealt_before_they_are_reduced(spark, sf001):
    """There are nearly as many groups as rows, so a task must not gather those of a whole file first."""
    plan = _plan(feat.session_product_partials(read_table(spark, sf001, "shop_events")))
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_COL" in plan


def test_dau_estimates_within_bound(spark, sf01):
    from pyspark.sql import functions as F
    from shopsignals.operators.events import parse_event_time
    ev = read_table(spark, sf01, "shop_events")
    approx = {r.event_date: r for r in funnel.daily_active_users_approx(ev).collect()}
    exact = (parse_event_time(ev).where(F.col("event_time").isNotNull())
             .groupBy(F.to_date("event_time").alias("d"))
             .agg(F.countDistinct("user_id").alias("u"), F.countDistinct("user_session").alias("s"),
                  F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r.d]
        assert a.event_rows == r.n
        assert abs(a.active_users - r.u) <= 0.05 * r.u
        assert abs(a.active_sessions - r.s) <= 0.05 * r.s
