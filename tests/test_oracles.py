"""Each query against DuckDB SQL stating the same result, on the shared test tables."""

import os

import pytest

from shopsignals import jobs
from shopsignals.operators import experiment_value_sql, population_sql
from tests.oracle import compare

OPS_DIR = os.path.join(os.path.dirname(jobs.__file__), "operators")


def _file(name):
    with open(os.path.join(OPS_DIR, f"{name}.sql")) as fh:
        return fh.read()


CASES = [
    ("parse_event_time", lambda: _file("parse_event_time"), jobs.parse_event_time, None),
    ("filter_events", lambda: _file("filter_events"), jobs.filter_events, None),
    ("session_features", lambda: _file("session_features"), jobs.session_features, "user_session"),
    ("features_at_cart", lambda: _file("features_at_cart"), jobs.features_at_cart, "user_session"),
    ("nudge_revenue", lambda: experiment_value_sql.NUDGE_REVENUE_SQL, jobs.nudge_revenue, "experiment"),
    ("assignment_audit_counts", lambda: experiment_value_sql.ASSIGNMENT_AUDIT_COUNTS_SQL,
     lambda spark, root: jobs.ab_assignment_audit(spark, root).drop("even_split_p"), "experiment"),
    ("user_stats", lambda: _file("user_stats"), jobs.user_stats, "user_id"),
    ("session_stats", lambda: _file("session_stats"), jobs.session_stats, "user_session"),
    ("first_touches", lambda: _file("first_touches"), jobs.first_touches,
     ["user_session", "product_id"]),
    ("hesitation", lambda: _file("hesitation"), jobs.hesitation, "user_session"),
    ("category_views", lambda: _file("category_views"), jobs.category_views,
     ["user_session", "category_code"]),
    ("category_focus", lambda: _file("category_focus"), jobs.category_focus, "user_session"),
    ("price_anchor", lambda: _file("price_anchor"), jobs.price_anchor, "user_session"),
    ("session_calendar", lambda: _file("session_calendar"), jobs.session_calendar, "user_session"),
    ("session_user_conflicts", lambda: _file("session_user_conflicts"),
     jobs.session_user_conflicts, "user_session"),
    ("event_quality_report", lambda: _file("event_quality_report"), jobs.event_quality_report, []),
    ("daily_funnel", lambda: _file("daily_funnel"), jobs.daily_funnel, "event_date"),
    ("category_abandonment", lambda: _file("category_abandonment"), jobs.category_abandonment,
     "category_code"),
    ("ab_contingency", lambda: _file("ab_contingency"), jobs.ab_contingency, "experiment"),
    ("complete_cases", lambda: population_sql.COMPLETE_CASES_SQL, jobs.complete_cases,
     "user_session"),
    ("non_finite_sessions", lambda: population_sql.NON_FINITE_SESSIONS_SQL,
     jobs.non_finite_sessions, "user_session"),
    ("depth_quantile", lambda: population_sql.DEPTH_QUANTILE_SQL, jobs.depth_quantile, []),
    ("engagement_label", lambda: population_sql.ENGAGEMENT_LABEL_SQL, jobs.engagement_label,
     "user_session"),
    ("feature_summary", lambda: population_sql.FEATURE_SUMMARY_SQL, jobs.feature_summary, []),
    ("scaler_fit", lambda: population_sql.SCALER_FIT_SQL, jobs.scaler_fit, "feature"),
    ("standardize", lambda: population_sql.STANDARDIZE_SQL, jobs.standardize, "user_session"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,fn,key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, scale, name, sql, fn, key):
    root = os.path.join(data_root, scale)
    compare(fn(spark, root), sql(), root, key, rel=1e-9)
