"""Audit, sequential test and revenue of experiments; all assignments are made up for the test."""

import datetime as dt
import math
import os

from shopsignals import jobs
from shopsignals.operators import experiment_value as value
from tests.helpers import close

SCHEMA = ("assignment_id long, experiment string, arm string, user_session string, "
          "converted boolean, assigned_at timestamp_ntz")
MONDAY = dt.datetime(2019, 10, 7, 12)


def _weeks(outcomes, swap=False):
    """outcomes: per week (control converted, control, treatment converted, treatment)."""
    rows, arms = [], ["treatment", "control"] if swap else ["control", "treatment"]
    for w, (y0, n0, y1, n1) in enumerate(outcomes):
        for arm, y, n in ((arms[0], y0, n0), (arms[1], y1, n1)):
            rows += [(len(rows) + k, "e", arm, f"s{len(rows) + k}", k < y, MONDAY + dt.timedelta(weeks=w))
                     for k in range(n)]
    return rows


def test_two_equal_weeks_are_significant(spark):
    rows = _weeks([(100, 1000, 150, 1000)] * 2)
    r = value.sequential_test(spark.createDataFrame(rows, SCHEMA)).first()
    assert close(r.always_valid_p, 0.003188584, rel=1e-6) and r.significant
    assert (r.n_weeks, r.first_significant_week) == (2, dt.date(2019, 10, 14))
    assert close(r.lift, 0.05)
    other = value.sequential_test(spark.createDataFrame(_weeks([(100, 1000, 150, 1000)] * 2, swap=True), SCHEMA)).first()
    assert close(other.always_valid_p, r.always_valid_p) and close(other.lift, -r.lift)


def test_evidence_equals_likelihood_ratios_week_by_week(spark):
    weeks = [(3, 40, 9, 30), (0, 5, 0, 0), (2, 50, 14, 60), (9, 30, 1, 30)]
    total, best, seen = 0.0, 0.0, [0, 0, 0, 0]
    for y0, n0, y1, n1 in weeks:
        q0, q1 = (seen[0] + 0.5) / (seen[1] + 1), (seen[2] + 0.5) / (seen[3] + 1)
        q = (n0 * q0 + n1 * q1) / (n0 + n1)
        total += sum(y * math.log(a / q) + (n - y) * math.log((1 - a) / (1 - q))
                     for y, n, a in ((y0, n0, q0), (y1, n1, q1)))
        best, seen = max(best, total), [a + b for a, b in zip(seen, (y0, n0, y1, n1))]
    r = value.sequential_test(spark.createDataFrame(_weeks(weeks), SCHEMA)).first()
    assert close(r.always_valid_p, math.exp(-best)) and r.n_weeks == 4


def test_audit_of_uneven_arms_and_faulty_rows(spark):
    rows = [(k, "e", "control" if k < 500 else "treatment", f"s{k}", True, None) for k in range(1060)]
    r = value.assignment_audit(spark.createDataFrame(rows, SCHEMA)).first()
    assert close(r.even_split_p, 0.06534575, rel=1e-6)
    rows = [(1, "e", "control", "a", True, None), (1, "e", "control", "a", True, None),
            (2, "e", "treatment", "a", None, None), (3, "e", None, "b", None, None), (4, "e", "Control", "b", True, None),
            (5, "f", None, "a", True, None)]
    e, f = sorted(value.assignment_audit(spark.createDataFrame(rows, SCHEMA)).collect())
    assert tuple(e) == ("e", 5, 4, 2, 2, 1, 1, 1, 1.0)
    assert tuple(f) == ("f", 1, 1, 1, 0, 0, 0, 0, None)


def test_revenue_interval_needs_two_sessions_per_arm(spark):
    events = spark.createDataFrame([("a", "purchase", 10.0), ("a", "purchase", 10.0), ("a", "view", 99.0),
                                    ("b", "view", 5.0), ("c", "purchase", 4.0)],
                                   "user_session string, event_type string, price double")
    rows = [(1, "e", "treatment", "a", True, None), (2, "e", "treatment", "b", False, None),
            (3, "e", "control", "c", True, None), (4, "e", "control", "unknown", True, None)]
    r = value.nudge_revenue(spark.createDataFrame(rows, SCHEMA), events).first()
    assert tuple(r) == ("e", 1, 2, 4.0, 10.0, 6.0, None, None, 12.0)


def test_request_values_are_compared_with_the_feature_table(spark, data_root):
    for scale in ("sf0.001", "odd"):
        rows = jobs.serving_feature_skew(spark, os.path.join(data_root, scale)).collect()
        assert len({r.feature for r in rows}) == 7 == len(rows)
        for r in rows:
            assert r.n_compared > 0 and r.mean_abs_difference >= abs(r.request_mean - r.table_mean) - 1e-9
