"""Queries without SQL oracles, checked against plain-Python versions on the test tables."""

import math
import os
from fractions import Fraction

import pytest

from shopsignals import jobs
from shopsignals.sources import read_table
from tests.helpers import close

SCALES = ["sf0.01", "odd"]


def _stats(a, b, c, d):
    n = a + b + c + d
    margins = [a + b, c + d, a + c, b + d]
    cr = a / (a + b) if a + b else None
    tr = c / (c + d) if c + d else None
    lift = tr - cr if cr is not None and tr is not None else None
    chi2 = p = None
    if all(m > 0 for m in margins):
        chi2 = n * max(abs(a * d - b * c) - n / 2, 0) ** 2 / (
            margins[0] * margins[1] * margins[2] * margins[3])
        p = math.erfc(math.sqrt(chi2 / 2))
    return cr, tr, lift, chi2, p, (None if p is None else p < 0.05)


def _counted(rows):
    seen = {}
    for r in rows:
        if r.converted is None or r.arm not in ("control", "treatment"):
            continue
        seen[r.assignment_id] = r
    return list(seen.values())


def _counts(rows):
    out = {}
    for r in rows:
        k = out.setdefault(r.experiment, [0, 0, 0, 0])
        k[(0 if r.arm == "control" else 2) + (0 if r.converted else 1)] += 1
    return out


def _check_test_row(got, counts, rel=1e-9):
    a, b, c, d = counts
    assert (got.control_converted, got.control_abandoned, got.treatment_converted,
            got.treatment_abandoned) == (a, b, c, d)
    for name, value in zip(("control_rate", "treatment_rate", "lift", "chi2", "p_value",
                            "significant"), _stats(a, b, c, d)):
        assert close(got[name], value, rel=rel), (name, got[name], value)


@pytest.mark.parametrize("scale", SCALES)
def test_ab_tests(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = read_table(spark, root, "ab_assignments").collect()
    counts = _counts(_counted(rows))
    got = {r.experiment: r for r in jobs.ab_test_sessions(spark, root).collect()}
    assert set(got) == set(counts)
    for name, k in counts.items():
        _check_test_row(got[name], k)
    chi = {r.experiment: r for r in jobs.ab_chi_square(spark, root).collect()}
    for name, (a, b, c, d) in counts.items():
        n = a + b + c + d
        assert close(chi[name].expected_control_converted, (a + b) * (a + c) / n)
        assert close(chi[name].expected_treatment_abandoned, (c + d) * (b + d) / n)
        assert chi[name].dof == 1
    verdict = {r.experiment: r for r in jobs.ab_verdict(spark, root).collect()}
    for name in counts:
        assert close(verdict[name].lift, got[name].lift)
        assert verdict[name].significant == got[name].significant


@pytest.mark.parametrize("scale", SCALES)
def test_cumulative_weeks(spark, data_root, scale):
    import datetime as dt
    root = os.path.join(data_root, scale)
    counted = _counted(read_table(spark, root, "ab_assignments").collect())
    got = jobs.ab_cumulative_by_week(spark, root).collect()
    for r in got:
        end = r.week_start + dt.timedelta(days=7)
        rows = [x for x in counted if x.experiment == r.experiment and x.assigned_at.date() < end]
        _check_test_row(r, _counts(rows)[r.experiment])
    weeks = {(x.experiment, x.assigned_at.date() - dt.timedelta(days=x.assigned_at.weekday()))
             for x in counted}
    assert {(r.experiment, r.week_start) for r in got} == weeks


@pytest.mark.parametrize("scale", SCALES)
def test_tallies(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = {r.tally_id: r for r in jobs.ab_test_tallies(spark, root).collect()}
    for t in read_table(spark, root, "ab_tallies").collect():
        vals = [t.control_conversions, t.control_total, t.treatment_conversions, t.treatment_total]
        valid = (all(v is not None and v >= 0 for v in vals)
                 and vals[0] <= vals[1] and vals[2] <= vals[3])
        r = got[t.tally_id]
        assert r.valid == valid
        if not valid:
            assert r.chi2 is None and r.control_rate is None and r.lift is None
            continue
        a, c = vals[0], vals[2]
        cr, tr, lift, chi2, p, sig = _stats(a, vals[1] - a, c, vals[3] - c)
        for name, value in (("control_rate", cr), ("treatment_rate", tr), ("lift", lift),
                            ("chi2", chi2), ("p_value", p), ("significant", sig)):
            assert close(r[name], value), (t.tally_id, name)


def _brute_auc(pairs):
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    if not pos or not neg:
        return None
    import bisect
    u = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
            for p in pos)
    return u / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", SCALES)
def test_stand_in_auc_and_metrics(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    labelled = {r.user_session: r.is_purchased for r in jobs.engagement_label(spark, root).collect()}
    focus = {r.user_session: r.category_focus_ratio for r in jobs.complete_cases(spark, root).collect()}
    pairs = [(focus[s], y) for s, y in labelled.items()]
    auc = jobs.roc_auc(spark, root).first()
    assert close(auc.roc_auc, _brute_auc(pairs), rel=1e-12)
    assert auc.n_positive == sum(y for _, y in pairs)
    m = jobs.classification_metrics(spark, root).first()
    tp = sum(1 for s, y in pairs if s > 0.5 and y == 1)
    fp = sum(1 for s, y in pairs if s > 0.5 and y == 0)
    fn = sum(1 for s, y in pairs if s <= 0.5 and y == 1)
    tn = len(pairs) - tp - fp - fn
    assert (m.tp, m.fp, m.fn, m.tn) == (tp, fp, fn, tn)
    assert close(m.precision, tp / (tp + fp) if tp + fp else 0.0)
    assert close(m.recall, tp / (tp + fn) if tp + fn else 0.0)


@pytest.mark.parametrize("scale", SCALES)
def test_split_quotas(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows = jobs.stratified_split(spark, root).collect()
    n = len(rows)
    n_test = math.ceil(Fraction(1, 5) * n)
    by_class = {}
    for r in rows:
        by_class.setdefault(r.is_purchased, [0, 0])[r.split == "test"] += 1
    assert sum(v[1] for v in by_class.values()) == n_test
    for cls, (train, test) in by_class.items():
        exact = Fraction(n_test * (train + test), n)
        assert math.floor(exact) <= test <= math.floor(exact) + 1


def test_parquet_roundtrip_is_exact(spark, sf01):
    back = jobs.parquet_roundtrip(spark, sf01)
    feats = jobs._features(spark, sf01)
    assert back.schema == feats.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, feats.collect()))


def test_weekly_shares_sum_to_one(spark, sf01):
    weeks = {}
    for r in jobs.segment_share_by_week(spark, sf01).collect():
        assert r.week_start.weekday() == 0
        weeks[r.week_start] = weeks.get(r.week_start, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-12 for v in weeks.values())
