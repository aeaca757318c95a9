"""Weekly refit: the laws of the result, checked by assigning every session again."""

import math
import os
from collections import defaultdict

import pytest

from shopsignals import jobs
from shopsignals.operators.labels import SEGMENT_FEATURES
from shopsignals.operators.segments import z_name
from shopsignals.plans.weekly_segments import refit_weekly


def _nearest(point, centroids):
    return min(sorted(centroids), key=lambda i: (sum((a - b) ** 2 for a, b in zip(point, centroids[i])), i))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_centroids_are_the_means_of_their_sessions(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    weeks = defaultdict(dict)
    for r in jobs.segments_weekly_refit(spark, root).collect():
        weeks[r.week_start][r.psychographic_cluster] = r
    sessions = defaultdict(list)
    for r in jobs._z(spark, root, ["session_start"], jobs._feature_table(spark, root)).collect():
        sessions[r.session_start.date().isocalendar()[:2]].append([r[z_name(f)] for f in SEGMENT_FEATURES])
    before = jobs._centroids(spark, root)
    assert len(weeks) == len(sessions)
    for week in sorted(weeks):
        rows, points = weeks[week], sessions[week.isocalendar()[:2]]
        centroids = {i: r.centroid for i, r in rows.items()}
        members = defaultdict(list)
        for p in points:
            members[_nearest(p, centroids)].append(p)
        for i, r in rows.items():
            assert r.n_sessions == len(members[i])
            assert math.isclose(r.moved, math.dist(r.centroid, before[i]), abs_tol=1e-9)
            if members[i]:
                mean = [sum(c) / len(members[i]) for c in zip(*members[i])]
                assert math.dist(mean, r.centroid) < 1e-6
            else:
                assert tuple(r.centroid) == tuple(before[i])
        before = centroids


def test_a_cluster_without_sessions_keeps_its_centroid_and_id(spark, scratch):
    columns = ", ".join(f"{z_name(f)} double" for f in SEGMENT_FEATURES)
    # made-up sessions: one per week, drifting along the first feature
    rows = [(f"2019-10-{d:02d} 10:00:00", float(k), *[0.0] * 7) for k, d in enumerate((7, 14, 21))]
    z = spark.createDataFrame(rows, f"session_start string, {columns}").selectExpr(
        "cast(session_start as timestamp_ntz) as session_start", "* except (session_start)")
    start = {0: (0.0,) * 8, 1: (50.0,) * 8, 2: (-50.0,) * 8}
    found = refit_weekly(z, start, scratch).orderBy("week_start", "psychographic_cluster").collect()
    assert [(r.n_sessions, r.centroid[0], r.moved) for r in found] == [
        (1, 0.0, 0.0), (0, 50.0, 0.0), (0, -50.0, 0.0),
        (1, 1.0, 1.0), (0, 50.0, 0.0), (0, -50.0, 0.0),
        (1, 2.0, 1.0), (0, 50.0, 0.0), (0, -50.0, 0.0)]
