"""Near-duplicate vectors of odd lengths and in many tiles; the vectors are made up for the test."""

import numpy as np

from shopsignals.llm import vectors

SCHEMA = "vec_id long, embedding array<double>"


def test_very_long_and_very_short_vectors_link_by_direction(spark):
    way = np.array([0.6, -0.8, 0.1])
    rows = [(k, (way * size).tolist()) for k, size in enumerate([1e-310, 1e-200, 3.0, 1e200, 1.5e308])]
    rows.append((9, [0.0, 0.0, -1e200]))
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: (4, 0) for k in range(5)} | {9: (0, 9)}


def test_many_tiles_lose_no_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + rng.normal(0, 0.3, (3000, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], SCHEMA)
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(table, tile=40, sample=500).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert [got[k] for k in range(3000)] == ((x @ x.T >= 0.9).sum(1) - 1).tolist()


def test_leaves_hold_like_numbers_of_points():
    points = np.random.default_rng(1).normal(size=(4096, 3))
    sizes = np.bincount(vectors.leaf_of(vectors.grow_tree(points, 64), points))
    assert len(sizes) == 64 and set(sizes) == {64}
    assert vectors.grow_tree(np.ones((100, 3)), 10) is None
