"""Near-duplicate vectors by tiled comparison in the order of their principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.components import connected_components
from shopsignals.llm.storage import materialize

#: Leading axes along which tiles are cut, and the fewest sampled vectors that a cut leaves together.
_BOX_AXES, _LEAST_ROOM = 8, 16


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, the one with most of the length first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def linked_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float,
                 step: int = 8, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors in ``x`` and ``y`` with a cosine of at least ``least``.

    Products are summed over ``step`` leading axes at a time. What the other
    axes can still add is at most the product of the lengths left there; pairs
    that cannot reach ``least`` any more are dropped. The rest are decided by
    the whole product of the vectors as given.
    """
    a, b = x @ axes, y @ axes
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum((v ** 2)[:, ::-1], 1)[:, ::-1])) for v in (a, b))
    dims = a.shape[1]
    for low in range(0, len(a), rows):
        part = a[low:low + rows]
        k = min(2 * step, dims)
        products = part[:, :k] @ b[:, :k].T
        bound = products + np.outer(rest_a[low:low + rows, k], rest_b[:, k]) if k < dims else products
        i, j = np.nonzero(bound >= least - 1e-9)
        products = products[i, j]
        while k < dims and len(i):
            until = min(k + step, dims)
            products += np.einsum("nd,nd->n", part[i, k:until], b[j, k:until])
            k = until
            if k < dims:
                open_ = products + rest_a[low + i, k] * rest_b[j, k] >= least - 1e-9
                i, j, products = i[open_], j[open_], products[open_]
        exact = np.einsum("nd,nd->n", x[low + i], y[j]) >= least
        yield low + i[exact], j[exact]


def _smallest_label(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def grow_tree(points: np.ndarray, room: int) -> tuple | None:
    """Halve ``points`` along their widest axis until at most ``room`` are together; None is a leaf."""
    if len(points) <= room:
        return None
    axis = int(np.ptp(points, axis=0).argmax())
    cut = float(np.median(points[:, axis]))
    low = points[:, axis] < cut
    return (axis, cut, grow_tree(points[low], room), grow_tree(points[~low], room)) if low.any() else None


def leaf_of(tree: tuple | None, points: np.ndarray) -> np.ndarray:
    """The number of the leaf that each point falls into."""
    found, leaf = np.zeros(len(points), np.int64), 0
    open_ = [(tree, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        if node is None:
            found[rows] = leaf
            leaf += 1
        else:
            axis, cut, below, above = node
            low = points[rows, axis] < cut
            open_ += [(above, rows[~low]), (below, rows[low])]
    return found


def near_vectors(table: DataFrame, least: float = 0.9, tile: int = 4096, sample: int = 10_000) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group what is linked.

    ``table`` has ``vec_id`` and ``embedding``. Returns a row per vector:
    ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (the
    smallest vec_id reachable) and ``kept`` (whether that is its own). Vectors
    that are null, empty, zero or hold a null or non-finite component link with
    nothing; so do vectors of different lengths. A null vec_id keeps its row
    but takes no part. Rows that repeat a vec_id and vector count as one vector.

    Equal vectors are compared once, however many there are. The rest are cut
    into tiles of about ``tile`` by their place along the leading principal
    axes. Two tiles meet in a task only if the boxes around them lie near
    enough. A task returns a count per vector and links enough to connect what
    it found, never all pairs. The axes and cuts come from at most ``sample``
    vectors; they steer the work and have no influence on the result.
    """
    table = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = table.filter("vec_id is not null and size(embedding) > 0").filter(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0))
    # a power of two takes very large and very small vectors to a size whose squares are numbers, without rounding
    largest = F.array_max(F.transform("embedding", F.abs))
    scale = F.pow(F.lit(2.0), F.floor(F.log2(largest)))
    sound = sound.select("vec_id", "embedding", F.explode(F.array(scale)).alias("scale")).select(
        "vec_id", F.transform("embedding", lambda v: v / F.col("scale")).alias("embedding"))
    classes = materialize(sound.distinct().groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")), "vector-classes")
    ids = materialize(sound.join(classes, "embedding").select("vec_id", "id", "n").distinct(), "vector-ids")

    widths = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    found = [_compare(classes.filter(F.size("embedding") == w), least, tile, sample) for w in widths]
    if not found:
        return table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = materialize(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    named = ids.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return table.select("vec_id").join(named, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _compare(classes: DataFrame, least: float, tile: int, sample: int) -> DataFrame:
    """Per tile pair and vector: ``links`` found there, and ``reach``, a vector it is connected with."""
    some = np.array([r.embedding for r in classes.select("embedding").limit(sample).collect()])
    some /= np.linalg.norm(some, axis=1, keepdims=True)
    axes = principal_axes(some)
    leading = axes[:, :_BOX_AXES]
    tree = grow_tree(some @ leading, max(_LEAST_ROOM, len(some) * tile // max(1, classes.count())))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit = np.stack(rows.embedding)
                at = unit / np.linalg.norm(unit, axis=1, keepdims=True) @ leading
                yield rows.assign(leaf=leaf_of(tree, at), at=list(at))

    placed = classes.select("id", "n", "embedding").mapInPandas(
        place, "id long, n long, embedding array<double>, leaf long, at array<double>")
    dims = range(leading.shape[1])
    boxes = placed.groupBy("leaf").agg(F.count("*").alias("n"), F.array(*(F.min(F.get("at", F.lit(k))) for k in dims)).alias("low"),
                                       F.array(*(F.max(F.get("at", F.lit(k))) for k in dims)).alias("high")).collect()
    low, high = np.array([b.low for b in boxes]), np.array([b.high for b in boxes])
    # a leaf that the sample made too large is dealt over several tiles
    parts = [-(-b.n // tile) for b in boxes]
    starts = np.cumsum([0, *parts]).tolist()
    # unit vectors with cosine c lie sqrt(2 - 2c) apart, and so do their places at most
    reach = (2 - 2 * least) ** 0.5 + 1e-6
    partners = []
    for k, box in enumerate(boxes):
        gaps = np.maximum(0, np.maximum(low - high[k], low[k] - high))
        near = np.nonzero((gaps ** 2).sum(1) <= reach ** 2)[0].tolist()
        partners.append((box.leaf, starts[k], parts[k], [(starts[j], starts[j + 1] - 1) for j in near]))
    partners = classes.sparkSession.createDataFrame(
        partners, "leaf long, start long, parts long, near array<struct<first: long, last: long>>")
    own = F.col("start") + F.pmod(F.xxhash64("id"), F.col("parts"))
    others = F.flatten(F.transform("near", lambda t: F.sequence(t["first"], t["last"])))
    # the table of leaves is no larger than the sample allows
    dealt = placed.drop("at").join(F.broadcast(partners), "leaf").select(
        "id", "n", "embedding", own.alias("tile"), F.explode(others).alias("other")).select(
        "id", "n", "embedding", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        unit = np.stack(rows.embedding)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, n, same = rows.id.to_numpy(), rows.n.to_numpy(), key[0] == key[1]
        left = np.nonzero(rows.tile == key[0])[0]
        right = left if same else np.nonzero(rows.tile == key[1])[0]
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i, j in linked_pairs(unit[left], unit[right], axes, least):
            a, b = left[i], right[j]
            a, b = a[a != b], b[a != b]
            np.add.at(links, a, n[b])
            if not same:
                np.add.at(links, b, n[a])
            label = np.minimum(label, _smallest_label(len(rows), np.append(a, label), np.append(b, np.arange(len(rows)))))
        hit = links > 0
        return pd.DataFrame({"id": ids[hit], "links": links[hit], "reach": ids[label[hit]]})

    return dealt.groupBy("i", "j").applyInPandas(compare, "id long, links long, reach long")
