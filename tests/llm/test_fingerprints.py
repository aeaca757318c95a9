"""Document fingerprints over ids of any size; the texts are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopsignals.llm import merkle


def test_ids_from_end_to_end_of_a_long_keep_their_order(spark):
    ids = [-2**63, -2**63 + 1, -5, 0, 3, 2**62, 2**63 - 2, 2**63 - 1] + [k * 2**53 + 1 for k in range(-900, 900, 60)]
    texts = {i: f"text {i} " * (k % 4) for k, i in enumerate(sorted(set(ids)))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    order = sorted(texts)
    got = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}
    for i, following in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[following][:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(texts[i])


def test_one_far_id_leaves_the_ranges_even(spark):
    docs = spark.range(10_000).select(F.when(F.col("id") == 7, 2**62).otherwise(F.col("id")).alias("doc_id"))
    sizes = [r["count"] for r in docs.groupBy(merkle._range_of(docs).alias("part")).count().collect()]
    assert len(sizes) >= 90 and max(sizes) <= 200


def test_likeness_follows_from_the_fingerprints_alone(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    texts = {k: "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(rng.randint(1, 40)))
             for k in range(12)} | {12: "", 13: "", 14: "one"}
    texts[5] = texts[4]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}

    def share(a: str, b: str) -> float:
        x, y = ({leaves[k:k + 6] for k in range(0, len(leaves), 6)} for leaves in (a.split(":")[2], b.split(":")[2]))
        return 2 * len(x & y) / (len(x) + len(y)) if x or y else 1.0

    for i, row in got.items():
        assert row.near_edited == pytest.approx(share(row.fingerprint, row.edited_fingerprint))
        assert row.near_next == pytest.approx(share(row.fingerprint, got[(i + 1) % len(got)].fingerprint))
    assert got[4].fingerprint == got[5].fingerprint and got[4].near_next == 1.0
    assert 0.3 < got[0].near_edited < 0.8 and got[0].near_next < 0.1
