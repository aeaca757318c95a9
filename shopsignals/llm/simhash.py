"""Near-duplicate documents by SimHash, found through one-wildcard segments."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.components import connected_components
from shopsignals.llm.storage import free_name, materialize

_AT_ONCE = 100_000


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Every run of ``shingle`` words votes with its XXH64 (seed 42); a bit is
    set when more than half of the votes have it. A shorter text votes once,
    with all its words; a text without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle)))) \
        if len(words) >= shingle else iter([b" ".join(words)])
    votes = np.zeros(64, np.int64)
    while hashes := [xxhash.xxh64_intdigest(x, 42) for x in islice(shingles, _AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle: int) -> Column:
    """``simhash`` as a signed long column."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(of, "long")(text)


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has distinct ``fingerprint`` values, each with a long ``id``.
    Returns the ids as ``a`` and ``b``.

    The 64 bits are cut into so few segments that at least one of them differs
    in one bit or none. Each segment is indexed whole and once per bit with
    that bit left out; where a bit is left out, only fingerprints that have it
    unset meet those that have it set, so a pair meets once per segment. The
    join itself verifies the whole distance, and only links leave it. It is
    merged: a fingerprint has some thirty keys, which the size by which Spark
    picks a side to broadcast leaves out.
    """
    n = max_bits // 2 + 1
    cuts = [64 * k // n for k in range(n + 1)]
    segments = list(enumerate(zip(cuts, cuts[1:])))

    def variants(side: int) -> DataFrame:
        keys = [_segment_keys(k, low, high - low, side) for k, (low, high) in segments]
        return prints.select("id", "fingerprint", F.explode(F.concat(*keys)).alias("key"))

    a, b = variants(0).alias("x"), variants(1).alias("y")
    apart = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    return (a.join(b.hint("merge"), (F.col("x.key") == F.col("y.key")) & apart.between(1, max_bits))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def _segment_keys(k: int, low: int, width: int, side: int) -> Column:
    """Keys of segment ``k``: whole, and without each bit that equals ``side``."""
    part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
    bits = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.getbit(part, i) == side)
    return F.concat(
        F.array(F.xxhash64(F.lit(k), F.lit(-1), part)),
        F.transform(bits, lambda i: F.xxhash64(F.lit(k), i, part.bitwiseXOR(
            F.call_function("shiftleft", F.lit(side).cast("long"), i)))))


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint every document and group those linked by near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id reachable over links of at most ``max_bits`` bits. One
    row comes back for each row given, repeats included; texts without words
    share fingerprint 0; a null doc_id keeps its row and never names a group
    unless the group has no other id. Other columns are ignored.

    Copies collapse to one fingerprint before anything is compared, so a group
    of copies of any size costs one entry in the index. Tables that grow with the
    documents are merged, never broadcast.
    """
    prints = materialize(docs.select("doc_id", simhash_column(F.col("text"), shingle).alias("fingerprint")),
                         "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = connected_components(near_fingerprints(firsts.filter("id is not null"), max_bits))
    named = firsts.join(groups.hint("merge"), firsts.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents whose doc_id names their group, one row each.

    Rows that repeat a doc_id count as one document; a null doc_id stays, as
    nothing tells whether another row covers it.
    """
    name = free_name(docs, "_kept")
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    columns = docs.columns
    known = docs.filter("doc_id is not null").join(kept, F.col("doc_id") == F.col(name), "left_semi")
    return known.dropDuplicates(["doc_id"]).select(*columns).unionByName(docs.filter("doc_id is null"))
