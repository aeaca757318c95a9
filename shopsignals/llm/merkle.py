"""Document fingerprints as hash trees over sections and paragraphs, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEAF, _SECTION = 24, 16
#: Bits of a leaf's hash that a fingerprint holds, as six digits.
_LEAF_BITS = 24


def hash_tree(text: Column) -> Column:
    """The lower part of a text's hash tree: ``paragraphs`` and distinct ``leaves``.

    Lines are paragraphs, cut into leaves of 24 characters; 16 paragraphs are
    a section. Every node is the hash of the nodes below it, so equal roots
    stand for equal texts, and where roots differ, the sections, paragraphs
    and leaves that differ tell where.
    """
    leaves = F.transform(F.split(text, "\n"), lambda p: F.transform(
        F.regexp_extract_all(p, F.lit(f"(?s).{{1,{_LEAF}}}"), F.lit(0)), lambda x: F.xxhash64(x)))
    return F.struct(F.transform(leaves, lambda p: F.xxhash64(F.size(p), p)).alias("paragraphs"),
                    F.array_distinct(F.transform(
                        F.flatten(leaves), lambda h: h.bitwiseAND(F.lit((1 << _LEAF_BITS) - 1)))).alias("leaves"))


def _with_tree(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the columns of the tree of ``text``, named ``name``_..."""
    # exploding an array of one keeps the optimiser from building a tree once per use
    df = df.withColumn(name, F.explode(F.array(hash_tree(F.col(text)))))
    paragraphs = F.col(f"{name}.paragraphs")
    starts = F.sequence(F.lit(0), F.floor((F.size(paragraphs) - 1) / _SECTION).cast("int"))
    sections = F.transform(starts, lambda k: F.xxhash64(F.slice(paragraphs, k * _SECTION + 1, F.lit(_SECTION))))
    df = df.withColumn(f"{name}_sections", F.explode(F.array(sections)))
    return df.withColumn(f"{name}_root", F.concat(
        _hex(F.xxhash64(f"{name}_sections")), _hex(F.xxhash64(F.lit(1), f"{name}_sections", F.size(paragraphs)))))


def _hex(number: Column, digits: int = 16) -> Column:
    return F.lower(F.lpad(F.hex(number), digits, "0"))


def fingerprint(name: str) -> Column:
    """The tree as a string: the root, the sections, then the start of each distinct leaf's hash."""
    return F.concat_ws(":", F.col(f"{name}_root"), F.array_join(F.transform(f"{name}_sections", _hex), "."),
                       F.array_join(F.transform(f"{name}.leaves", lambda h: _hex(h, _LEAF_BITS // 4)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct leaves that two fingerprints have in common, 0 to 1; 1 for two empty texts."""
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def _range_of(docs: DataFrame) -> Column:
    """The number of the range that a doc_id lies in, of as many even ones as there are documents in each.

    Ranges are cut at quantiles, so ids far from the others don't make them
    uneven. An id is compared with every m-th cut, then with the m after that.
    """
    n = docs.count()
    parts = max(1, int(n ** 0.5))
    shares = [k / parts for k in range(1, parts)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] or [])) if shares else []
    if not cuts:
        return F.lit(0)
    m = int(len(cuts) ** 0.5) + 1
    blocks = [cuts[k:k + m] for k in range(0, len(cuts), m)]
    nested = F.from_json(F.lit(str(blocks)), "array<array<long>>")
    doc_id = F.col("doc_id")
    block = F.size(F.filter(nested, lambda b: F.get(b, F.lit(0)) <= doc_id))
    place = F.size(F.filter(F.get(nested, block - 1), lambda c: c <= doc_id))
    return F.when(block > 0, (block - 1) * m + place).otherwise(0).cast("int")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next doc_id; the first follows the last.

    Texts are shuffled once, into as many ranges of ids as there are ids in
    one; the first document of each range is also sent to the range before. Of
    rows that repeat a doc_id, the texts' order decides; null ids come first.
    Null texts count as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = docs.withColumn("part", _range_of(docs))
    heads = ranged.groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("h")).orderBy("part").collect()
    guests = [(h.part, h.h.doc_id, heads[k - 1].part) for k, h in enumerate(heads)]
    spark = docs.sparkSession
    sent = F.broadcast(spark.createDataFrame(guests, "part int, head long, goes int"))
    # ties at the head of a range: the smallest text is the one that follows
    extra = (ranged.join(sent, "part").filter(F.col("doc_id").eqNullSafe(F.col("head")))
             .groupBy("doc_id", "goes").agg(F.min("text").alias("text"))
             .select("doc_id", "text", F.col("goes").alias("part"), F.lit(True).alias("guest")))
    every = ranged.withColumn("guest", F.lit(False)).unionByName(extra)
    return every.selectExpr(
        "doc_id", "text", "guest",
        "lead(text) over (partition by part order by guest, doc_id, text) as next_text").filter("not guest").drop("guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and tell how alike they are.

    The edit replaces the second half of a text (half its characters, rounded
    down) by as many from the start of the next document, or all it has.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``first_difference``, the first paragraph (from 0) that the edit changed
    or null. A row comes back for each row given.
    """
    pairs = with_next_text(docs)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    trees = pairs.select("doc_id", "text", "next_text", n.cast("long").alias("n_chars"),
                         F.explode(F.array(edited)).alias("edited"))
    for text, name in (("text", "own"), ("edited", "new"), ("next_text", "next")):
        trees = _with_tree(trees, text, name) if name != "next" else trees.withColumn(
            name, F.explode(F.array(hash_tree(F.col(text)))))
    changed = F.zip_with("own.paragraphs", "new.paragraphs", lambda a, b: ~a.eqNullSafe(b))
    return trees.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("own").alias("fingerprint"), fingerprint("new").alias("edited_fingerprint"),
        likeness(F.col("own.leaves"), F.col("new.leaves")).alias("near_edited"),
        likeness(F.col("own.leaves"), F.col("next.leaves")).alias("near_next"),
        F.nullif(F.array_position(changed, True), F.lit(0)).alias("_at")).withColumn(
        "first_difference", F.col("_at") - 1).drop("_at")
