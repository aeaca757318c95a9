"""Trie of conversation openings, folded from sorted shards around a small shared skeleton.

Conversations are sorted by their turns, so those that share an opening lie
side by side and every node of the trie is a range of them. A few splitters,
each as short as tells its neighbours apart, cut the order into shards of like
size. Only openings of a splitter can reach into several shards: they form the
skeleton. A shard finishes all its other nodes by itself, in one pass, and
hands in its share of the skeleton's nodes to be added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import materialize

_DIGEST = 16
_WORD = r"[^\x20\x09-\x0D]+"
_NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Sampled conversations for each shard, and the turns of them that a splitter can hold.
_SAMPLED, _SPLITTER_TURNS = 20, 256
#: Ids joined to one text before they are hashed or handed in.
_IDS_AT_ONCE = 10_000

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                "ends_sha256"]
_FOUND = pa.schema([
    *[(c, pa.string() if c == "ends_sha256" else pa.int64()) for c in NODE_COLUMNS],
    ("kind", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("words", pa.int64()),
    ("shard", pa.int64()), ("part", pa.int64()), ("ids", pa.string())])
_FOUND_SQL = ", ".join(f"{f.name} {({'int64': 'long'}).get(str(f.type), f.type)}" for f in _FOUND)


def gather_turns(log: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of ``turn``, ``role`` and ``text``.

    Turns are ordered by number, null first; turns with one number by role and
    text. A null role or text is an empty one, and repeated rows are turns of
    their own. A conversation is one record here, as a document is.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return log.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """``path``, the digests of all turns side by side, and the number of ``words`` in each turn."""
    def digest(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))

    turns = F.coalesce("turns", F.expr("array()"))
    return conversations.select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(_WORD))).alias("words"))


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Cut points between shards: an opening, and an id where equal conversations are cut."""
    every = max(1, paths.count() // (shards * _SAMPLED))
    rows = paths.filter(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).select(
        F.substring("path", 1, _DIGEST * _SPLITTER_TURNS).alias("path"), "conv_id").collect()
    sample = sorted((bytes(r.path), r.conv_id) for r in rows)
    cuts = []
    for k in range(1, shards):
        at = k * len(sample) // shards
        if at:
            (before, _), (path, conv_id) = sample[at - 1], sample[at]
            if before == path:
                cuts.append((path, conv_id))
            else:
                shared = _shared_turns(before, path)
                cuts.append((path[:_DIGEST * (shared + 1)], -2**63))
    return sorted(set(cuts))


def _shared_turns(a: bytes, b: bytes) -> int:
    n = 0
    while n * _DIGEST < min(len(a), len(b)) and a[n * _DIGEST:(n + 1) * _DIGEST] == b[n * _DIGEST:(n + 1) * _DIGEST]:
        n += 1
    return n


class _Node:
    """An opening whose conversations are being read."""

    __slots__ = ("digest", "words", "below", "above", "key", "conv_id", "n_convs", "n_children", "n_leaves",
                 "saved", "ids", "parts", "hasher", "children")

    def __init__(self, digest: bytes, words: int, below: bool, above: bool, key: bytes | None):
        self.digest, self.words, self.below, self.above, self.key = digest, words, below, above, key
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = 2**63 - 1, 0, 0, 0, 0
        self.ids, self.parts, self.hasher, self.children = [], 0, None, []


class ShardFold:
    """Folds the sorted conversations of one shard into nodes; keeps one node per turn of the current path open.

    ``key`` is set for nodes of the skeleton, which are handed in unfinished.
    ``rows`` holds what is finished, in the order of ``_FOUND``.
    """

    def __init__(self, shard: int, splitters: list[tuple[bytes, int]]):
        self.shard = shard
        self.below = splitters[shard - 1][0] if shard else b""
        self.above = splitters[shard][0] if shard < len(splitters) else b""
        self.open = [_Node(b"", 0, True, True, b"")]
        self.path: bytes | None = None
        self.rows: list[tuple] = []

    def add(self, conv_id: int, path: bytes, words: list[int]) -> None:
        if path != self.path:
            depth = _shared_turns(self.path or b"", path)
            self.close(depth)
            for d in range(depth, len(path) // _DIGEST):
                top, cut = self.open[-1], slice(d * _DIGEST, (d + 1) * _DIGEST)
                digest = path[cut]
                below, above = top.below and self.below[cut] == digest, top.above and self.above[cut] == digest
                key = hashlib.md5(top.key + digest).digest() if below or above else None
                self.open.append(_Node(digest, words[d], below, above, key))
            self.path = path
        end = self.open[-1]
        end.n_convs += 1
        end.conv_id = min(end.conv_id, conv_id)
        end.ids.append(str(conv_id))
        if len(end.ids) >= _IDS_AT_ONCE:
            self.hand_in_ids(end)

    def hand_in_ids(self, node: _Node) -> None:
        if node.ids:
            ids = ",".join(node.ids)
            if node.key is not None:
                self.rows.append((*[None] * 8, "ends", node.key, None, None, self.shard, node.parts, ids))
            else:
                node.hasher = node.hasher or hashlib.sha256()
                node.hasher.update(("," * (node.parts > 0) + ids).encode())
            node.parts += 1
            node.ids = []

    def close(self, depth: int) -> None:
        """Finish the open nodes below a depth; -1 finishes the root too."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            at = len(self.open)
            self.hand_in_ids(node)
            parent = self.open[-1] if self.open else None
            if parent:
                parent.n_convs += node.n_convs
                parent.conv_id = min(parent.conv_id, node.conv_id)
            if node.key is not None:
                self.rows.append((node.conv_id, at, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                                  None, "skeleton", node.key, parent and parent.key, node.words, None, None, None))
                continue
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.words
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
            self.rows += [(*child[:2], node.conv_id, *child[3:]) for child in node.children]
            row = (node.conv_id, at, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                   node.hasher.hexdigest() if node.hasher else _NO_ENDS, "node", None, parent.key,
                   None, None, None, None)
            (self.rows if parent.key is not None else parent.children).append(row)


def _fold_shards(paths: DataFrame, shards: int) -> DataFrame:
    """Finished nodes, shares of skeleton nodes and ids that end at these, told apart by ``kind``."""
    splitters = paths.sparkSession.sparkContext.broadcast(_splitters(paths, shards))

    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters.value, key) for key in zip(map(bytes, path), conv_id)], dtype="int32")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            for shard, conv_id, path, words in zip(*[batch[c].to_pylist() for c in ("shard", "conv_id", "path", "words")]):
                if at is None or at.shard != shard:
                    if at:
                        at.close(-1)
                        yield _batch(at.rows)
                    at = ShardFold(shard, splitters.value)
                at.add(conv_id, path, words)
            yield _batch(at.rows)
            at.rows = []
        if at:
            at.close(-1)
            yield _batch(at.rows)

    dealt = paths.withColumn("shard", F.pandas_udf(shard_of, "int")("path", "conv_id"))
    return (dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
            .mapInArrow(fold, _FOUND_SQL))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_FOUND)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def _hash_ends(ends: DataFrame) -> dict[bytes, str]:
    """The digest of all ids that end at each skeleton node, read in order and never held together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, hasher = None, None
        for rows in batches:
            for at, ids in zip(map(bytes, rows["key"]), rows["ids"]):
                if at == key:
                    hasher.update(b",")
                else:
                    if hasher:
                        yield pd.DataFrame({"key": [key], "sha256": [hasher.hexdigest()]})
                    key, hasher = at, hashlib.sha256()
                hasher.update(ids.encode())
        if hasher:
            yield pd.DataFrame({"key": [key], "sha256": [hasher.hexdigest()]})

    ordered = ends.select("key", "shard", "part", "ids").repartition("key").sortWithinPartitions("key", "shard", "part")
    return {bytes(r.key): r.sha256 for r in ordered.mapInPandas(run, "key binary, sha256 string").collect()}


def _finish_skeleton(found: DataFrame) -> list[tuple]:
    """The skeleton's nodes, deepest first: shares of all shards added up, then children into parents.

    There are as many nodes as the splitters have turns at most.
    """
    shares = found.filter("kind = 'skeleton'").groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    nodes = {bytes(r.key): r.asDict() for r in shares.collect()}
    ends = _hash_ends(found.filter("kind = 'ends'"))
    rows = []
    for key, node in sorted(nodes.items(), key=lambda item: -item[1]["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        parent = nodes[bytes(node["parent_key"])] if node["depth"] else None
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        node |= {"parent_conv_id": parent and parent["conv_id"], "ends_sha256": ends.get(key, _NO_ENDS)}
        rows.append((key, *[node[c] for c in NODE_COLUMNS]))
    return rows


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """Every opening that conversations have, with how many share it and what sharing it saves.

    ``conversations`` has a distinct ``conv_id`` and ``turns``, an array of
    structs with ``role`` and ``text`` (see ``gather_turns``). A null role or
    text is an empty one; null or empty ``turns`` make a conversation that ends
    at the root. Other columns are ignored, and an empty table has no nodes.

    Returns a row per node: ``conv_id`` (the smallest that starts with it),
    ``depth`` in turns, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree (words not
    read again when a shared opening is read once), and ``ends_sha256`` of the
    ids of the conversations that end there. ``shards`` is how many parts the
    conversations are sorted in, by default the session's shuffle partitions; a
    shard's share of the conversations bounds a task's memory.
    """
    spark = conversations.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(_fold_shards(materialize(_paths(conversations), "paths"), shards), "trie")
    columns = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE_COLUMNS)
    skeleton = spark.createDataFrame(_finish_skeleton(found), f"key binary, {columns}")
    parents = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    local = found.filter("kind = 'node'").join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return local.select(*NODE_COLUMNS).unionByName(skeleton.select(*NODE_COLUMNS))
