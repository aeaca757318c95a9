"""Logged conversations: keep the longest snapshots and render them, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsignals.llm.storage import materialize


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of conversations that no other one continues: ``conv_id``, ``n_turns``, ``copies``.

    A log that saves a conversation after every turn holds each of its
    beginnings. Every turn is hashed with its place, and the running exclusive
    or of these hashes names the conversation so far. A conversation is dropped
    if its whole name is that of a longer one's beginning. Of equal
    conversations the smallest conv_id stays, and ``copies`` counts them.
    Only hashes are shuffled, and equal beginnings are merged before that.
    """
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = said.select("conv_id", "a", "b", "turn", F.row_number().over(order).alias("k"),
                         F.lead(F.lit(True)).over(order).isNull().alias("ends"))
    so_far = Window.partitionBy("conv_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = materialize(placed.select("conv_id", "k", "ends", *(
        F.bit_xor(F.xxhash64("k", c)).over(so_far).alias(c) for c in "ab")), "conversation-names")
    beginnings = names.filter("not ends").select("k", "a", "b").distinct()
    whole = names.filter("ends").groupBy("k", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    return whole.join(beginnings, ["k", "a", "b"], "left_anti").select("conv_id", F.col("k").alias("n_turns"), "copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation for training.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``n_turns``, ``copies`` (equal conversations in the log) and
    ``rendered``: per turn ``<|role|>``, the text and ``<|end|>``, each on its
    own line. Turns go by number; equal rows count once, and turns that share
    a number are ordered by their hash. A null text is empty and a null role
    ``unknown``. Rows without conv_id belong to no conversation and are left out.
    """
    kept = materialize(maximal_conversations(turns), "maximal-conversations")
    said = turns.join(kept.select("conv_id"), "conv_id", "left_semi").select("conv_id", F.struct(
        "turn", F.xxhash64("role", "text").alias("a"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_set("said")).alias("said"))
    rendered = F.array_join(F.transform("said", lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
    return whole.join(kept, "conv_id").select("conv_id", "n_turns", "copies", rendered.alias("rendered"))
