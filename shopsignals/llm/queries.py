"""The operators of this package applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``labels``,
``embeddings`` or ``conversations`` as ``<name>.parquet`` and returns one
table. Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import best_fit, bpe, chat, language, merkle, packing, passages, simhash, toxicity, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by their id: models never learn from them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and whether it reaches 0.7."""
    docs = _table(spark, folder, "documents")
    sample = toxicity.labelled_sample(docs, _table(spark, folder, "labels"), ~held_out())
    score = toxicity.toxicity_column(F.col("text"), toxicity.fit(sample))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, rendered for training."""
    return chat.render_conversations(_table(spark, folder, "conversations"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's hash tree compared with those of an edited copy and of the next document."""
    return merkle.compare_with_edits(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and group of near duplicates."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle=3, max_bits=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language."""
    docs = _table(spark, folder, "documents")
    network = language.fit(docs, ~held_out())
    return language.identify(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in the fewest sequences of 2048 tokens."""
    return best_fit.pack_best_fit(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near duplicates, counted and grouped."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return passages.drop_repeated_passages(_table(spark, folder, "documents"))
