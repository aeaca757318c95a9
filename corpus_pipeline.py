"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm import lines, packing, passages, simhash, toxicity
from shopsignals.llm.queries import held_out
from shopsignals.llm.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with a toxicity score below 0.7."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, ~held_out()))
    return docs.filter(toxicity.toxicity_column(F.col("text"), model) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each line kept where it comes first."""
    return lines.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, simhash.simhash_groups(docs, shingle=3, max_bits=3))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each passage kept where it comes first."""
    return passages.drop_repeated_passages(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, with the sequence of 4096 and the place there of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each reading what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
