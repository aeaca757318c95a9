"""Decide nudges for scoring requests as they arrive.

The model is loaded once, before the stream starts; a missing model fails
there. Redelivered requests are dropped by ``request_id`` with streaming
deduplication whose state lives in the checkpoint, so a restart keeps it.
Every id ever seen is remembered, which is exact however late a copy arrives
(use the RocksDB state store for large states). Each micro-batch is written to
its own ``batch=<id>`` folder in overwrite mode, so a batch replayed after a
failure replaces its earlier output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignals.operators.decisions import rejected_requests, valid_requests, validate_requests
from shopsignals.operators.propensity import load_model
from shopsignals.plans.scoring import decide_valid

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, user_session string, body string"


def start_decision_stream(spark: SparkSession, source_dir: str, model_dir: str, out_dir: str,
                          checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
                          ) -> StreamingQuery:
    """Start the stream over Parquet request files landing in ``source_dir``.

    Decisions go to ``out_dir/decisions`` and rejects (with their error lists)
    to ``out_dir/rejects``, one ``batch=<id>`` folder per micro-batch.
    """
    model = load_model(model_dir)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source_dir).dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch).persist()
        try:
            decide_valid(model, valid_requests(validated)).write.mode("overwrite").parquet(
                os.path.join(out_dir, "decisions", f"batch={batch_id}"))
            rejected_requests(validated).write.mode("overwrite").parquet(
                os.path.join(out_dir, "rejects", f"batch={batch_id}"))
        finally:
            validated.unpersist()

    writer = requests.writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "decisions")).drop("batch")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "rejects")).drop("batch")
