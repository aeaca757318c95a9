"""Experiment contingency counts maintained from a stream of session assignments.

Assignments that cannot count (unknown conversion, other arm) are filtered
first; copies of an ``assignment_id`` are then dropped by streaming
deduplication kept in the checkpoint, however late they come. The
counts are a streaming aggregate in complete mode, and every micro-batch
overwrites the small counts table with the current totals, so a replayed
batch rewrites the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignals.operators.experiments import (
    COUNT_COLUMNS, CONTROL, TREATMENT, with_rates,
)

ASSIGNMENT_SCHEMA = ("assignment_id bigint, experiment string, arm string, "
                     "user_session string, converted boolean, assigned_at timestamp_ntz")


def start_counts_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(ASSIGNMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    counted = stream.where(F.col("converted").isNotNull() & F.col("arm").isin(CONTROL, TREATMENT))
    unique = counted.dropDuplicates(["assignment_id"])
    ctrl = F.col("arm") == F.lit(CONTROL)
    conv = F.col("converted")
    counts = unique.groupBy("experiment").agg(
        F.count_if(ctrl & conv).alias("control_converted"),
        F.count_if(ctrl & ~conv).alias("control_abandoned"),
        F.count_if(~ctrl & conv).alias("treatment_converted"),
        F.count_if(~ctrl & ~conv).alias("treatment_abandoned"))
    target = os.path.join(out_dir, "counts")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with_rates(batch).select("experiment", *COUNT_COLUMNS, "control_rate",
                                 "treatment_rate").write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "counts"))
