"""Session features maintained from the event log read as a stream.

Every micro-batch goes to a ``FeatureStore`` as batch ``batch_id + 1``, which
writes its partial aggregates and the feature rows that it changes. No row is dropped
for lateness: the state is keyed, not windowed, so a row that arrives days
late updates its session like any other. A batch that is replayed after it
counted is not applied again, so restarts neither lose nor double count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopsignals.plans.upsert import FeatureStore

EVENT_SCHEMA = ("event_time string, event_type string, product_id bigint, category_id bigint, "
                "category_code string, brand string, price double, user_id bigint, "
                "user_session string")


def start_feature_stream(spark: SparkSession, source_dir: str, store_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    store = FeatureStore(spark, store_dir)
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.apply_batch(batch, batch_id + 1)

    writer = events.writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_features(spark: SparkSession, store_dir: str) -> DataFrame:
    return FeatureStore(spark, store_dir).features()
