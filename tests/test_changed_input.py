"""Jobs follow their input, and reruns and small populations give right results."""

import os

from pyspark.sql import functions as F

from shopsignals import jobs
from shopsignals.functions.timeparse import parse_event_time_text
from shopsignals.operators.funnel import daily_active_users_approx
from shopsignals.plans.upsert import upsert_batches


def test_jobs_follow_an_overwritten_event_log(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "shop_events.parquet"))
    path = os.path.join(scratch, "shop_events.parquet")
    events.filter(F.crc32("user_session") % 4 == 0).write.parquet(path)
    few = jobs.complete_cases(spark, scratch).count()
    events.write.mode("overwrite").parquet(path)
    assert jobs.complete_cases(spark, scratch).count() == jobs.complete_cases(spark, sf001).count() > few


def test_a_list_of_batches_can_be_given_again(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "shop_events.parquet")).limit(400)
    halves = [events.filter(F.crc32("user_session") % 2 == k) for k in (0, 1)]
    root = os.path.join(scratch, "store")
    upsert_batches(spark, halves[:1], root)
    again = upsert_batches(spark, halves, root)
    whole = upsert_batches(spark, halves, os.path.join(scratch, "other"))
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def test_small_daily_counts_are_close(spark):
    days = spark.range(400 * 15).select(
        F.concat(F.date_add(F.lit("2015-01-01"), (F.col("id") / 15).cast("int")).cast("string"),
                 F.lit(" 10:00:00 UTC")).alias("event_time"),
        F.lit("view").alias("event_type"), F.xxhash64("id").alias("user_id"), F.col("id").cast("string").alias("user_session"))
    seen = daily_active_users_approx(days).select("active_users").distinct().collect()
    assert [r[0] for r in seen] == [15]


def test_segments_of_no_events_are_empty(spark, sf001, scratch):
    events = spark.read.parquet(os.path.join(sf001, "shop_events.parquet"))
    events.limit(0).write.parquet(os.path.join(scratch, "shop_events.parquet"))
    for job in (jobs.kmeans_fit, jobs.segment_assign, jobs.segment_share_by_week, jobs.segment_profile):
        assert job(spark, scratch).collect() == []


def test_a_time_before_a_line_break_does_not_parse(spark):
    times = spark.createDataFrame([("2019-10-01 10:00:00 UTC\n",), ("2019-10-01 10:00:00 UTC",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time_text(F.col("t"))).collect()] == [True, False]
