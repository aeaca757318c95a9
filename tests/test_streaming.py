import datetime as dt
import glob
import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shopsignals.operators.features import session_features, sessions_from_partials
from shopsignals.plans import upsert
from shopsignals.plans.upsert import FeatureStore, upsert_batches
from shopsignals.streaming.features import read_features, start_feature_stream
from tests.helpers import assert_same_rows, events_df
from tests.test_features import EDGES


def _write(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_upsert_equals_rebuild_after_every_batch(spark, scratch):
    # rows split out of order, so late rows and user-level changes cross batches
    order = [14, 3, 0, 9, 12, 1, 7, 10, 2, 13, 4, 8, 5, 11, 6]
    parts = [order[:4], order[4:9], order[9:]]
    store = FeatureStore(spark, os.path.join(scratch, "store"))
    seen = []
    for version, idx in enumerate(parts, start=1):
        seen += [EDGES[i] for i in idx]
        store.apply_batch(events_df(spark, [EDGES[i] for i in idx]), version)
        assert_same_rows(store.features().collect(),
                         session_features(events_df(spark, seen)).collect(), "user_session")
    # rerunning the last batch does not double count
    store.apply_batch(events_df(spark, [EDGES[i] for i in parts[-1]]), len(parts))
    assert_same_rows(store.features().collect(),
                     session_features(events_df(spark, EDGES)).collect(), "user_session")
    # state keys stay unique, null keys included
    v = store.latest()
    for part, keys in (("session_product", ["user_session", "product_id", "category_code"]),
                       ("user_day", ["user_id", "day"])):
        state = store.read(part, v)
        assert state.count() == state.select(*keys).distinct().count(), part


def _rows_written(root, version):
    return sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{root}/*/v={version:09d}/*.parquet"))


def test_a_small_batch_writes_little_and_compaction_changes_nothing(spark, sf001, scratch):
    from shopsignals.sources import read_table
    ev = read_table(spark, sf001, "shop_events")
    one = ev.where("user_session is not null and user_id is not null").orderBy("event_time", "user_session").limit(1)
    store = FeatureStore(spark, scratch)
    store.apply_batch(ev, 1)
    user = one.first().user_id
    sessions = session_features(ev).where(F.col("user_id") == user).count()
    store.apply_batch(one, 2)
    # its own two partial rows, and the sessions of its user
    assert _rows_written(scratch, 2) <= 3 + sessions < _rows_written(scratch, 1) / 10
    store.compact()
    want = session_features(ev.unionByName(one))
    assert_same_rows(store.features().collect(), want.collect(), "user_session", rel=1e-9)
    store.apply_batch(one, 3)
    want = session_features(ev.unionByName(one).unionByName(one))
    assert_same_rows(store.features().collect(), want.collect(), "user_session", rel=1e-9)


def test_a_batch_that_failed_half_way_is_rerun(spark, scratch, monkeypatch):
    store = FeatureStore(spark, scratch)
    store.apply_batch(events_df(spark, EDGES[:8]), 1)
    with monkeypatch.context() as m:
        m.setattr(store, "_note", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.apply_batch(events_df(spark, EDGES[8:]), 2)
    assert_same_rows(store.features().collect(), session_features(events_df(spark, EDGES[:8])).collect(), "user_session")
    store.apply_batch(events_df(spark, EDGES[8:]), 2)
    assert_same_rows(store.features().collect(), session_features(events_df(spark, EDGES)).collect(), "user_session")


def test_a_batch_works_out_the_session_values_once(spark, scratch, monkeypatch):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def noted(user):
        worked_out.add(1)
        return user

    monkeypatch.setattr(upsert, "sessions_from_partials",
                        lambda rows: sessions_from_partials(rows).withColumn("user_id", noted("user_id")))
    store = FeatureStore(spark, scratch)
    store.apply_batch(events_df(spark, EDGES), 1)
    assert worked_out.value == store.features().count()


def test_upsert_batches_on_real_rows(spark, sf001, scratch):
    from shopsignals.sources import read_table
    ev = read_table(spark, sf001, "shop_events")
    batches = ev.randomSplit([0.5, 0.3, 0.2], seed=7)
    got = upsert_batches(spark, batches, os.path.join(scratch, "store"))
    assert_same_rows(got.collect(), session_features(ev).collect(), "user_session", rel=1e-9)


def test_feature_stream_with_restart(spark, scratch):
    src = os.path.join(scratch, "src")
    store = os.path.join(scratch, "store")
    ckpt = os.path.join(scratch, "ckpt")
    chunks = [EDGES[:5], EDGES[5:10], EDGES[10:]]
    for i, rows in enumerate(chunks[:2]):
        _write(events_df(spark, rows), os.path.join(src, f"c{i}"))
    start_feature_stream(spark, os.path.join(src, "*"), store, ckpt,
                         max_files_per_trigger=1).awaitTermination()
    _write(events_df(spark, chunks[2]), os.path.join(src, "c2"))
    start_feature_stream(spark, os.path.join(src, "*"), store, ckpt,
                         max_files_per_trigger=1).awaitTermination()
    assert_same_rows(read_features(spark, store).collect(),
                     session_features(events_df(spark, EDGES)).collect(), "user_session")


REQ_SCHEMA = "request_id long, received_at timestamp_ntz, user_session string, body string"


def _request_rows(n=40):
    # Request bodies made up for the test.
    rnd = random.Random(1)
    t0 = dt.datetime(2019, 10, 1)
    rows = []
    for i in range(n):
        body = {"session_avg_hesitation_time": rnd.random() * 50, "return_visit_frequency": 1,
                "hist_avg_purchase_price": rnd.random() * 90, "cart_churn_rate": 0.0,
                "category_focus_ratio": rnd.random(), "relative_price_anchor": 1.0,
                "is_weekend": i % 2, "psychographic_cluster": i % 4}
        if i % 7 == 0:
            body.pop("cart_churn_rate")
        rows.append((i, t0 + dt.timedelta(minutes=i), f"s{i}", json.dumps(body)))
    return rows
