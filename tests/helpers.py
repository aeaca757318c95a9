"""Small helpers for building test inputs and comparing results."""

import math

from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])


def events_df(spark, rows):
    """rows: (event_time, event_type, product_id, category_code, price, user_id, user_session)."""
    full = [(t, e, p, 100, c, "b", float(pr) if pr is not None else None, u, s)
            for (t, e, p, c, pr, u, s) in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_by_key(rows, key):
    out = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        k = tuple(d[c] for c in key) if isinstance(key, (list, tuple)) else d[key]
        out[k] = d
    return out


def assert_same_rows(actual, expected, key, rel=1e-9):
    a = rows_by_key(actual, key)
    e = rows_by_key(expected, key)
    assert set(a) == set(e), (sorted(map(str, set(a) ^ set(e))))[:10]
    for k, row in e.items():
        got = a[k]
        for col, val in row.items():
            assert close(got[col], val, rel=rel), (k, col, got[col], val)
