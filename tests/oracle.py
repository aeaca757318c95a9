"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

import math
import os

import duckdb

PROJECT_TABLES = ["shop_events", "raw_csv_lines", "score_requests", "ab_assignments", "ab_tallies"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _eq(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_eq(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, tables_dir: str, key, rel=1e-9):
    """Assert the Spark rows equal the DuckDB rows as a multiset, matched by key.

    With ``key=None`` rows are matched after sorting on all columns.
    """
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    actual = [r.asDict() for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if key is None:
        def order(row):
            return tuple(repr(_norm(row[c])) for c in names)
        pairs = list(zip(sorted(actual, key=order), sorted(expected, key=order)))
        key = names
    else:
        key = [key] if isinstance(key, str) else list(key)
        if not key:
            pairs = [(actual[0], expected[0])] if actual else []
        else:
            def k(row):
                return tuple(_norm(row[c]) for c in key)
            exp = {k(r): r for r in expected}
            assert len(exp) == len(expected), "oracle key not unique"
            pairs = []
            for r in actual:
                assert k(r) in exp, ("unexpected key", k(r))
                pairs.append((r, exp[k(r)]))
    bad = []
    for a, e in pairs:
        for c in names:
            if not _eq(a[c], e[c], rel):
                bad.append((tuple(a[x] for x in key), c, a[c], e[c]))
    assert not bad, bad[:10]
