"""The fused feature plan against a plain-Python statement of the feature rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings, strategies as st

from shopsignals.operators.features import FEATURE_COLUMNS, session_features
from tests.helpers import assert_same_rows, events_df

BASE = dt.datetime(2019, 10, 3, 5, 0, 0)


def _parse(text):
    if text is None or text == "bad":
        return None
    return BASE + dt.timedelta(seconds=int(text))


def _ratio(n, d):
    if d == 0:
        return 0.0 if n == 0 else math.copysign(math.inf, n)
    return n / d


def brute_features(rows):
    """rows: (time text, type, product, category, price, user, session)."""
    parsed = [(_parse(t), e, p, c, pr, u, s) for (t, e, p, c, pr, u, s) in rows]
    users = {}
    for t, e, p, c, pr, u, s in parsed:
        if u is None:
            continue
        d = users.setdefault(u, {"days": set(), "carts": 0, "removes": 0, "buys": []})
        d["days"].add(t.date() if t else "null")
        d["carts"] += e == "cart"
        d["removes"] += e == "remove_from_cart"
        if e == "purchase":
            d["buys"].append(pr)
    out = {}
    for s in {r[6] for r in parsed}:
        mine = [r for r in parsed if r[6] == s]
        key = sorted(mine, key=lambda r: ((r[0] is not None, r[0]), (r[5] is not None, r[5])))[0]
        user = key[5]
        depth = sum(r[1] == "view" for r in mine)
        times = [r[0] for r in mine if r[0] is not None]
        start = min(times) if times else None
        avg_price = sum(r[4] for r in mine) / len(mine)
        hes, focus = 0.0, 0.0
        if s is not None:
            prods = {}
            for t, e, p, c, pr, u, _ in mine:
                if e in ("view", "cart", "purchase"):
                    fv, fa = prods.get(p, (None, None))
                    if e == "view" and t is not None:
                        fv = t if fv is None else min(fv, t)
                    if e in ("cart", "purchase") and t is not None:
                        fa = t if fa is None else min(fa, t)
                    prods[p] = (fv, fa)
            diffs = [int((fa - fv).total_seconds()) for fv, fa in prods.values()
                     if fv is not None and fa is not None]
            hes = sum(diffs) / len(diffs) if diffs else 0.0
            cats = {}
            for r in mine:
                if r[1] == "view":
                    cats[r[3]] = cats.get(r[3], 0) + 1
            focus = _ratio(max(cats.values()), depth) if cats else 0.0
        u = users.get(user)
        visits = len(u["days"]) if u else 1
        hist = (sum(u["buys"]) / len(u["buys"])) if u and u["buys"] else None
        churn = _ratio(u["removes"], u["carts"]) if u else 0.0
        anchor = 0.0 if hist is None else _ratio(avg_price, hist)
        out[s] = {
            "user_session": s, "user_id": user, "session_depth": depth,
            "session_avg_hesitation_time": hes, "return_visit_frequency": visits,
            "hist_avg_purchase_price": hist if hist is not None else 0.0,
            "cart_churn_rate": churn, "category_focus_ratio": focus,
            "relative_price_anchor": anchor,
            "is_weekend": None if start is None else start.weekday() >= 5,
            "time_of_day": "evening" if start is None else
            ("late-night" if start.hour < 7 else "working-hours" if start.hour < 18 else "evening"),
        }
    return list(out.values())


row = st.tuples(
    st.one_of(st.none(), st.just("bad"), st.integers(0, 4 * 86400).map(str)),
    st.sampled_from(["view", "view", "cart", "purchase", "remove_from_cart", "VIEW"]),
    st.integers(1, 4),
    st.sampled_from(["a", "b", None]),
    st.sampled_from([0.0, 1.5, 10.0, 99.99]),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["s1", "s2", "s3", None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_features_match_brute_force(spark, rows):
    texts = [(None if t is None else t if t == "bad" else
              (BASE + dt.timedelta(seconds=int(t))).strftime("%Y-%m-%d %H:%M:%S UTC"),
              e, p, c, pr, u, s) for (t, e, p, c, pr, u, s) in rows]
    got = session_features(events_df(spark, texts)).collect()
    want = brute_features(rows)
    assert [c for c in got[0].asDict()] == FEATURE_COLUMNS
    assert_same_rows(got, want, "user_session", rel=1e-9)
