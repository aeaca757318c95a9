"""DuckDB SQL stating what the population and label queries return, over the raw tables.

Each constant wraps the session feature SQL (``session_features.sql``) and
derives one result from it, so it can be run against the event table alone.
"""

import os

with open(os.path.join(os.path.dirname(__file__), "session_features.sql")) as _fh:
    SESSION_FEATURES_SQL = _fh.read()

_ELIGIBLE = f"""
WITH session_features AS ({SESSION_FEATURES_SQL}),
complete AS (
  SELECT * FROM session_features
  WHERE user_session IS NOT NULL AND user_id IS NOT NULL AND session_depth IS NOT NULL
    AND session_avg_hesitation_time IS NOT NULL AND return_visit_frequency IS NOT NULL
    AND hist_avg_purchase_price IS NOT NULL AND cart_churn_rate IS NOT NULL
    AND category_focus_ratio IS NOT NULL AND relative_price_anchor IS NOT NULL
    AND is_weekend IS NOT NULL AND time_of_day IS NOT NULL
),
eligible AS (
  SELECT * FROM complete
  WHERE isfinite(session_avg_hesitation_time) AND isfinite(hist_avg_purchase_price)
    AND isfinite(cart_churn_rate) AND isfinite(category_focus_ratio)
    AND isfinite(relative_price_anchor)
),
ranked AS (
  SELECT session_depth, row_number() OVER (ORDER BY session_depth) - 1 AS i,
         count(*) OVER () AS n
  FROM eligible
),
threshold AS (
  SELECT (SELECT CAST(min(session_depth) AS BIGINT) FROM ranked
          WHERE i = floor((n - 1) * 0.85 + 0.5)) AS depth_threshold,
         (SELECT CAST(count(*) AS BIGINT) FROM eligible) AS n_sessions
)"""

# Session feature rows without a null in any column.
COMPLETE_CASES_SQL = _ELIGIBLE + "\nSELECT * FROM complete"

# Complete sessions with a NaN or infinite ratio feature and the names of those columns.
NON_FINITE_SESSIONS_SQL = _ELIGIBLE + """
SELECT user_session, user_id, bad_columns FROM (
  SELECT user_session, user_id,
         list_filter([
           CASE WHEN NOT isfinite(session_avg_hesitation_time) THEN 'session_avg_hesitation_time' END,
           CASE WHEN NOT isfinite(hist_avg_purchase_price) THEN 'hist_avg_purchase_price' END,
           CASE WHEN NOT isfinite(cart_churn_rate) THEN 'cart_churn_rate' END,
           CASE WHEN NOT isfinite(category_focus_ratio) THEN 'category_focus_ratio' END,
           CASE WHEN NOT isfinite(relative_price_anchor) THEN 'relative_price_anchor' END],
           lambda x: x IS NOT NULL) AS bad_columns
  FROM complete)
WHERE len(bad_columns) > 0"""

# Exact nearest-rank 0.85 quantile of session depth over eligible sessions.
DEPTH_QUANTILE_SQL = _ELIGIBLE + "\nSELECT depth_threshold, n_sessions FROM threshold"

# Engagement label of every eligible session.
ENGAGEMENT_LABEL_SQL = _ELIGIBLE + """
SELECT e.user_session, e.session_depth,
       CAST(e.session_depth >= t.depth_threshold AS INTEGER) AS is_purchased
FROM eligible e, threshold t"""

# One-row health summary of the feature table and the labelled population.
FEATURE_SUMMARY_SQL = _ELIGIBLE + """
SELECT CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE is_weekend) AS BIGINT) AS weekend_starts,
       CAST(count(*) FILTER (WHERE time_of_day = 'late-night') AS BIGINT) AS late_night,
       CAST(count(*) FILTER (WHERE time_of_day = 'working-hours') AS BIGINT) AS working_hours,
       CAST(count(*) FILTER (WHERE time_of_day = 'evening') AS BIGINT) AS evening,
       CAST(count(*) FILTER (WHERE session_depth = 0) AS BIGINT) AS sessions_without_view,
       CAST(count(*) FILTER (WHERE session_avg_hesitation_time < 0) AS BIGINT) AS negative_hesitation,
       CAST(count(*) FILTER (WHERE isinf(cart_churn_rate) OR isinf(relative_price_anchor))
            AS BIGINT) AS infinite_ratio_rows,
       (SELECT n_sessions FROM threshold) AS eligible_sessions,
       (SELECT depth_threshold FROM threshold) AS depth_threshold,
       (SELECT CAST(count(*) AS BIGINT) FROM eligible, threshold
        WHERE session_depth >= depth_threshold) AS positive_labels
FROM session_features"""

_FEATURES = ["session_depth", "session_avg_hesitation_time", "return_visit_frequency",
             "hist_avg_purchase_price", "cart_churn_rate", "category_focus_ratio",
             "relative_price_anchor", "is_weekend"]


def _num(f: str) -> str:
    return f"CAST({f} AS DOUBLE)" if f != "is_weekend" else "CASE WHEN is_weekend THEN 1.0 ELSE 0.0 END"


# Population mean and standard deviation of the eight segmentation features.
SCALER_FIT_SQL = _ELIGIBLE + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{f}' AS feature, avg({_num(f)}) AS mean, "
    f"coalesce(stddev_pop({_num(f)}), 0.0) AS std FROM eligible"
    for i, f in enumerate(_FEATURES))

# Z-scores of the eight segmentation features (0 for a constant feature).
STANDARDIZE_SQL = _ELIGIBLE + "\nSELECT user_session, " + ", ".join(
    f"CASE WHEN stddev_pop({_num(f)}) OVER () = 0 THEN 0.0 "
    f"ELSE ({_num(f)} - avg({_num(f)}) OVER ()) / stddev_pop({_num(f)}) OVER () END AS z_{f}"
    for f in _FEATURES) + " FROM eligible"
