"""The audit and the revenue of experiments as plain SQL (DuckDB dialect), over the same tables."""

ASSIGNMENT_AUDIT_COUNTS_SQL = """
WITH once AS (
  SELECT assignment_id, any_value(experiment) AS experiment, any_value(arm) AS arm,
         any_value(user_session) AS user_session, any_value(converted) AS converted, count(*) AS copies
  FROM ab_assignments GROUP BY assignment_id
),
both_arms AS (
  SELECT experiment, user_session FROM once WHERE arm = 'control'
  INTERSECT
  SELECT experiment, user_session FROM once WHERE arm = 'treatment'
)
SELECT experiment,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_assignments,
       count(*) FILTER (WHERE arm IS NULL OR arm NOT IN ('control', 'treatment')) AS n_bad_arm,
       count(*) FILTER (WHERE converted IS NULL) AS n_unknown_outcome,
       count(*) FILTER (WHERE arm = 'control') AS n_control,
       count(*) FILTER (WHERE arm = 'treatment') AS n_treatment,
       (SELECT count(*) FROM both_arms b WHERE b.experiment = once.experiment) AS n_sessions_in_both_arms
FROM once GROUP BY experiment
"""

NUDGE_REVENUE_SQL = """
WITH counted AS (
  SELECT DISTINCT assignment_id, experiment, arm, user_session FROM ab_assignments
  WHERE converted IS NOT NULL AND arm IN ('control', 'treatment')
),
revenue AS (
  SELECT user_session, coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS r
  FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
),
arms AS (
  SELECT experiment,
         count(*) FILTER (WHERE arm = 'control') AS n0, count(*) FILTER (WHERE arm = 'treatment') AS n1,
         avg(r) FILTER (WHERE arm = 'control') AS m0, avg(r) FILTER (WHERE arm = 'treatment') AS m1,
         var_samp(r) FILTER (WHERE arm = 'control') AS v0, var_samp(r) FILTER (WHERE arm = 'treatment') AS v1
  FROM counted JOIN revenue USING (user_session) GROUP BY experiment
)
SELECT experiment, n0 AS control_sessions, n1 AS treatment_sessions, m0 AS control_revenue, m1 AS treatment_revenue,
       m1 - m0 AS revenue_lift,
       m1 - m0 - 1.959964 * sqrt(v0 / n0 + v1 / n1) AS ci_low,
       m1 - m0 + 1.959964 * sqrt(v0 / n0 + v1 / n1) AS ci_high,
       (m1 - m0) * n1 AS extra_revenue
FROM arms
"""
