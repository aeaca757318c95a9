"""What an experiment's plain conversion test leaves open: can it be trusted, read early, and does it pay?

* ``assignment_audit``: repeated rows, unusable arms, unknown outcomes,
  sessions exposed to both arms, and arms of unequal size.
* ``sequential_test``: a p-value that holds however often one looks.
* ``nudge_revenue``: extra revenue per exposed session, with its confidence interval.

All are grouped aggregates that combine before the shuffle, so an experiment
with most of the rows costs no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopsignals.functions.stats import erfc
from shopsignals.functions.timeparse import week_start
from shopsignals.operators.events import PURCHASE
from shopsignals.operators.experiments import CONTROL, TREATMENT, counted_assignments

#: Normal quantile of a two-sided 95% interval.
Z_95 = 1.959964


def _arm(name: str) -> Column:
    return F.coalesce(F.col("arm") == F.lit(name), F.lit(False))


def assignment_audit(assignments: DataFrame) -> DataFrame:
    """One row per experiment with what to know before its test is believed.

    ``even_split_p`` is the chance of arms at least this uneven if sessions
    were dealt evenly: a small one means the assignment itself is faulty.
    """
    once = (assignments.groupBy("assignment_id", "experiment", "arm", "user_session",
                                F.col("converted").isNull().alias("unknown"))
            .agg(F.count(F.lit(1)).alias("copies")))
    per_session = (once.groupBy("experiment", "user_session")
                   .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("assignments"),
                        F.count_if("unknown").alias("unknown"),
                        F.count_if(_arm(CONTROL)).alias("control"),
                        F.count_if(_arm(TREATMENT)).alias("treatment")))
    both = F.col("user_session").isNotNull() & (F.col("control") > 0) & (F.col("treatment") > 0)
    total = per_session.groupBy("experiment").agg(
        F.sum("rows").alias("n_rows"), F.sum("assignments").alias("n_assignments"),
        F.sum(F.col("assignments") - F.col("control") - F.col("treatment")).alias("n_bad_arm"),
        F.sum("unknown").alias("n_unknown_outcome"), F.sum("control").alias("n_control"),
        F.sum("treatment").alias("n_treatment"), F.count_if(both).alias("n_sessions_in_both_arms"))
    gap = (F.col("n_control") - F.col("n_treatment")).cast("double")
    size = F.col("n_control") + F.col("n_treatment")
    return total.withColumn("even_split_p", erfc(F.when(size > 0, F.abs(gap) / F.sqrt(2.0 * size))))


def sequential_test(assignments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row per experiment: a test that stays valid although it is read every week.

    Each week's outcomes are judged by rates learned from earlier weeks only:
    how much likelier are they if the arms differ than if they share one rate?
    The product of these ratios exceeds 1/alpha with a chance of at most alpha
    if the nudge does nothing, whenever one stops.
    """
    counted = counted_assignments(assignments).withColumn("week_start", week_start(F.col("assigned_at")))
    weekly = counted.groupBy("experiment", "week_start").agg(
        F.count_if(~_arm(TREATMENT)).alias("n0"), F.count_if(_arm(TREATMENT)).alias("n1"),
        F.count_if(~_arm(TREATMENT) & F.col("converted")).alias("y0"),
        F.count_if(_arm(TREATMENT) & F.col("converted")).alias("y1"))
    by_week = Window.partitionBy("experiment").orderBy("week_start")
    earlier = by_week.rowsBetween(Window.unboundedPreceding, -1)

    def learned(arm: str) -> Column:
        y, n = (F.coalesce(F.sum(c + arm).over(earlier), F.lit(0)) for c in "yn")
        return (y + 0.5) / (n + 1)

    rates = weekly.withColumns({"q0": learned("0"), "q1": learned("1")}).withColumn(
        "q", (F.col("n0") * F.col("q0") + F.col("n1") * F.col("q1")) / (F.col("n0") + F.col("n1")))

    def ratio(arm: str) -> Column:
        y, n, own, shared = (F.col(c) for c in (f"y{arm}", f"n{arm}", f"q{arm}", "q"))
        return y * F.log(own / shared) + (n - y) * F.log((1 - own) / (1 - shared))

    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = rates.withColumn("evidence", F.sum(ratio("0") + ratio("1")).over(so_far))
    crossed = F.col("evidence") > F.log(F.lit(1 / alpha))
    total = judged.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_weeks"), *[F.sum(c).alias(c) for c in ("n0", "n1", "y0", "y1")],
        F.greatest(F.max("evidence"), F.lit(0.0)).alias("most"),
        F.min(F.when(crossed, F.col("week_start"))).alias("first_significant_week"))
    rate = [F.when(F.col(f"n{a}") > 0, F.col(f"y{a}") / F.col(f"n{a}")) for a in "01"]
    p = F.exp(-F.col("most"))
    return total.select("experiment", "n_weeks", (rate[1] - rate[0]).alias("lift"), p.alias("always_valid_p"),
                        (p < alpha).alias("significant"), "first_significant_week")


def nudge_revenue(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """One row per experiment: mean revenue per exposed session in both arms, and what the nudge added.

    A session's revenue is the sum of its purchase prices. Assignments whose
    session the event log doesn't know are left out: their revenue is unknown, not zero.
    """
    price = F.when(F.col("event_type") == F.lit(PURCHASE), F.col("price"))
    revenue = (events.where(F.col("user_session").isNotNull()).groupBy("user_session")
               .agg(F.coalesce(F.sum(price), F.lit(0.0)).alias("revenue")))
    exposed = counted_assignments(assignments).select("experiment", "arm", "user_session").join(revenue, "user_session")
    stats = []
    for arm in (CONTROL, TREATMENT):
        value = F.when(_arm(arm), F.col("revenue"))
        stats += [F.count(value).alias(f"{arm}_sessions"), F.avg(value).alias(f"{arm}_revenue"),
                  F.var_samp(value).alias(f"{arm}_variance")]
    lift = F.col("treatment_revenue") - F.col("control_revenue")
    # the variance of a single value is null, and so are the bounds
    error = F.sqrt(sum(F.col(f"{a}_variance") / F.when(F.col(f"{a}_sessions") > 1, F.col(f"{a}_sessions"))
                       for a in (CONTROL, TREATMENT)))
    return exposed.groupBy("experiment").agg(*stats).select(
        "experiment", "control_sessions", "treatment_sessions", "control_revenue", "treatment_revenue",
        lift.alias("revenue_lift"), (lift - Z_95 * error).alias("ci_low"), (lift + Z_95 * error).alias("ci_high"),
        (lift * F.col("treatment_sessions")).alias("extra_revenue"))
