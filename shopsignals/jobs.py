"""Named jobs over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns a DataFrame. Jobs that
write (feature tables, segments, models, decisions) put their outputs in a
fresh folder under the session's shared checkpoint directory. Artefacts that
later jobs build on (the feature table, the segmentation, the trained model)
are built once per tables folder and Spark application and then reused.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopsignals.operators import (
    decisions as dec, events as ev_ops, experiment_value as value, experiments as exp,
    features as feat, funnel, labels, propensity as prop, quality, segments as seg, serving_skew,
)
from shopsignals.plans import (
    feature_table, ingest, scoring, segmentation, training, weekly_segments,
)
from shopsignals.session import work_dir
from shopsignals.sources import csv_lines
from shopsignals.sources.tables import read_table, table_version, write_table

# Boosting settings used by the jobs (the library defaults).
JOB_MODEL_PARAMS = dict(prop.DEFAULT_PARAMS)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


# ------------------------------------------------------------------ shared artefacts


@dataclass
class _Artefacts:
    root: str
    lock: threading.Lock = field(default_factory=threading.Lock)
    features_path: str | None = None
    at_cart_path: str | None = None
    segments_dir: str | None = None
    model_dir: str | None = None
    model: object = None


_ARTEFACTS: dict[tuple[str, str, str], _Artefacts] = {}
_GUARD = threading.Lock()


def _artefacts(spark: SparkSession, root: str) -> _Artefacts:
    """What was built from the event log as it is now; a changed log starts anew."""
    key = (spark.sparkContext.applicationId, root, table_version(spark, root, "shop_events"))
    with _GUARD:
        if key not in _ARTEFACTS:
            _ARTEFACTS[key] = _Artefacts(work_dir(spark, "artefacts"))
        return _ARTEFACTS[key]


def _feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The shared feature table with its ``session_start`` column, built once."""
    a = _artefacts(spark, root)
    with a.lock:
        if a.features_path is None:
            path = os.path.join(a.root, "session_features")
            write_table(feat.session_feature_table(_events(spark, root), keep_start=True), path)
            a.features_path = path
    return spark.read.parquet(a.features_path)


def _features(spark: SparkSession, root: str) -> DataFrame:
    return _feature_table(spark, root).select(*feat.FEATURE_COLUMNS)


def _at_cart(spark: SparkSession, root: str) -> DataFrame:
    a = _artefacts(spark, root)
    with a.lock:
        if a.at_cart_path is None:
            out = os.path.join(a.root, "at_cart")
            feature_table.build_features_at_cart(_events(spark, root), out)
            a.at_cart_path = os.path.join(out, "features")
    return spark.read.parquet(a.at_cart_path)


def _eligible(spark: SparkSession, root: str) -> DataFrame:
    return labels.eligible_sessions(_features(spark, root))


def _segments_dir(spark: SparkSession, root: str) -> str:
    features = _features(spark, root)
    a = _artefacts(spark, root)
    with a.lock:
        if a.segments_dir is None:
            out = os.path.join(a.root, "segmentation")
            segmentation.segment_sessions(features, out)
            a.segments_dir = out
    return a.segments_dir


def _segmented(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(_segments_dir(spark, root), "segments"))


def _model_dir(spark: SparkSession, root: str) -> str:
    segmented = _segmented(spark, root)
    a = _artefacts(spark, root)
    with a.lock:
        if a.model_dir is None:
            out = os.path.join(a.root, "propensity")
            a.model, _ = training.train_model(segmented, out, JOB_MODEL_PARAMS)
            a.model_dir = out
    return a.model_dir


def _centroids(spark: SparkSession, root: str) -> dict:
    return seg.centroids_from_frame(
        spark.read.parquet(os.path.join(_segments_dir(spark, root), "centroids")))


def _z(spark: SparkSession, root: str, keep: list[str] | None = None,
       table: DataFrame | None = None) -> DataFrame:
    eligible = labels.eligible_sessions(_features(spark, root) if table is None else table)
    return seg.standardize(eligible, seg.scaler_fit(eligible), keep=keep)


# ------------------------------------------------------------------ events and features


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its time text parsed to a timestamp (null when unreadable)."""
    return ev_ops.parse_event_time(_events(spark, root))


def filter_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the default types view, cart and purchase, matched exactly."""
    return ev_ops.filter_events(_events(spark, root))


def user_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user over the whole log: active days, carts, removes, mean purchase price, churn."""
    return feat.user_stats(_events(spark, root))


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per session: first-row user, view count, start time and mean price."""
    return feat.session_stats(_events(spark, root))


def first_touches(spark: SparkSession, root: str) -> DataFrame:
    """Per session and product: first view and first cart-or-purchase times."""
    return feat.first_touches(_events(spark, root))


def hesitation(spark: SparkSession, root: str) -> DataFrame:
    """Per session: mean whole seconds from first view to first action."""
    return feat.hesitation(_events(spark, root))


def category_views(spark: SparkSession, root: str) -> DataFrame:
    """View rows per session and category code."""
    return feat.category_views(_events(spark, root))


def category_focus(spark: SparkSession, root: str) -> DataFrame:
    """Per session with views: share of views in its most viewed category."""
    return feat.category_focus(_events(spark, root))


def price_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Per session: mean price relative to the user's mean purchase price."""
    return feat.price_anchor(_events(spark, root))


def session_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per session: start, weekend flag and part of day."""
    return feat.session_calendar(_events(spark, root))


def session_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the session feature table from the event log, write it and read it back."""
    out = os.path.join(work_dir(spark, "session_features"), "features")
    return feature_table.build_feature_table(_events(spark, root), out)


def parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table twice to one folder (overwrite) and read it back."""
    features = _features(spark, root)
    out = os.path.join(work_dir(spark, "roundtrip"), "features")
    write_table(features, out)
    write_table(features, out)
    return spark.read.parquet(out)


def session_user_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose rows carry several user ids or a null one."""
    return quality.session_user_conflicts(_events(spark, root))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row validation summary of the raw event log."""
    return quality.event_quality_report(_events(spark, root))


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per date: events per type, sessions per stage and purchase revenue."""
    return funnel.daily_funnel(_events(spark, root))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per date: approximate distinct users and sessions, exact row count."""
    return funnel.daily_active_users_approx(_events(spark, root))


def category_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Carting, buying and abandoning sessions per category code."""
    return funnel.category_abandonment(_events(spark, root))


# ------------------------------------------------------------------ population and labels


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows without nulls (the segmentation and training population)."""
    return labels.complete_cases(_features(spark, root))


def non_finite_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Complete sessions with a NaN or infinite ratio feature."""
    return labels.non_finite_sessions(labels.complete_cases(_features(spark, root)))


def depth_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank 0.85 quantile of session depth over eligible sessions."""
    return labels.depth_quantile(_eligible(spark, root))


def depth_quantile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 0.85 depth quantile with a bounded rank error."""
    return labels.depth_quantile_approx(_eligible(spark, root))


def engagement_label(spark: SparkSession, root: str) -> DataFrame:
    """Eligible sessions with the engagement label."""
    eligible = _eligible(spark, root)
    labelled = labels.engagement_label(eligible, labels.depth_quantile(eligible))
    return labelled.select("user_session", "session_depth", labels.LABEL)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Eligible labelled sessions split 80/20 with exact class quotas."""
    eligible = _eligible(spark, root)
    labelled = labels.engagement_label(eligible, labels.depth_quantile(eligible))
    split = labels.stratified_split(labelled.select("user_session", labels.LABEL))
    return split.select("user_session", labels.LABEL, "split")


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row health summary of the feature table and of the labelled population."""
    features = _features(spark, root)
    inf = float("inf")
    is_inf = (F.abs(F.col("cart_churn_rate")) == F.lit(inf)) | \
             (F.abs(F.col("relative_price_anchor")) == F.lit(inf))
    tod = F.col("time_of_day")
    overall = features.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_weekend")).alias("weekend_starts"),
        F.count_if(tod == feat.LATE_NIGHT).alias("late_night"),
        F.count_if(tod == feat.WORKING_HOURS).alias("working_hours"),
        F.count_if(tod == feat.EVENING).alias("evening"),
        F.count_if(F.col("session_depth") == 0).alias("sessions_without_view"),
        F.count_if(F.col("session_avg_hesitation_time") < 0).alias("negative_hesitation"),
        F.count_if(is_inf).alias("infinite_ratio_rows"))
    eligible = labels.eligible_sessions(features)
    thr = labels.depth_quantile(eligible)
    labelled = labels.engagement_label(eligible, thr)
    pop = labelled.agg(F.count(F.lit(1)).alias("eligible_sessions"),
                       F.coalesce(F.sum(labels.LABEL), F.lit(0)).cast("bigint")
                       .alias("positive_labels"))
    return overall.select(
        "sessions", "weekend_starts", "late_night", "working_hours", "evening",
        "sessions_without_view", "negative_hesitation", "infinite_ratio_rows",
        pop.select("eligible_sessions").scalar().alias("eligible_sessions"),
        thr.select("depth_threshold").scalar().alias("depth_threshold"),
        pop.select("positive_labels").scalar().alias("positive_labels"))


def features_at_cart(spark: SparkSession, root: str) -> DataFrame:
    """Per session with a cart: its features as known at the first cart, and whether it then bought."""
    return _at_cart(spark, root)


# ------------------------------------------------------------------ segmentation


def scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """The saved scaler moments of the segmentation."""
    return spark.read.parquet(os.path.join(_segments_dir(spark, root), "scaler"))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Population z-scores of the eight segmentation features."""
    return _z(spark, root)


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted, renumbered centroids of the segmentation with sizes and squared errors."""
    return spark.read.parquet(os.path.join(_segments_dir(spark, root), "centroids"))


def segment_assign(spark: SparkSession, root: str) -> DataFrame:
    """Eligible sessions assigned to the nearest of the fitted centroids."""
    assigned = seg.assign_segments(_z(spark, root), _centroids(spark, root))
    return assigned.select("user_session", seg.CLUSTER, "distance")


def segment_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Eligible sessions with their segment (fitting the segmentation on first use)."""
    return _segmented(spark, root)


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: rounded means of the unscaled features, ordered by id."""
    return seg.segment_profile(_segmented(spark, root))


def archetypes(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: size, archetype name and nudge cluster id."""
    return seg.archetypes(_segmented(spark, root))


def segment_share_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly segment shares of eligible sessions under the fitted centroids."""
    table = labels.eligible_sessions(_feature_table(spark, root))
    z = seg.standardize(table, spark.read.parquet(
        os.path.join(_segments_dir(spark, root), "scaler")), keep=["session_start"])
    assigned = seg.assign_segments(z, _centroids(spark, root))
    return seg.share_by_week(assigned).select("week_start", seg.CLUSTER, "n_sessions", "share")


def segments_weekly_refit(spark: SparkSession, root: str) -> DataFrame:
    """Per week and segment: centroids refitted from those of the week before, and how far they moved."""
    z = _z(spark, root, keep=["session_start"], table=_feature_table(spark, root))
    return weekly_segments.refit_weekly(z, _centroids(spark, root), work_dir(spark, "weekly_segments"))


def kmeans_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster squared error of k-means for k = 2..8 (the elbow check for k = 3).

    ``relative_drop`` is the share of the previous k's error removed by one more cluster.
    """
    z = _z(spark, root, keep=["session_depth", "cart_churn_rate", "relative_price_anchor"])
    rows = seg.k_sweep(z)
    out, prev = [], None
    for k, wcss, clusters, steps in rows:
        drop = (prev - wcss) / prev if prev else None
        out.append((k, wcss, drop, clusters, steps))
        prev = wcss
    return spark.createDataFrame(
        out, "k int, wcss double, relative_drop double, clusters int, lloyd_steps int")


# ------------------------------------------------------------------ propensity


def _stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    eligible = _eligible(spark, root)
    labelled = labels.engagement_label(eligible, labels.depth_quantile(eligible))
    return labelled.select(F.col("category_focus_ratio").alias("score"),
                           F.col(labels.LABEL).alias("label"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC-AUC of the category focus ratio against the engagement label (a fixed stand-in score)."""
    return prop.roc_auc(_stand_in_scores(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and accuracy of the stand-in score."""
    return prop.classification_metrics(_stand_in_scores(spark, root))


def train_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the trained propensity model on its test split."""
    return prop.load_metrics(spark, _model_dir(spark, root))


def train_purchase_model(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of a model trained on real purchases after a cart, from what was known at the cart."""
    return training.train_purchase_model(_at_cart(spark, root), work_dir(spark, "purchase_model"),
                                         JOB_MODEL_PARAMS)


def propensity_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per model input: its importance in the trained boosted trees."""
    _model_dir(spark, root)
    model = _artefacts(spark, root).model
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray().tolist()
    rows = [(i, f, float(v), int(gbt.getNumTrees)) for i, (f, v) in
            enumerate(zip(prop.MODEL_FEATURES, imp))]
    return spark.createDataFrame(rows, "position int, feature string, importance double, "
                                       "n_trees int")


def propensity_predict(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 probability and predicted class of every segmented session."""
    _model_dir(spark, root)
    model = _artefacts(spark, root).model
    scored = prop.predict_propensity(model, _segmented(spark, root))
    return scored.select("user_session", prop.PROBABILITY, "predicted_class")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Score segmented sessions with the trained model and with a freshly loaded copy."""
    model_dir = _model_dir(spark, root)
    in_memory = _artefacts(spark, root).model
    loaded = prop.load_model(model_dir)
    segmented = _segmented(spark, root)
    a = prop.predict_propensity(in_memory, segmented) \
        .select("user_session", F.col(prop.PROBABILITY).alias("probability_saved"))
    b = prop.predict_propensity(loaded, segmented) \
        .select("user_session", F.col(prop.PROBABILITY).alias("probability_loaded"))
    return a.join(b, "user_session")


# ------------------------------------------------------------------ requests and nudges


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per request id: validity, named errors and typed fields."""
    return dec.validate_requests(_requests(spark, root))


def abandonment_flag(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with a stand-in probability and the abandonment flag."""
    flagged = dec.abandonment_flag(_requests(spark, root))
    return flagged.select("request_id", "purchase_probability", "predicted_abandonment")


def route_nudges(spark: SparkSession, root: str) -> DataFrame:
    """Flagged requests with the chosen nudge."""
    return dec.route_nudges(dec.abandonment_flag(_requests(spark, root)))


def nudge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Decided requests per segment and nudge, with shares."""
    return dec.nudge_summary(dec.route_nudges(dec.abandonment_flag(_requests(spark, root))))


def decide_requests(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for valid requests with the trained model; rejects are written beside them."""
    model_dir = _model_dir(spark, root)
    out = work_dir(spark, "decide_requests")
    return scoring.decide_requests(_requests(spark, root), model_dir, out)


def decide_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for every eligible session with the saved artefacts."""
    model_dir = _model_dir(spark, root)
    out = work_dir(spark, "decide_sessions")
    decided = scoring.decide_sessions(_events(spark, root), _segments_dir(spark, root),
                                      model_dir, out)
    return decided.select("user_session", *scoring.DECISION_COLUMNS)


def serving_feature_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: its mean in valid requests and in the feature table, and how far they are apart."""
    return serving_skew.serving_feature_skew(_requests(spark, root), _features(spark, root))


# ------------------------------------------------------------------ experiments


def _assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ab_assignments")


def ab_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: the 2x2 table of counted assignments and rates."""
    return exp.contingency(_assignments(spark, root))


def ab_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: Yates chi-square, p-value, dof and expected counts."""
    return exp.chi_square(_assignments(spark, root))


def ab_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: lift, p-value and significance at alpha 0.05."""
    return exp.verdict(_assignments(spark, root))


def ab_test_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: counts, rates, lift and the Yates test."""
    return exp.ab_test(_assignments(spark, root))


def ab_test_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Each hand-entered tally evaluated, impossible ones marked invalid."""
    return exp.test_tallies(read_table(spark, root, "ab_tallies"))


def ab_test_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """A/B test per experiment and part of day of the exposed session."""
    calendar = feat.session_calendar(_events(spark, root))
    return exp.test_by_time_of_day(_assignments(spark, root), calendar)


def ab_test_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """A/B test per experiment and behavioural segment of the exposed session."""
    return exp.test_by_segment(_assignments(spark, root), _segmented(spark, root))


def ab_cumulative_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and week: cumulative counts and test up to the week's end."""
    return exp.cumulative_by_week(_assignments(spark, root))


def ab_assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: repeated rows, bad arms, unknown outcomes, sessions in both arms, uneven arms."""
    return value.assignment_audit(_assignments(spark, root))


def ab_sequential_test(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: a test that stays valid although it is read every week."""
    return value.sequential_test(_assignments(spark, root))


def nudge_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: extra revenue per exposed session, with a 95% interval, and in total."""
    return value.nudge_revenue(_assignments(spark, root), _events(spark, root))


# ------------------------------------------------------------------ CSV ingest


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_csv_lines")


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Accepted CSV lines as typed event rows."""
    return csv_lines.csv_scan(_lines(spark, root))


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank CSV data lines that cannot be read as events."""
    return csv_lines.csv_rejects(_lines(spark, root))


def csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Convert the raw CSV lines (Parquet per file, quarantine) and return the file report."""
    return ingest.csv_to_parquet(_lines(spark, root), work_dir(spark, "csv_to_parquet"))


def session_features_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Feature table built from the converted CSV lines."""
    return ingest.session_features_from_csv(_lines(spark, root), work_dir(spark, "csv_features"))


# ------------------------------------------------------------------ artefacts for other jobs


def trained_model_dir(spark: SparkSession, root: str) -> str:
    """Folder of the propensity model trained on this tables folder (trained on first use)."""
    return _model_dir(spark, root)


def segmentation_dir(spark: SparkSession, root: str) -> str:
    """Folder of the segmentation artefacts of this tables folder (built on first use)."""
    return _segments_dir(spark, root)
