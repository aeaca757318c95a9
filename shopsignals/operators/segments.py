"""Behavioural segments: population z-scores, k-means and segment naming.

* ``scaler_fit`` computes each feature's mean and population standard
  deviation in one distributed aggregate; a constant feature scales to 0.
* ``fit_kmeans`` seeds with MLlib's distributed ``KMeans`` and then runs exact
  Lloyd steps as DataFrame aggregates until the assignment is stable, so each
  centroid is the mean of its sessions and each session sits with its nearest
  centroid (ties to the lower id). Only k centroids travel to the driver.
* Cluster ids are renumbered by a fixed rule so the nudge table can rely on
  them: highest mean depth is 0 (Researcher); of the rest, higher mean cart
  churn is 2 (Bargain Hunter, ties to the lower mean price anchor); the last
  is 1 (Impulse Buyer).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shopsignals.operators.labels import SEGMENT_FEATURES
from shopsignals.sources.tables import spread_rows

CLUSTER = "psychographic_cluster"
K = 3
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300
# Unscaled features whose means per cluster decide its id.
PROFILED = ("session_depth", "cart_churn_rate", "relative_price_anchor")
# Archetype names and the nudge cluster id each maps to.
RESEARCHER, IMPULSE_BUYER, BARGAIN_HUNTER = "Researcher", "Impulse Buyer", "Bargain Hunter"
ARCHETYPE_IDS = {RESEARCHER: 0, IMPULSE_BUYER: 1, BARGAIN_HUNTER: 2}


def numeric(name: str) -> Column:
    """A segmentation feature as a double (``is_weekend``: true 1.0, false 0.0)."""
    return F.col(name).cast("double")


def z_name(feature: str) -> str:
    return f"z_{feature}"


def scaler_fit(eligible: DataFrame, features: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """One row per feature: position, name, mean and population standard deviation."""
    aggs = []
    for f in features:
        aggs += [F.avg(numeric(f)).alias(f"m{len(aggs) // 2}"),
                 F.coalesce(F.stddev_pop(numeric(f)), F.lit(0.0)).alias(f"s{len(aggs) // 2}")]
    wide = eligible.agg(*aggs)
    rows = ", ".join(f"{i}, '{f}', m{i}, s{i}" for i, f in enumerate(features))
    long = wide.selectExpr(f"stack({len(features)}, {rows}) as (position, feature, mean, std)")
    return long.select(F.col("position").cast("int"), "feature", "mean", "std")


@dataclass(frozen=True)
class Moments:
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @staticmethod
    def from_frame(moments: DataFrame) -> "Moments":
        rows = sorted(moments.collect(), key=lambda r: r["position"])
        return Moments(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                       tuple(r["std"] for r in rows))

    def z_columns(self) -> list[Column]:
        cols = []
        for f, m, s in zip(self.features, self.means, self.stds):
            if s is None or s == 0 or m is None:
                cols.append(F.lit(0.0).alias(z_name(f)))
            else:
                cols.append(((numeric(f) - F.lit(m)) / F.lit(s)).alias(z_name(f)))
        return cols


def standardize(eligible: DataFrame, moments: DataFrame | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """``user_session`` plus one ``z_<feature>`` column per feature.

    The moments (k rows) are applied as literals; ``keep`` lists extra columns
    to carry along (for example the unscaled features).
    """
    m = Moments.from_frame(moments if moments is not None else scaler_fit(eligible))
    extra = [c for c in (keep or []) if c != "user_session"]
    return eligible.select("user_session", *extra, *m.z_columns())


def _distance(features: tuple[str, ...], centroid: tuple[float, ...]) -> Column:
    total = None
    for f, c in zip(features, centroid):
        diff = F.col(z_name(f)) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(features: tuple[str, ...], centroids: dict[int, tuple[float, ...]]) -> Column:
    """struct(d, id) of the nearest centroid by squared distance; ties go to the lower id.

    Null without centroids, as an empty population has.
    """
    if not centroids:
        return F.lit(None).cast("struct<d: double, id: int>")
    return F.array_min(F.array(*[
        F.struct(_distance(features, c).alias("d"), F.lit(int(i)).alias("id"))
        for i, c in sorted(centroids.items())]))


def assign_segments(z: DataFrame, centroids: dict[int, tuple[float, ...]] | list,
                    features: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """Add the nearest centroid's id and the squared distance to it."""
    if not isinstance(centroids, dict):
        centroids = {i: tuple(c) for i, c in enumerate(centroids)}
    best = nearest(tuple(features), centroids)
    return z.withColumn("_best", best).withColumns({
        CLUSTER: F.col("_best.id").cast("int"), "distance": F.col("_best.d")}).drop("_best")


@dataclass
class KMeansFit:
    features: tuple[str, ...]
    centroids: dict[int, tuple[float, ...]]
    sizes: dict[int, int]
    wcss: dict[int, float]
    profile: dict[int, dict[str, float]]
    iterations: int


def _lloyd_stats(z: DataFrame, features: tuple[str, ...],
                 centroids: dict[int, tuple[float, ...]], raw: list[str]):
    assigned = assign_segments(z, centroids, list(features))
    aggs = [F.avg(z_name(f)).alias(z_name(f)) for f in features]
    aggs += [F.avg(numeric(c)).alias(f"raw_{c}") for c in raw]
    aggs += [F.count(F.lit(1)).alias("n"), F.sum("distance").alias("wcss")]
    return assigned.groupBy(CLUSTER).agg(*aggs).collect()


def fit_kmeans(z: DataFrame, k: int = K, seed: int = KMEANS_SEED,
               max_iter: int = KMEANS_MAX_ITER, features: list[str] = SEGMENT_FEATURES,
               raw: tuple[str, ...] = PROFILED, tol: float = 1e-9) -> KMeansFit:
    """Fit k-means on the z columns of ``z`` (which must also carry the ``raw`` columns)."""
    return _fit_each(z, [k], seed, max_iter, features, raw, tol)[0]


def _fit_each(z: DataFrame, ks, seed: int, max_iter: int, features: list[str] = SEGMENT_FEATURES,
              raw: tuple[str, ...] = PROFILED, tol: float = 1e-9) -> list[KMeansFit]:
    """A fit for each k, all on the same cached rows."""
    rows = spread_rows(z.select(*map(z_name, features), *raw)).persist()
    try:
        return [_fit(rows, k, seed, max_iter, tuple(features), raw, tol) for k in ks]
    finally:
        rows.unpersist()


def _fit(z: DataFrame, k: int, seed: int, max_iter: int, feats: tuple[str, ...],
         raw: tuple[str, ...], tol: float) -> KMeansFit:
    zcols = [z_name(f) for f in feats]
    # KMeans caches its own form of the vectors, but only if they are not cached already
    vec = VectorAssembler(inputCols=zcols, outputCol="_features").transform(z).select("_features")
    # sums vary in their last bits with the order of tasks, so centroids may never stand quite still
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features").fit(vec)
    centroids = {i: tuple(float(x) for x in c) for i, c in enumerate(model.clusterCenters())}
    iterations = 0
    while True:
        iterations += 1
        stats = _lloyd_stats(z, feats, centroids, list(raw))
        new = {r[CLUSTER]: tuple(float(r[c]) for c in zcols) for r in stats}
        moved = max((max(abs(a - b) for a, b in zip(new[i], centroids[i]))
                     for i in new), default=0.0)
        stable = set(new) == set(centroids) and moved <= tol
        centroids = new
        if stable:
            break
    return KMeansFit(
        features=feats, centroids=centroids,
        sizes={r[CLUSTER]: r["n"] for r in stats},
        wcss={r[CLUSTER]: float(r["wcss"]) for r in stats},
        profile={r[CLUSTER]: {c: r[f"raw_{c}"] for c in raw} for r in stats},
        iterations=iterations)


def archetype_order(profile: dict[int, dict[str, float]]) -> dict[int, str | None]:
    """Name clusters from their unscaled means; only exactly three clusters get names.

    Highest mean ``session_depth`` is the Researcher (tie: lower id); of the
    other two, higher mean ``cart_churn_rate`` is the Bargain Hunter (tie: lower
    mean ``relative_price_anchor``, then lower id); the last is the Impulse Buyer.
    """
    ids = sorted(profile)
    if len(ids) != 3:
        return {i: None for i in ids}
    researcher = min(ids, key=lambda i: (-profile[i]["session_depth"], i))
    rest = [i for i in ids if i != researcher]
    hunter = min(rest, key=lambda i: (-profile[i]["cart_churn_rate"],
                                      profile[i]["relative_price_anchor"], i))
    impulse = [i for i in rest if i != hunter][0]
    return {researcher: RESEARCHER, hunter: BARGAIN_HUNTER, impulse: IMPULSE_BUYER}


def renumbering(profile: dict[int, dict[str, float]]) -> dict[int, int]:
    """Old cluster id -> new id: archetype ids for three clusters, else by mean depth."""
    names = archetype_order(profile)
    if all(n is not None for n in names.values()) and names:
        return {i: ARCHETYPE_IDS[n] for i, n in names.items()}
    order = sorted(profile, key=lambda i: (-profile[i]["session_depth"], i))
    return {old: new for new, old in enumerate(order)}


def renumbered(fit: KMeansFit) -> KMeansFit:
    mapping = renumbering(fit.profile)
    return KMeansFit(fit.features, {mapping[i]: c for i, c in fit.centroids.items()},
                     {mapping[i]: v for i, v in fit.sizes.items()},
                     {mapping[i]: v for i, v in fit.wcss.items()},
                     {mapping[i]: v for i, v in fit.profile.items()}, fit.iterations)


def centroid_frame(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    """The fitted centroids as rows (one per cluster) for saving and reporting."""
    rows = [(int(i), [float(x) for x in fit.centroids[i]], int(fit.sizes[i]), float(fit.wcss[i]))
            for i in sorted(fit.centroids)]
    return spark.createDataFrame(
        rows, f"{CLUSTER} int, centroid array<double>, n_sessions bigint, wcss double")


def centroids_from_frame(frame: DataFrame) -> dict[int, tuple[float, ...]]:
    return {r[CLUSTER]: tuple(r["centroid"]) for r in frame.collect()}


def segment_profile(segmented: DataFrame, features: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """Per cluster: each unscaled feature's mean rounded half away from zero to 4 places."""
    aggs = [F.round(F.avg(numeric(f)), 4).alias(f) for f in features]
    return (segmented.groupBy(CLUSTER)
            .agg(*aggs, F.count(F.lit(1)).alias("n_sessions"))
            .orderBy(CLUSTER))


def archetypes(segmented: DataFrame) -> DataFrame:
    """Per cluster present: size, archetype name and the nudge cluster id it maps to."""
    raw = ("session_depth", "cart_churn_rate", "relative_price_anchor")
    stats = (segmented.groupBy(CLUSTER)
             .agg(F.count(F.lit(1)).alias("n_sessions"),
                  *[F.avg(numeric(c)).alias(c) for c in raw]))
    profile = {r[CLUSTER]: {c: r[c] for c in raw} for r in stats.collect()}
    names = archetype_order(profile)
    pairs = [x for i, n in names.items() if n is not None for x in (F.lit(i), F.lit(n))]
    name_of = F.element_at(F.create_map(*pairs), F.col(CLUSTER)) if pairs else F.lit(None)
    id_pairs = [x for n, i in ARCHETYPE_IDS.items() for x in (F.lit(n), F.lit(i))]
    named = stats.select(CLUSTER, "n_sessions", name_of.cast("string").alias("archetype"))
    return named.withColumn("nudge_cluster_id",
                            F.element_at(F.create_map(*id_pairs), F.col("archetype")).cast("int"))


def share_by_week(assigned: DataFrame, start: str = "session_start") -> DataFrame:
    """Weekly share of sessions per cluster (weeks start on Monday)."""
    weekly = (assigned.withColumn("week_start", F.date_trunc("week", F.col(start)).cast("date"))
              .groupBy("week_start", CLUSTER).agg(F.count(F.lit(1)).alias("n_sessions")))
    total = F.sum("n_sessions").over(Window.partitionBy("week_start"))
    return weekly.withColumn("share", F.col("n_sessions") / total)


def k_sweep(z: DataFrame, ks=range(2, 9), seed: int = KMEANS_SEED,
            max_iter: int = KMEANS_MAX_ITER) -> list[tuple[int, float, int, int]]:
    """(k, total within-cluster squared error, clusters found, Lloyd steps) for each k."""
    ks = list(ks)
    return [(k, float(sum(fit.wcss.values())), len(fit.centroids), fit.iterations)
            for k, fit in zip(ks, _fit_each(z, ks, seed, max_iter))]
