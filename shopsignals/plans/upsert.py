"""Keep the session feature table current by merging event batches instead of rebuilding.

The feature table is a function of two mergeable partial-aggregate tables:

* session x product x category partials (view counts, first view and action
  times, earliest time, price sum and count, first row key), and
* user x day partials (cart, remove and purchase tallies).

Each batch is reduced to the same partials, and only these are written, together
with the feature rows that the batch changes: its sessions, and the other
sessions of its users. So what a batch writes grows with the batch, not with
what has come before. Readers merge partial rows of one key (sums and
minimums) and take the newest feature row of each session.

Storage is one folder per batch and table, and from time to time a compacted one::

    <root>/<table>/v=<n>     <root>/compacted/<table>/v=<n>

A batch counts once its number is in the small ``<root>/_commits`` table, which
happens after its folders are written. One that failed before can be rerun
and overwrites them; one that counts is not applied again. ``compact`` merges
all batches so far into one folder per table, which bounds what readers have to merge. It can run at any time
and removes nothing; ``<root>/_compactions`` names the compactions that are complete.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopsignals.operators.features import (
    FEATURE_COLUMNS, features_from_parts, merge_session_product_partials,
    merge_user_day_partials, session_product_partials, sessions_from_partials,
    user_day_partials, users_from_partials,
)

TABLES = ("session_product", "user_day", "features")


class FeatureStore:
    """Partial aggregates and feature rows of all batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _numbers(self, table: str) -> list[int]:
        """The batch numbers listed in a small table of the store, in order."""
        try:
            rows = self.spark.read.schema("version int").parquet(os.path.join(self.root, table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({r.version for r in rows.collect()})

    def _note(self, table: str, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version int").coalesce(1) \
            .write.mode("append").parquet(os.path.join(self.root, table))

    def latest(self) -> int | None:
        """The newest batch that counts, or None."""
        return max(self._numbers("_commits"), default=None)

    def _path(self, table: str, version: int, *above: str) -> str:
        return os.path.join(self.root, *above, table, f"v={version:09d}")

    def _rows(self, table: str, versions: list[int]) -> DataFrame:
        """All stored rows of these batches, with their batch number ``v``; several may share a key."""
        base = max((n for n in self._numbers("_compactions") if n in versions), default=None)
        parts = [([n for n in versions if base is None or n > base], []), ([] if base is None else [base], ["compacted"])]
        found = [self.spark.read.option("basePath", os.path.join(self.root, *above, table))
                 .parquet(*[self._path(table, n, *above) for n in numbers]) for numbers, above in parts if numbers]
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def read(self, table: str, upto: int) -> DataFrame:
        """One row per key of a table, as of the committed batch ``upto``."""
        return _merged(table, self._rows(table, [n for n in self._numbers("_commits") if n <= upto]))

    def features(self) -> DataFrame:
        """The feature table after the newest batch that counts (empty before any)."""
        v = self.latest()
        if v is None:
            return self.spark.createDataFrame([], _empty_features_schema(self.spark))
        return self.read("features", v)

    def compact(self) -> None:
        """Merge everything up to the newest batch into one folder per table."""
        version = self.latest()
        if version is None or version in self._numbers("_compactions"):
            return
        for table in TABLES:
            self.read(table, version).write.mode("overwrite").parquet(self._path(table, version, "compacted"))
        self._note("_compactions", version)

    def apply_batch(self, batch: DataFrame, version: int) -> None:
        """Add ``batch`` (raw event rows) as number ``version``, unless that number counts already.

        Batches come in the order of their numbers. The batch is read twice, once for each kind of partial rows.
        """
        counted = self._numbers("_commits")
        if version not in counted:
            self._apply(batch, version, counted)

    def _apply(self, batch: DataFrame, version: int, counted: list[int]) -> None:
        session_product_partials(batch).write.mode("overwrite").parquet(self._path("session_product", version))
        user_day_partials(batch).write.mode("overwrite").parquet(self._path("user_day", version))
        # the stored partial rows name all sessions and users of the batch, and are fewer than its events
        affected = self._rows("session_product", [version]).select("user_session").distinct()
        if counted:
            touched = self._rows("user_day", [version]).select("user_id").distinct()
            of_users = self._rows("features", counted).join(touched, "user_id", "left_semi")
            affected = affected.unionByName(of_users.select("user_session")).distinct()
        everything = [*counted, version]
        # rows that share a key need no merging first: the session values are sums and minimums over them
        sessions = sessions_from_partials(_null_safe(
            self._rows("session_product", everything), affected, "user_session", "left_semi"))
        # all users: to pick those of the sessions, the session values would have to be worked out twice
        users = users_from_partials(_merged("user_day", self._rows("user_day", everything)))
        features_from_parts(sessions, users).select(*FEATURE_COLUMNS) \
            .write.mode("overwrite").parquet(self._path("features", version))
        self._note("_commits", version)


def _merged(table: str, rows: DataFrame) -> DataFrame:
    """Rows of one key made one: partial aggregates are combined, of feature rows the newest stays."""
    if table == "session_product":
        return merge_session_product_partials(rows)
    if table == "user_day":
        return merge_user_day_partials(rows)
    newest = rows.groupBy("user_session").agg(F.max_by(F.struct(*FEATURE_COLUMNS), "v").alias("row"))
    return newest.select("row.*")


def _null_safe(left: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """Semi or anti join on ``column`` in which a null key matches a null key."""
    k = keys.select(F.col(column).alias("_k"))
    return left.join(k, left[column].eqNullSafe(k["_k"]), how)


def _empty_features_schema(spark: SparkSession):
    empty = spark.createDataFrame([], "event_time string, event_type string, product_id bigint, "
                                      "category_code string, price double, user_id bigint, "
                                      "user_session string")
    return features_from_parts(sessions_from_partials(session_product_partials(empty)),
                               users_from_partials(user_day_partials(empty))).schema


def upsert_batches(spark: SparkSession, batches: list[DataFrame], root: str, first_id: int = 1) -> DataFrame:
    """Apply ``batches``, numbered from ``first_id`` on, and return the final feature table.

    Batches committed already are skipped, so a list that failed midway can be
    given again as it was. Give new batches the numbers that follow.
    """
    store = FeatureStore(spark, root)
    done = store.latest() or 0
    for number, batch in enumerate(batches, first_id):
        if number > done:
            store.apply_batch(batch, number)
    return store.features()
