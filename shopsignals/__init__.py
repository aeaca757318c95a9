"""Clickstream behaviour analytics on Spark.

Turns raw shop event logs into per-session behavioural features, segments
sessions with k-means, trains a boosted-tree propensity model, decides which
nudge to show a session that is likely to be abandoned, and evaluates nudge
experiments with a Yates-corrected chi-square test.

Subpackages:

* ``functions``  -- column expressions (time parsing, IEEE ratios, chi-square, nudge routing)
* ``sources``    -- table readers and writers (Parquet, raw CSV lines, saved models)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- end-to-end jobs that read inputs, write outputs and artefacts
* ``streaming``  -- Structured Streaming versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
