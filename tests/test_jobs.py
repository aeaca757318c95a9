"""End-to-end jobs on the smallest table set: segmentation, training, scoring."""

import math
import os

import pytest

from shopsignals.operators import labels
from shopsignals.operators.features import FEATURE_COLUMNS, session_features
from shopsignals.plans.segmentation import segment_sessions

ZCOLS = [f"z_{f}" for f in labels.SEGMENT_FEATURES]


def test_segmentation_refuses_non_finite_when_asked(spark, scratch):
    from tests.test_features import EDGES
    from tests.helpers import events_df
    features = session_features(events_df(spark, EDGES))
    with pytest.raises(ValueError):
        segment_sessions(features, scratch, on_non_finite="error")


def test_session_helper_settings(spark):
    from shopsignals.session import checkpoint_root, get_session
    s = get_session()
    assert s.conf.get("spark.sql.session.timeZone") == "UTC"
    assert s.conf.get("spark.sql.adaptive.enabled") == "true"
    assert checkpoint_root(s)


def test_command_line_lists_and_runs(spark, sf001, capsys):
    from shopsignals.__main__ import job_names, main
    names = job_names()
    assert "session_features" in names and "trained_model_dir" not in names
    assert main(["ab_contingency", sf001]) == 0
    assert capsys.readouterr().out.strip().isdigit()
