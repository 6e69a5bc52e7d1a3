"""Segmentation reads the behaviour features several times, so they are computed once."""

import numpy as np
import pytest
from atelier.plans import segments


class Read(Exception):
    """Ends a run where the features are read."""


@pytest.mark.parametrize("run, reader", [
    ("run_customer_segmentation", "customer_segments"),
    ("run_segment_overview", "customer_segments"),
    ("run_segment_members", "customer_segments"),
    ("run_standardize_features", "standardize_features"),
    ("run_pca_projection", "pca_projection"),
    ("run_feature_summary", "feature_summary"),
])
def test_features_are_not_computed_at_each_reading(spark, small_dir, monkeypatch, run, reader):
    read = []

    def reading(*frames):
        read.extend(frames)
        raise Read
    monkeypatch.setattr(segments, reader, reading)
    with pytest.raises(Read):
        getattr(segments, run)(spark, small_dir)
    assert read and not any("Exchange" in f._jdf.queryExecution().executedPlan().toString() for f in read)
