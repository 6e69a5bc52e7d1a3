"""Activity feeds, sales profile, affinity and segmentation features against reference SQL."""

import pytest

from atelier.plans import events, recommend, segments, timeseries
from tests.oracle import assert_matches, duck

CASES = [
    ("event_feeds", events.run_event_feeds, events.EVENT_FEEDS_SQL),
    ("sales_profile", timeseries.run_sales_profile, timeseries.SALES_PROFILE_SQL),
    ("affinity_scores", recommend.run_affinity_scores, recommend.AFFINITY_SCORES_SQL),
    ("segmentation_features", segments.run_segmentation_features, segments.SEGMENTATION_FEATURES_SQL),
    ("segmentation_features_full", segments.run_segmentation_features_full, segments.SEGMENTATION_FEATURES_FULL_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)


def test_article_and_month_units_agree(spark, odd_dir):
    totals = {r.level: r.n for r in timeseries.run_sales_profile(spark, odd_dir).groupBy("level").agg({"units": "sum"})
              .withColumnRenamed("sum(units)", "n").collect()}
    assert totals["article"] == totals["month"] > 0
