"""Evaluation and affinity read all sales as rarely as they can."""

import datetime as dt

import pytest

from atelier.plans import recommend
from atelier.sources.tables import Shop


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_days_are_chosen_before_copies_are_dropped(spark, small_dir):
    for part in recommend.temporal_split(Shop(spark, small_dir).transactions)[:2]:
        assert _plan(part).index("Aggregate") < _plan(part).index("Filter")


def test_affinity_counts_sales_and_events_together(spark):
    """A sale delivered twice counts once; the sales are read for the pairs and for the trend only."""
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([(1, day, "c", "1"), (1, day, "c", "1"), (2, day, "c", "2"), (3, day, "c", "2"), (4, day, "d", "1")],
                                  "transaction_id long, t_dat date, customer_id string, article_id string")
    events = spark.createDataFrame([(1, "c", "1", "view"), (2, "c", "3", "view"), (3, "c", "3", "view"), (4, None, "3", "view")],
                                   "event_id long, customer_id string, article_id string, event_type string")
    scores = recommend.affinity_scores(sales, events)
    assert sorted((r.customer_id, int(r.article_id), r.cf_score, r.event_score, r.trend_score) for r in scores.collect()) == [
        ("c", 1, 0.5, 0.5, 1.0), ("c", 2, 1.0, None, 1.0), ("c", 3, None, 1.0, None), ("d", 1, 1.0, None, 1.0)]
    assert _plan(scores).count("Join") == 1
