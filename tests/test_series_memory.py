"""Series with every day are many times longer than what was observed, so they are not sorted."""

import datetime as dt

from atelier.operators.series import gap_fill, index_series


def _observed(spark):
    start = dt.date(2024, 1, 1)
    days = [("a", 0, 2, None), ("a", 3, 1, 5.0), ("a", 4, 1, None), ("a", 7, 3, 6.0), ("b", 2, 1, None), ("b", 4, 1, None)]
    return spark.createDataFrame([(key, start + dt.timedelta(day), n, price) for key, day, n, price in days],
                                 "article_id string, date date, sales long, price_obs double")


def test_missing_days_have_the_price_before_them_or_else_the_next(spark):
    rows = gap_fill(_observed(spark)).orderBy("article_id", "date").collect()
    assert [(r.article_id, r.sales, r.price) for r in rows] == [
        ("a", 2, 5.0), ("a", 0, 5.0), ("a", 0, 5.0), ("a", 1, 5.0), ("a", 1, 5.0), ("a", 0, 5.0), ("a", 0, 5.0), ("a", 3, 6.0),
        ("b", 1, 0.0), ("b", 0, 0.0), ("b", 1, 0.0)]


def test_positions_need_no_sort_of_the_full_series(spark):
    full = gap_fill(_observed(spark), indexed=True)
    expected = index_series(gap_fill(_observed(spark)))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, expected.select(full.columns).collect()))
    plan = full._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[: plan.index("Generate")]
