"""Boundaries of the review split and unknown sales channels, on made-up rows."""

from atelier.plans.customers import channel_preference
from atelier.plans.quality import stratified_split
from atelier.plans.sales import revenue_by_channel_day
from atelier.sources.tables import SCHEMAS


def test_seventy_percent_of_ninety_reviews_is_sixty_three(spark):
    reviews = spark.createDataFrame([(i, "positive") for i in range(90)], "review_id long, sentiment_label string")
    found = {r["split"]: r["count"] for r in stratified_split(reviews).groupBy("split").count().collect()}
    assert found["train"] == 63


def _sales(spark, rows):
    import datetime
    from decimal import Decimal
    return spark.createDataFrame([(i, datetime.date(2024, 1, day), who, "0000000001", Decimal("0.1"), channel)
                                  for i, (day, who, channel) in enumerate(rows)], SCHEMAS["transactions"])


def test_customers_of_unknown_channels_have_no_row(spark):
    found = channel_preference(_sales(spark, [(1, "a", 5), (1, "b", 2), (1, "b", 5)])).collect()
    assert [(r.customer_id, r.preferred_channel) for r in found] == [("b", 2)]


def test_date_and_channel_filters_reach_the_scan(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/transactions.parquet")

    def pushed(*filters):
        plan = revenue_by_channel_day(sales, *filters)._jdf.queryExecution().toString()
        return plan[plan.index("PushedFilters"):]

    # One filter at a time, as Spark shortens long lists in its plans.
    assert "GreaterThanOrEqual(t_dat,2024-01-01)" in pushed("2024-01-01")
    assert "LessThanOrEqual(t_dat,2024-01-31)" in pushed(None, "2024-01-31")
    assert "EqualTo(sales_channel_id,2)" in pushed(None, None, 2)
