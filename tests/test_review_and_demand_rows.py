"""Sentiment, reach, catalog and demand jobs on rows whose result is known."""

import datetime

from pyspark.sql import functions as F

from atelier.plans.catalog import conform_articles
from atelier.plans.recommend import personalized_feed
from atelier.plans.runs import demand_features
from atelier.plans.sales import approx_daily_reach
from atelier.plans.text_models import lexicon_sentiment
from atelier.sources.tables import Shop


def test_negated_praise_is_negative(spark):
    # Review texts made up for this test.
    texts = ["I don't love it", "It isn't good", "I love it", "Not what I paid for, but I love it", "", None]
    reviews = spark.createDataFrame(list(enumerate(texts)), "review_id long, review_text string")
    labels = [r.label for r in lexicon_sentiment(reviews).orderBy("review_id").collect()]
    assert labels == ["negative", "negative", "positive", "positive", "neutral", "neutral"]


def test_daily_reach_is_within_five_percent(spark, odd_dir):
    sales = Shop(spark, odd_dir).transactions
    exact = sales.groupBy("t_dat").agg(F.countDistinct("customer_id").alias("c"), F.countDistinct("article_id").alias("a"))
    both = approx_daily_reach(sales).join(exact, "t_dat").collect()
    assert both
    assert all(abs(r.customers - r.c) <= 0.05 * r.c and abs(r.articles - r.a) <= 0.05 * r.a for r in both)


def test_conformed_articles_stay_as_they_are(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    once = conform_articles(shop.articles, shop.transactions)
    twice = conform_articles(once, shop.transactions)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_demand_features_do_not_hold_the_day_itself(spark):
    days = [("a", datetime.date(2024, 1, 1) + datetime.timedelta(i), 700 if i == 9 else 7) for i in range(12)]
    rows = demand_features(spark.createDataFrame(days, "k string, date date, sales int"), "k").orderBy("date").collect()
    assert (rows[9].rolling_7, rows[9].rolling_30, rows[9].lag_1) == (7.0, 7.0, 7.0)
    assert rows[10].rolling_7 == (700 + 6 * 7) / 7
    assert (rows[0].rolling_7, rows[0].lag_1) == (0.0, 0.0)


def test_feed_period_reaches_the_scan(spark, small_dir):
    feed = personalized_feed(spark.read.parquet(f"{small_dir}/site_events.parquet"))
    pushed = feed._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    assert "created_at" in pushed
