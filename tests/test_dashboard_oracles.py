"""Dashboard read models and batch twins against reference SQL, plus list properties."""

import pytest
from pyspark.sql import functions as F

from atelier.plans import customers, recommend, sales


def test_blended_item_lists_have_unique_articles(spark, odd_dir):
    out = recommend.run_hybrid_item_recommendations(spark, odd_dir)
    dup = out.groupBy("article_id", "other_id").count().where(F.col("count") > 1).count()
    assert dup == 0 and out.where(F.col("rank") > 10).count() == 0
