"""Which labelled texts the language machines learn from."""

from pyspark.sql import functions as F

from atelier.llm import language


def test_copies_do_not_crowd_out_other_texts(spark):
    copies = spark.range(20_000).select(F.lit("en").alias("lang"), F.lit("the same words").alias("text"))
    blank = spark.range(20_000).select(F.lit("en").alias("lang"), F.col("id").cast("string").alias("text"))
    others = spark.createDataFrame([("en", f"another text {i}") for i in range(9)], "lang string, text string")
    labelled = copies.union(blank).union(others)
    assert language.train_language_model(labelled, training_texts=2).families == {"germanic": ("en",)}
    assert language._training_sample(labelled, 10).distinct().count() == 10
