"""Word search over the catalog and its reviews.

``word_index`` turns texts into an inverted index: one row per text and word stem, stored in
folders by a hash of the stem. A query reads only the folders of its own stems, so
its cost follows the number of texts that hold its words, not the number of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.stemming import english_stem
from atelier.sources.conformed import latest_articles
from atelier.sources.tables import Shop
from atelier.sources.writers import stored

#: Letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
INDEX_FOLDERS = 64
REMEMBERED_WORDS = 200_000


def _stems(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    known = lru_cache(REMEMBERED_WORDS)(english_stem)
    for batch in words:
        yield batch.map(lambda row: None if row is None else sorted({known(w) for w in row}))


def _folder(stem) -> F.Column:
    return F.pmod(F.xxhash64(stem), F.lit(INDEX_FOLDERS)).cast("int")


def searchable_texts(articles: DataFrame, reviews: DataFrame) -> DataFrame:
    """(source, item_id, content): article names and review texts."""
    names = latest_articles(articles).select(F.lit("article").alias("source"), F.col("article_id").alias("item_id"),
                                             F.col("prod_name").alias("content"))
    texts = reviews.select(F.lit("review").alias("source"), F.col("review_id").cast("string").alias("item_id"),
                           F.col("review_text").alias("content"))
    return names.unionByName(texts).where(F.col("content").isNotNull())


def word_index(texts: DataFrame) -> DataFrame:
    """(folder, stem, source, item_id): every different word stem of every text."""
    stems = F.pandas_udf(_stems, "array<string>")
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(WORD), F.lit(0)))
    found = texts.select("source", "item_id", F.explode(stems(words)).alias("stem"))
    return found.select(_folder(F.col("stem")).alias("folder"), "stem", "source", "item_id")


def word_search(texts: DataFrame, index: DataFrame, q: str) -> DataFrame:
    """Texts that hold every word of ``q`` in any inflection; none for a query without words."""
    spark = texts.sparkSession
    words = spark.range(1).select(F.regexp_extract_all(F.lower(F.lit(q)), F.lit(WORD), F.lit(0))).first()[0]
    stems = sorted({english_stem(w) for w in words})
    folders = [r[0] for r in spark.createDataFrame([(s,) for s in stems], "stem string")
               .select(_folder(F.col("stem"))).distinct().collect()]
    hits = (index.where(F.col("folder").isin(folders) & F.col("stem").isin(stems))
            .groupBy("source", "item_id").agg(F.count_distinct("stem").alias("held")).where(F.col("held") == len(stems)))
    return texts.join(hits.select("source", "item_id"), ["source", "item_id"], "left_semi") \
        .select("source", "item_id", "content")


def run_word_search(spark: SparkSession, base: str, q: str = "soft fitting", out: str | None = None) -> DataFrame:
    """Builds the index, stores it, and searches it."""
    s = Shop(spark, base)
    texts = searchable_texts(s.articles, s.reviews)
    return word_search(texts, stored(word_index(texts), "word_index", out, ["folder"]), q)
