"""Review embeddings: nearest neighbours, per-article mean vectors and
embedding topics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.knn import approx_top_k, exact_top_k
from atelier.operators.ranking import top_n_per_group
from atelier.operators.tfidf import tfidf
from atelier.sources.tables import Shop
from atelier.sources.writers import stored


def embedding_neighbors(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most cosine-similar other reviews of every review vector (exact)."""
    top = exact_top_k(vectors.select("review_id", "vector"), "review_id", "vector", k)
    return top.select("review_id", "rank", "other_id", "similarity")


def approx_embedding_neighbors(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Approximate neighbours from the cells nearest to each vector, scored exactly."""
    top = approx_top_k(vectors.select("review_id", "vector"), "review_id", "vector", k)
    return top.select("review_id", "rank", "other_id", "similarity")


def product_embeddings(vectors: DataFrame) -> DataFrame:
    """Element-wise mean of each article's review vectors (not renormalised)."""
    v = vectors.select("article_id", array_to_vector("vector").alias("_v"))
    agg = v.groupBy("article_id").agg(Summarizer.mean(F.col("_v")).alias("_m"), F.count(F.lit(1)).alias("reviews"))
    return agg.select("article_id", "reviews", vector_to_array("_m", "float32").alias("vector"))


def write_product_embeddings(vectors: DataFrame, path: str) -> None:
    """Article ids and their vectors in one table (no row-order coupling)."""
    product_embeddings(vectors).write.mode("overwrite").parquet(path)


def embedding_topics(vectors: DataFrame, reviews: DataFrame, k: int = 8, terms: int = 10,
                     seed: int = 7) -> DataFrame:
    """Cluster review embeddings with k-means and label each cluster by the terms
    that weigh most in a TF-IDF fitted inside the cluster."""
    v = vectors.select("review_id", array_to_vector("vector").alias("_v"))
    n = v.count()
    model = KMeans(k=max(2, min(k, n)), seed=seed, featuresCol="_v", predictionCol="topic").fit(v)
    assigned = model.transform(v).select("review_id", "topic")
    docs = assigned.join(reviews.select("review_id", "review_text"), "review_id")
    w = tfidf(docs, "review_id", "review_text", by="topic")
    scores = w.groupBy("topic", "term").agg(F.sum("weight").alias("score"))
    sizes = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"))
    top = top_n_per_group(scores, ["topic"], [F.col("score").desc(), F.col("term")], terms)
    return top.join(sizes, "topic").select("topic", "reviews", F.col("rank").cast("int"), "term", "score")


def run_embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    return embedding_neighbors(Shop(spark, base).review_vectors)


def run_approx_embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    return approx_embedding_neighbors(Shop(spark, base).review_vectors)


def run_product_embeddings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return stored(product_embeddings(Shop(spark, base).review_vectors), "product_embeddings", out)


def run_embedding_topics(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return embedding_topics(s.review_vectors, s.reviews)


# ---------------------------------------------------------------- reference SQL (DuckDB)

EMBEDDING_NEIGHBORS_SQL = """
WITH v AS (SELECT review_id, CAST(vector AS DOUBLE[]) AS x FROM review_vectors),
p AS (SELECT a.review_id, b.review_id AS other_id,
             list_dot_product(a.x, b.x) / (sqrt(list_dot_product(a.x, a.x)) * sqrt(list_dot_product(b.x, b.x)))
               AS similarity
      FROM v a JOIN v b ON a.review_id <> b.review_id)
SELECT review_id, rank, other_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY similarity DESC, other_id) AS rank FROM p)
WHERE rank <= 10"""

PRODUCT_EMBEDDINGS_SQL = """
WITH e AS (SELECT article_id, review_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM review_vectors),
m AS (SELECT article_id, i, avg(x) AS x FROM e GROUP BY 1, 2)
SELECT article_id, (SELECT count(*) FROM review_vectors r WHERE r.article_id = m.article_id) AS reviews,
       list(CAST(x AS FLOAT) ORDER BY i) AS vector FROM m GROUP BY 1"""
