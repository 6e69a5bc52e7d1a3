"""Review text and rating analytics: cleaning, sentences, spam signals, lengths,
label checks, aspect counts, n-grams, word clouds and review marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.dates import ts_lit
from atelier.functions.ids import canonical_article_id
from atelier.functions.text import clean_text as clean_text_expr, tokens, words
from atelier.operators.ranking import top_n_per_group
from atelier.plans.sales import top_n_global
from atelier.sources.conformed import LATEST_ARTICLES_SQL, canon_sql, latest_articles, valid_reviews
from atelier.sources.tables import Shop

REVIEW_AS_OF = "2025-01-01 00:00:00"
LABELS = ("positive", "neutral", "negative")


def norm_label(col: str = "sentiment_label") -> Column:
    return F.lower(F.trim(F.col(col)))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (floor of the exact difference)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def reviews_enriched(reviews: DataFrame, articles: DataFrame, customers: DataFrame,
                     as_of=REVIEW_AS_OF) -> DataFrame:
    """Each review with its article's category, age, reviewer name and 0-1 rating."""
    arts = latest_articles(articles).select(F.col("article_id").alias("_aid"), "category_id")
    cust = customers.select(F.col("customer_id").alias("_cid"), "first_name", "last_name")
    j = reviews.join(arts, canonical_article_id(reviews["article_id"]) == F.col("_aid"), "left") \
        .join(cust, reviews["customer_id"] == F.col("_cid"), "left")
    name = F.nullif(F.trim(F.concat_ws(" ", "first_name", "last_name")), F.lit(""))
    return j.select("review_id", "article_id", "customer_id", "rating", "category_id",
                    whole_days(F.col("created_at"), ts_lit(as_of)).alias("age_days"),
                    F.when(F.col("_cid").isNotNull(), name).alias("reviewer_name"),
                    (F.col("rating") / 5).cast("double").alias("rating_score"))


def clean_text(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", clean_text_expr("review_text").alias("clean_text"))


def split_sentences(reviews: DataFrame) -> DataFrame:
    """Sentences of the raw text: split after runs of . ! ? followed by white space."""
    parts = F.split(F.col("review_text"), r"(?U)(?<=[.!?])\s+")
    sent = F.filter(F.transform(parts, lambda s: F.trim(s)), lambda s: s != "")
    return reviews.where(F.col("review_text").isNotNull()) \
        .select("review_id", sent.alias("sentences")) \
        .withColumn("n_sentences", F.size("sentences"))


def _max_run(sorted_words: Column) -> Column:
    """Length of the longest run of equal neighbours in a sorted array."""
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(acc, x):
        run = F.when(acc["prev"] == x, acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))
    return F.aggregate(sorted_words, init, step)["best"]


def spam_flags(reviews: DataFrame, max_repeat: float = 0.4) -> DataFrame:
    """Spam signals per review: too few (distinct) words, a character repeated four
    times in a row, and the share of the most frequent word."""
    w = words("review_text")
    text = F.coalesce(F.col("review_text"), F.lit(""))
    df = reviews.select("review_id", text.alias("_t"), w.alias("_w"))
    n = F.size("_w")
    top = _max_run(F.array_sort("_w"))
    df = df.withColumn("n_words", n.cast("int")) \
        .withColumn("repeat_ratio", F.when(n == 0, F.lit(0.0)).otherwise(top / n))
    spam = (n < 2) | (F.size(F.array_distinct("_w")) < 2) | F.regexp_like("_t", F.lit(r"(?s)(.)\1{3}"))
    return df.select("review_id", "n_words", "repeat_ratio", spam.alias("is_spam"),
                     (F.col("repeat_ratio") > max_repeat).alias("repetitive"))


def text_lengths(reviews: DataFrame) -> DataFrame:
    n_chars = F.coalesce(F.length("review_text"), F.lit(0))
    return reviews.select("review_id", F.size(words("review_text")).cast("int").alias("n_words"),
                          n_chars.cast("int").alias("n_chars"),
                          (n_chars != F.col("review_length")).alias("length_mismatch"))


def sentiment_from_rating(reviews: DataFrame) -> DataFrame:
    r = F.col("rating")
    derived = F.when(r <= 2, "negative").when(r == 3, "neutral").when(r >= 4, "positive")
    return reviews.select("review_id", derived.alias("derived"),
                          (norm_label() == derived).alias("label_agrees"))


def aspect_array(col: str = "aspect_terms") -> Column:
    """Aspect terms parsed from JSON text; null, invalid or non-array JSON → []."""
    parsed = F.from_json(F.col(col), T.ArrayType(T.StringType()))
    return F.coalesce(parsed, F.array().cast("array<string>"))


def parse_aspects(reviews: DataFrame) -> DataFrame:
    terms = F.array_distinct(F.filter(F.transform(aspect_array(), lambda t: F.lower(F.trim(t))),
                                      lambda t: t.isNotNull() & (t != "")))
    return (reviews.select("review_id", F.explode(terms).alias("aspect"))
            .groupBy("aspect").agg(F.count(F.lit(1)).alias("reviews")))


def ngram_counts(reviews: DataFrame, ns=(2, 3), k: int = 30) -> DataFrame:
    """Most frequent word n-grams over all reviews (whole texts)."""
    toks = reviews.select(tokens(clean_text_expr("review_text")).alias("t"))
    out = None
    for n in ns:
        grams = F.transform(F.sequence(F.lit(1), F.size("t") - n + 1),
                            lambda i: F.array_join(F.slice("t", i, n), " "))
        g = toks.where(F.size("t") >= n).select(F.explode(grams).alias("ngram")) \
            .groupBy("ngram").agg(F.count(F.lit(1)).alias("occurrences"))
        g = top_n_global(g, [F.col("occurrences").desc(), F.col("ngram")], k).withColumn("n", F.lit(n))
        out = g if out is None else out.unionByName(g)
    return out.select(F.col("n").cast("int"), F.col("rank").cast("int"), "ngram", "occurrences")


def word_frequencies(reviews: DataFrame, k: int = 200, min_len: int = 3) -> DataFrame:
    """Top words per stored sentiment label, for word clouds."""
    grp = F.coalesce(norm_label(), F.lit("unlabelled"))
    toks = reviews.select(grp.alias("sentiment"),
                          F.explode(tokens(clean_text_expr("review_text"))).alias("word"))
    counts = toks.where(F.length("word") >= min_len).groupBy("sentiment", "word") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_n_per_group(counts, ["sentiment"], [F.col("occurrences").desc(), F.col("word")], k)
    return top.select("sentiment", F.col("rank").cast("int"), "word", "occurrences")


def sentiment_summary(reviews: DataFrame) -> DataFrame:
    lab = norm_label()
    per = reviews.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(lab == c).alias(c) for c in LABELS])
    return per.select("article_id", "total", "positive", "neutral", "negative",
                      *[F.round(F.col(c) / F.col("total") * 100, 2).cast("decimal(5,2)").alias(f"{c}_pct")
                        for c in ("positive", "neutral", "negative")])


def product_review_features(reviews: DataFrame) -> DataFrame:
    r = valid_reviews(reviews)
    per = r.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("rating_mean"),
        F.stddev_samp("rating").alias("rating_std"),
        (F.avg(F.when(F.col("rating") <= 2, 1.0).otherwise(0.0)) * 100).alias("low_pct"),
        F.avg(F.size(words("review_text"))).alias("mean_words"))
    return per.withColumn("controversy", F.col("rating_std"))


def review_activity(reviews: DataFrame) -> DataFrame:
    """Counts per rating, month, language and verified flag, plus the
    length-rating correlation, as one long table."""
    def counts(kind, value):
        return reviews.groupBy(value.alias("value")).agg(F.count(F.lit(1)).cast("double").alias("number")) \
            .withColumn("kind", F.lit(kind))
    parts = [counts("rating", F.col("rating").cast("string")),
             counts("month", F.date_format("created_at", "yyyy-MM")),
             counts("language", F.coalesce(F.col("language"), F.lit("null"))),
             counts("verified", F.coalesce(F.col("verified_purchase").cast("string"), F.lit("null")))]
    corr = reviews.agg(F.corr(F.col("review_length").cast("double"), F.col("rating").cast("double"))
                       .alias("number")).withColumn("value", F.lit("")).withColumn("kind", F.lit("length_rating_corr"))
    out = corr
    for p in parts:
        out = out.unionByName(p)
    return out.select("kind", "value", "number")


def review_leaders(reviews: DataFrame, k: int = 20, min_reviews: int = 5) -> DataFrame:
    r = valid_reviews(reviews)
    per = r.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("rating").alias("sd"))
    most = top_n_global(per.select("article_id", F.col("n").cast("double").alias("value")),
                        [F.col("value").desc(), F.col("article_id")], k).withColumn("list", F.lit("most_reviewed"))
    contro = top_n_global(per.where(F.col("n") >= min_reviews).select("article_id", F.col("sd").alias("value")),
                          [F.col("value").desc(), F.col("article_id")], k) \
        .withColumn("list", F.lit("most_controversial"))
    return most.unionByName(contro).select("list", F.col("rank").cast("int"), "article_id", "value")


def rating_sentiment_mismatch(reviews: DataFrame, gap: int = 3) -> DataFrame:
    v = F.when(norm_label() == "negative", 1).when(norm_label() == "neutral", 3) \
        .when(norm_label() == "positive", 5)
    return reviews.where(v.isNotNull() & (F.abs(F.col("rating") - v) >= gap)) \
        .select("review_id", "rating", "sentiment_label")


def article_rating(reviews: DataFrame) -> DataFrame:
    r = valid_reviews(reviews)
    aggs = [F.count(F.lit(1)).alias("reviews"),
            F.round(F.avg("rating"), 2).cast("decimal(5,2)").alias("avg_rating"),
            F.count_if(F.col("rating") >= 4).alias("positive"),
            F.count_if(F.col("rating") <= 2).alias("critical")]
    per = r.groupBy("article_id").agg(*aggs).withColumn("scope", F.lit("article"))
    allr = r.agg(*aggs).withColumn("scope", F.lit("all")).withColumn("article_id", F.lit(None).cast("string"))
    return per.unionByName(allr).select("scope", "article_id", "reviews", "avg_rating", "positive", "critical")


def verified_reviews(reviews: DataFrame, transactions: DataFrame) -> DataFrame:
    """Did the reviewer buy the article on or before the review day?"""
    first = (transactions.where(F.col("t_dat").isNotNull())
             .groupBy("customer_id", canonical_article_id("article_id").alias("_aid"))
             .agg(F.min("t_dat").alias("_first")))
    r = reviews.withColumn("_aid", canonical_article_id("article_id"))
    j = r.join(first, ["customer_id", "_aid"], "left")
    bought = F.coalesce(F.col("_first") <= F.to_date("created_at"), F.lit(False))
    return j.select("review_id", bought.alias("bought"),
                    (bought == F.col("verified_purchase")).alias("flag_ok"))


def similar_reviews_rule(reviews: DataFrame, k: int = 5) -> DataFrame:
    """For each review, the ``k`` most similar other reviews by a fixed rule:
    0.45 same article + 0.25 same sentiment label (nulls equal) + a rating term
    greatest(0, 0.30 - 0.075 * |rating difference|), or 0.10 when a rating is null;
    ties by newer review, then smaller id.

    The score only depends on (same article, same label, other rating), so the
    winners always lie in small pools: the newest k+1 reviews of every
    (article, label, rating) cell for same-article candidates, and, for other
    articles, the newest 2k of each (label, rating) cell taken from the newest k
    per article (at most k per article, so any article still leaves k others).
    Every review scores a bounded candidate set; no pairs are enumerated.
    """
    r = reviews.select("review_id", "article_id", "sentiment_label", "rating", "created_at")
    newest = [F.col("created_at").desc_nulls_last(), F.col("review_id")]
    cell = ["sentiment_label", "rating"]
    same_pool = top_n_per_group(r, ["article_id", *cell], newest, k + 1, "_p")
    per_article = top_n_per_group(r, ["article_id", *cell], newest, k, "_p").drop("_p")
    other_pool = top_n_per_group(per_article, cell, newest, 2 * k, "_p").drop("_p")
    labels = [row[0] for row in r.select("sentiment_label").distinct().collect()]
    label_arr = F.array(*[F.lit(v).cast("string") for v in labels])

    def cand(pool, prefix):
        return pool.select(*[F.col(c).alias(f"{prefix}{c}") for c in
                             ("review_id", "article_id", "sentiment_label", "rating", "created_at")])
    same = r.join(cand(same_pool, "o_"), r["article_id"] == F.col("o_article_id"))
    probe = r.withColumn("_label", F.explode(label_arr))
    others = probe.join(F.broadcast(cand(other_pool, "o_")), probe["_label"].eqNullSafe(F.col("o_sentiment_label"))) \
        .where(F.col("o_article_id") != F.col("article_id")).drop("_label")
    pairs = same.unionByName(others).where(F.col("o_review_id") != F.col("review_id"))
    def d(x):
        return F.lit(x).cast("decimal(6,3)")
    rating_term = F.when(F.col("rating").isNull() | F.col("o_rating").isNull(), d(0.10)) \
        .otherwise(F.greatest(d(0), d(0.30) - d(0.075) * F.abs(F.col("rating") - F.col("o_rating"))))
    score = (F.when(F.col("article_id") == F.col("o_article_id"), d(0.45)).otherwise(d(0))
             + F.when(F.col("sentiment_label").eqNullSafe(F.col("o_sentiment_label")), d(0.25)).otherwise(d(0))
             + rating_term)
    scored = pairs.select("review_id", F.col("o_review_id").alias("other_id"), score.alias("_s"), "o_created_at")
    top = top_n_per_group(scored, ["review_id"], [F.col("_s").desc(), F.col("o_created_at").desc_nulls_last(),
                                                  F.col("other_id")], k)
    return top.select("review_id", F.col("rank").cast("int"), "other_id", F.col("_s").cast("double").alias("score"))


# ---------------------------------------------------------------- runners

def _run(fn, *tables):
    def runner(spark: SparkSession, base: str) -> DataFrame:
        s = Shop(spark, base)
        return fn(*[getattr(s, t) for t in tables])
    runner.__name__ = f"run_{fn.__name__}"
    runner.__doc__ = fn.__doc__
    return runner


run_reviews_enriched = _run(reviews_enriched, "reviews", "articles", "customers")
run_clean_text = _run(clean_text, "reviews")
run_split_sentences = _run(split_sentences, "reviews")
run_spam_flags = _run(spam_flags, "reviews")
run_text_lengths = _run(text_lengths, "reviews")
run_sentiment_from_rating = _run(sentiment_from_rating, "reviews")
run_parse_aspects = _run(parse_aspects, "reviews")
run_ngram_counts = _run(ngram_counts, "reviews")
run_word_frequencies = _run(word_frequencies, "reviews")
run_sentiment_summary = _run(sentiment_summary, "reviews")
run_product_review_features = _run(product_review_features, "reviews")
run_review_activity = _run(review_activity, "reviews")
run_review_leaders = _run(review_leaders, "reviews")
run_rating_sentiment_mismatch = _run(rating_sentiment_mismatch, "reviews")
run_article_rating = _run(article_rating, "reviews")
run_verified_reviews = _run(verified_reviews, "reviews", "transactions")
run_similar_reviews_rule = _run(similar_reviews_rule, "reviews")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_SQL = ("trim(regexp_replace(regexp_replace(regexp_replace(lower({t}), '(https?://|www\\.)\\S*', ' ', 'g'), "
             "'[^a-z]', ' ', 'g'), ' +', ' ', 'g'))")
WORDS_SQL = "list_filter(regexp_split_to_array(coalesce({t}, ''), '\\s+'), lambda w: w <> '')"
TOKENS_SQL = "list_filter(string_split(" + CLEAN_SQL + ", ' '), lambda w: w <> '')"

REVIEWS_ENRICHED_SQL = f"""
WITH {LATEST_ARTICLES_SQL}
SELECT r.review_id, r.article_id, r.customer_id, r.rating, a.category_id,
       CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - r.created_at) / 86400) AS INTEGER) AS age_days,
       CASE WHEN c.customer_id IS NULL THEN NULL
            ELSE nullif(trim(concat_ws(' ', c.first_name, c.last_name)), '') END AS reviewer_name,
       r.rating / 5 AS rating_score
FROM reviews r LEFT JOIN latest_articles a ON a.article_id = {canon_sql('r.article_id')}
LEFT JOIN customers c ON c.customer_id = r.customer_id"""

CLEAN_TEXT_SQL = f"SELECT review_id, {CLEAN_SQL.format(t='review_text')} AS clean_text FROM reviews"

SPLIT_SENTENCES_SQL = """
WITH s AS (SELECT review_id, list_filter(list_transform(
             string_split(regexp_replace(review_text, '([.!?])\\s+', '\\1' || chr(1), 'g'), chr(1)),
             lambda x: trim(x)), lambda x: x <> '') AS sentences
           FROM reviews WHERE review_text IS NOT NULL)
SELECT review_id, sentences, CAST(len(sentences) AS INTEGER) AS n_sentences FROM s"""

SPAM_FLAGS_SQL = f"""
WITH w AS (SELECT review_id, coalesce(review_text, '') AS t, {WORDS_SQL.format(t='review_text')} AS ws FROM reviews),
m AS (SELECT review_id, max(cnt) AS top FROM (SELECT review_id, word, count(*) AS cnt FROM
        (SELECT review_id, unnest(ws) AS word FROM w) GROUP BY 1, 2) GROUP BY 1)
SELECT w.review_id, CAST(len(ws) AS INTEGER) AS n_words,
       CASE WHEN len(ws) = 0 THEN 0.0 ELSE coalesce(m.top, 0) / len(ws) END AS repeat_ratio,
       len(ws) < 2 OR len(list_distinct(ws)) < 2 OR coalesce(list_bool_or(list_transform(range(1, length(t) - 2),
         lambda i: substr(t, i, 1) = substr(t, i + 1, 1) AND substr(t, i, 1) = substr(t, i + 2, 1)
                   AND substr(t, i, 1) = substr(t, i + 3, 1))), false) AS is_spam,
       CASE WHEN len(ws) = 0 THEN 0.0 ELSE coalesce(m.top, 0) / len(ws) END > 0.4 AS repetitive
FROM w LEFT JOIN m USING (review_id)"""

TEXT_LENGTHS_SQL = f"""
SELECT review_id, CAST(len({WORDS_SQL.format(t='review_text')}) AS INTEGER) AS n_words,
       CAST(coalesce(length(review_text), 0) AS INTEGER) AS n_chars,
       coalesce(length(review_text), 0) <> review_length AS length_mismatch FROM reviews"""

SENTIMENT_FROM_RATING_SQL = """
SELECT review_id, CASE WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral' ELSE 'positive' END AS derived,
       lower(trim(sentiment_label)) = CASE WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral'
                                           ELSE 'positive' END AS label_agrees FROM reviews"""

PARSE_ASPECTS_SQL = """
WITH p AS (SELECT review_id, CASE WHEN json_valid(aspect_terms) AND json_type(aspect_terms) = 'ARRAY'
                                  THEN from_json(aspect_terms, '["VARCHAR"]') END AS terms FROM reviews),
t AS (SELECT DISTINCT review_id, lower(trim(term)) AS aspect FROM (SELECT review_id, unnest(terms) AS term FROM p))
SELECT aspect, count(*) AS reviews FROM t WHERE aspect IS NOT NULL AND aspect <> '' GROUP BY 1"""

NGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT {TOKENS_SQL.format(t='review_text')} AS tk FROM reviews),
g AS (SELECT 2 AS n, unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS ngram FROM t
      UNION ALL
      SELECT 3, unnest(list_transform(range(1, len(tk) - 1), lambda i: tk[i] || ' ' || tk[i + 1] || ' ' || tk[i + 2]))
      FROM t),
c AS (SELECT n, ngram, count(*) AS occurrences FROM g GROUP BY 1, 2)
SELECT n, rank, ngram, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY n ORDER BY occurrences DESC, ngram) AS rank FROM c) WHERE rank <= 30"""

WORD_FREQUENCIES_SQL = f"""
WITH t AS (SELECT coalesce(lower(trim(sentiment_label)), 'unlabelled') AS sentiment,
                  unnest({TOKENS_SQL.format(t='review_text')}) AS word FROM reviews),
c AS (SELECT sentiment, word, count(*) AS occurrences FROM t WHERE length(word) >= 3 GROUP BY 1, 2)
SELECT sentiment, rank, word, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY occurrences DESC, word) AS rank FROM c)
WHERE rank <= 200"""

SENTIMENT_SUMMARY_SQL = """
WITH p AS (SELECT article_id, count(*) AS total,
                  count(*) FILTER (WHERE lower(trim(sentiment_label)) = 'positive') AS positive,
                  count(*) FILTER (WHERE lower(trim(sentiment_label)) = 'neutral') AS neutral,
                  count(*) FILTER (WHERE lower(trim(sentiment_label)) = 'negative') AS negative
           FROM reviews GROUP BY 1)
SELECT *, CAST(round(positive / total * 100, 2) AS DECIMAL(5,2)) AS positive_pct,
       CAST(round(neutral / total * 100, 2) AS DECIMAL(5,2)) AS neutral_pct,
       CAST(round(negative / total * 100, 2) AS DECIMAL(5,2)) AS negative_pct FROM p"""

PRODUCT_REVIEW_FEATURES_SQL = f"""
SELECT article_id, count(*) AS reviews, avg(rating) AS rating_mean, stddev_samp(rating) AS rating_std,
       avg(CASE WHEN rating <= 2 THEN 1.0 ELSE 0.0 END) * 100 AS low_pct,
       avg(len({WORDS_SQL.format(t='review_text')})) AS mean_words, stddev_samp(rating) AS controversy
FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1"""

REVIEW_ACTIVITY_SQL = """
SELECT 'length_rating_corr' AS kind, '' AS value, corr(CAST(review_length AS DOUBLE), CAST(rating AS DOUBLE)) AS number
FROM reviews
UNION ALL SELECT 'rating', CAST(rating AS VARCHAR), count(*) FROM reviews GROUP BY 2
UNION ALL SELECT 'month', strftime(created_at, '%Y-%m'), count(*) FROM reviews GROUP BY 2
UNION ALL SELECT 'language', coalesce(language, 'null'), count(*) FROM reviews GROUP BY 2
UNION ALL SELECT 'verified', coalesce(CAST(verified_purchase AS VARCHAR), 'null'), count(*) FROM reviews GROUP BY 2"""

REVIEW_LEADERS_SQL = """
WITH p AS (SELECT article_id, count(*) AS n, stddev_samp(rating) AS sd FROM reviews
           WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT 'most_reviewed' AS list, rank, article_id, value FROM (
  SELECT article_id, CAST(n AS DOUBLE) AS value, row_number() OVER (ORDER BY n DESC, article_id) AS rank FROM p)
WHERE rank <= 20
UNION ALL
SELECT 'most_controversial', rank, article_id, value FROM (
  SELECT article_id, sd AS value, row_number() OVER (ORDER BY sd DESC NULLS LAST, article_id) AS rank FROM p
  WHERE n >= 5) WHERE rank <= 20"""

RATING_SENTIMENT_MISMATCH_SQL = """
SELECT review_id, rating, sentiment_label FROM reviews
WHERE abs(rating - CASE lower(trim(sentiment_label)) WHEN 'negative' THEN 1 WHEN 'neutral' THEN 3
                                                      WHEN 'positive' THEN 5 END) >= 3"""

ARTICLE_RATING_SQL = """
SELECT 'article' AS scope, article_id, count(*) AS reviews, CAST(round(avg(rating), 2) AS DECIMAL(5,2)) AS avg_rating,
       count(*) FILTER (WHERE rating >= 4) AS positive, count(*) FILTER (WHERE rating <= 2) AS critical
FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 2
UNION ALL
SELECT 'all', NULL, count(*), CAST(round(avg(rating), 2) AS DECIMAL(5,2)), count(*) FILTER (WHERE rating >= 4),
       count(*) FILTER (WHERE rating <= 2) FROM reviews WHERE rating BETWEEN 1 AND 5"""

VERIFIED_REVIEWS_SQL = f"""
SELECT r.review_id,
       EXISTS (SELECT 1 FROM transactions t WHERE t.customer_id = r.customer_id
               AND {canon_sql('t.article_id')} = {canon_sql('r.article_id')}
               AND t.t_dat <= CAST(r.created_at AS DATE)) AS bought,
       EXISTS (SELECT 1 FROM transactions t WHERE t.customer_id = r.customer_id
               AND {canon_sql('t.article_id')} = {canon_sql('r.article_id')}
               AND t.t_dat <= CAST(r.created_at AS DATE)) = r.verified_purchase AS flag_ok
FROM reviews r"""

SIMILAR_REVIEWS_RULE_SQL = """
WITH p AS (
  SELECT r.review_id, o.review_id AS other_id, o.created_at AS o_created,
         CAST(CASE WHEN r.article_id = o.article_id THEN 0.45 ELSE 0 END AS DECIMAL(6,3))
         + CAST(CASE WHEN r.sentiment_label IS NOT DISTINCT FROM o.sentiment_label THEN 0.25 ELSE 0 END AS DECIMAL(6,3))
         + CAST(CASE WHEN r.rating IS NULL OR o.rating IS NULL THEN 0.10
                     ELSE greatest(0, 0.30 - 0.075 * abs(r.rating - o.rating)) END AS DECIMAL(6,3)) AS s
  FROM reviews r JOIN reviews o ON o.review_id <> r.review_id)
SELECT review_id, rank, other_id, CAST(s AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY s DESC, o_created DESC NULLS LAST, other_id) AS rank
  FROM p) WHERE rank <= 5"""
