"""Review text models: lexicon sentiment, aspect sentiment and stars, TF-IDF
terms, complaints and keywords, topic models, sentiment classifiers and
language tags. Token work stays in Spark SQL expressions; the lexicons are
small broadcast tables whose size is fixed by the word lists."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, OneVsRest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, IDF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.lexicons import ASPECTS, LANGUAGE_WORDS, NEGATIONS, STOP_WORDS_EN, VALENCE
from atelier.functions.text import clean_text, expand_contractions, tokens
from atelier.operators.ranking import top_n_per_group
from atelier.operators.tfidf import tfidf
from atelier.plans.quality import stratified_split
from atelier.plans.reviews import norm_label, reviews_enriched
from atelier.sources.conformed import latest_articles
from atelier.sources.tables import Shop
from atelier.sources.writers import output_folder

NORMALIZER = 15.0


def lexicon_frame(spark: SparkSession, valence: dict[str, float] = VALENCE) -> DataFrame:
    return spark.createDataFrame(sorted(valence.items()), "word string, valence double")


def _compound(total: Column) -> Column:
    return total / F.sqrt(total * total + F.lit(NORMALIZER))


def sentiment_label_of(score01: Column) -> Column:
    return F.when(score01 < 0.4, "negative").when(score01 < 0.6, "neutral").otherwise("positive")


def text_sentiment(docs: DataFrame, id_cols: list[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """(ids, compound, score, label): valences of the tokens, a negation in the three
    preceding tokens flipping a word's valence, summed and normalised to [-1, 1]
    with s / sqrt(s^2 + 15); score = (compound + 1) / 2."""
    t = docs.select(*id_cols, tokens(clean_text(expand_contractions(text_col))).alias("_t"))
    neg = F.array(*[F.lit(w) for w in NEGATIONS])

    def with_negation(word: Column, i: Column) -> Column:
        before = F.slice("_t", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3)))
        return F.struct(word.alias("word"), F.arrays_overlap(before, neg).alias("negated"))

    hit = t.select(*id_cols, F.inline(F.transform("_t", with_negation))).join(F.broadcast(lexicon), "word")
    hit = hit.withColumn("_v", F.when(F.col("negated"), -0.74 * F.col("valence")).otherwise(F.col("valence")))
    sums = hit.groupBy(*id_cols).agg(F.sum("_v").alias("_s"))
    out = t.select(*id_cols).join(sums, id_cols, "left").withColumn("_s", F.coalesce("_s", F.lit(0.0)))
    comp = _compound(F.col("_s"))
    return out.select(*id_cols, comp.alias("compound"), ((comp + 1) / 2).alias("score"),
                      sentiment_label_of((comp + 1) / 2).alias("label"))


def lexicon_sentiment(reviews: DataFrame) -> DataFrame:
    """Lexicon score of every review mapped to negative / neutral / positive."""
    lex = lexicon_frame(reviews.sparkSession)
    return text_sentiment(reviews, ["review_id"], "review_text", lex)


def review_sentences(reviews: DataFrame) -> DataFrame:
    parts = F.split(F.coalesce(F.col("review_text"), F.lit("")), r"(?U)(?<=[.!?])\s+")
    return reviews.select("review_id", "article_id", F.posexplode(parts).alias("sentence_no", "sentence")) \
        .where(F.trim("sentence") != "")


def aspect_sentiment(reviews: DataFrame, aspects: list[str] = ASPECTS) -> DataFrame:
    """Per review and aspect, the mean lexicon score of the sentences naming the aspect
    (the word or its plural)."""
    sents = review_sentences(reviews)
    low = F.lower(F.col("sentence"))
    named = F.filter(F.array(*[F.lit(a) for a in aspects]),
                     lambda a: F.regexp_like(low, F.concat(F.lit(r"\b"), a, F.lit(r"s?\b"))))
    mentions = sents.select("*", F.explode(named).alias("aspect"))
    scored = text_sentiment(mentions, ["review_id", "sentence_no", "aspect"], "sentence",
                            lexicon_frame(reviews.sparkSession))
    per = scored.join(mentions.select("review_id", "sentence_no", "aspect", "article_id"),
                      ["review_id", "sentence_no", "aspect"])
    return per.groupBy("review_id", "article_id", "aspect").agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).alias("sentences"))


STAR_WORDS = [(4.5, "excellent"), (3.5, "good"), (2.5, "average"), (1.5, "poor")]


def aspect_stars(reviews: DataFrame) -> DataFrame:
    """Per article and aspect: sentence scores binned (<= .4, < .6, else) to 1, 3 or 5
    stars, averaged and rounded to one decimal, with a word label."""
    a = aspect_sentiment(reviews)
    cls = F.when(F.col("score").isNull(), 1).when(F.col("score") <= 0.4, 0).when(F.col("score") < 0.6, 1).otherwise(2)
    stars = (cls * 2 + 1).cast("double")
    per = a.groupBy("article_id", "aspect").agg(F.round(F.avg(stars), 1).alias("stars"),
                                                F.count(F.lit(1)).alias("reviews"))
    label = F.lit("very poor")
    for cut, word in reversed(STAR_WORDS):
        label = F.when(F.col("stars") >= cut, word).otherwise(label)
    return per.withColumn("meaning", label)


def review_tfidf(reviews: DataFrame, max_features: int = 7000) -> DataFrame:
    """sklearn-style TF-IDF of cleaned review text over the whole corpus."""
    docs = reviews.select("review_id", clean_text("review_text").alias("text"))
    return tfidf(docs, "review_id", "text", max_features=max_features, stop_words=STOP_WORDS_EN)


def product_complaints(reviews: DataFrame, min_reviews: int = 3, k: int = 10, max_features: int = 50) -> DataFrame:
    """For articles with at least ``min_reviews`` negative reviews, the ``k`` terms with
    the largest summed TF-IDF weight, the model fitted within each article."""
    neg = reviews.where(norm_label() == "negative")
    keep = neg.groupBy("article_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_reviews)
    docs = neg.join(keep.select("article_id"), "article_id", "left_semi") \
        .select("article_id", "review_id", clean_text("review_text").alias("text"))
    w = tfidf(docs, "review_id", "text", max_features=max_features, stop_words=STOP_WORDS_EN, by="article_id")
    per = w.groupBy("article_id", "term").agg(F.sum("weight").alias("weight"))
    top = top_n_per_group(per, ["article_id"], [F.col("weight").desc(), F.col("term")], k)
    return top.groupBy("article_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda x: x["term"]).alias("complaints"))


def _with_category(reviews: DataFrame, articles: DataFrame) -> DataFrame:
    from atelier.functions.ids import canonical_article_id
    cats = latest_articles(articles).select(F.col("article_id").alias("_aid"), "category_id")
    return reviews.join(cats, canonical_article_id(reviews["article_id"]) == F.col("_aid"), "left").drop("_aid")


def category_complaints(reviews: DataFrame, articles: DataFrame, k: int = 15, examples: int = 10) -> DataFrame:
    """Per category: top complaint terms of negative and neutral reviews (global TF-IDF
    summed per category) with the reviews that weigh most as examples."""
    bad = _with_category(reviews.where(norm_label().isin("negative", "neutral")), articles) \
        .where(F.col("category_id").isNotNull())
    docs = bad.select("review_id", clean_text("review_text").alias("text"))
    w = tfidf(docs, "review_id", "text", max_features=7000, stop_words=STOP_WORDS_EN) \
        .join(bad.select("review_id", "category_id"), "review_id")
    per = w.groupBy("category_id", "term").agg(F.sum("weight").alias("score"))
    top = top_n_per_group(per, ["category_id"], [F.col("score").desc(), F.col("term")], k)
    ex_w = w.join(top.select("category_id", "term"), ["category_id", "term"]) \
        .groupBy("category_id", "review_id").agg(F.sum("weight").alias("_w"))
    ex = top_n_per_group(ex_w, ["category_id"], [F.col("_w").desc(), F.col("review_id")], examples, "_r") \
        .groupBy("category_id").agg(F.sort_array(F.collect_list("review_id")).alias("example_reviews"))
    return top.join(ex, "category_id", "left").select("category_id", F.col("rank").cast("int"), "term", "score",
                                                      "example_reviews")


def category_keywords(reviews: DataFrame, articles: DataFrame, min_docs: int = 200, k: int = 20) -> DataFrame:
    """Top ``k`` TF-IDF terms of each category with at least ``min_docs`` reviews,
    the model fitted within the category."""
    r = _with_category(reviews, articles).where(F.col("category_id").isNotNull())
    big = r.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_docs)
    docs = r.join(big.select("category_id"), "category_id", "left_semi") \
        .select("category_id", "review_id", clean_text("review_text").alias("text"))
    w = tfidf(docs, "review_id", "text", stop_words=STOP_WORDS_EN, by="category_id")
    per = w.groupBy("category_id", "term").agg(F.sum("weight").alias("score"))
    top = top_n_per_group(per, ["category_id"], [F.col("score").desc(), F.col("term")], k)
    return top.select("category_id", F.col("rank").cast("int"), "term", "score")


def _token_frame(reviews: DataFrame) -> DataFrame:
    stop = F.array(*[F.lit(w) for w in STOP_WORDS_EN])
    t = tokens(clean_text("review_text"))
    return reviews.select("review_id", "article_id", F.filter(t, lambda w: ~F.array_contains(stop, w)
                                                                 & (F.length(w) >= 3)).alias("words"))


def fit_topics(reviews: DataFrame, k: int = 30, max_iter: int = 25, seed: int = 7):
    """CountVectorizer (terms in at least 5 reviews and at most half of them) + LDA."""
    docs = _token_frame(reviews).checkpoint()
    cv = CountVectorizer(inputCol="words", outputCol="counts", minDF=5.0, maxDF=0.5)
    cv_model = cv.fit(docs)
    vec = cv_model.transform(docs)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="counts", optimizer="online")
    model = lda.fit(vec)
    return cv_model, model, vec


def topic_model(reviews: DataFrame, k: int = 30, words: int = 15) -> DataFrame:
    """Each review's topic mixture and dominant topic, with that topic's top words."""
    cv_model, model, vec = fit_topics(reviews, k)
    vocab = cv_model.vocabulary
    topics = model.describeTopics(words).select(
        "topic", F.transform("termIndices", lambda i: F.element_at(F.array(*[F.lit(v) for v in vocab]), i + 1))
        .alias("top_words"))
    mix = model.transform(vec).select("review_id", "article_id",
                                      vector_to_array("topicDistribution").alias("topic_distribution"))
    mix = mix.withColumn("dominant_topic", F.array_position(
        "topic_distribution", F.array_max("topic_distribution")).cast("int") - 1)
    return mix.join(F.broadcast(topics), mix["dominant_topic"] == topics["topic"], "left").drop("topic")


def product_topics(reviews: DataFrame, k: int = 30) -> DataFrame:
    """Mean topic mixture per article over its reviews (long form)."""
    mix = topic_model(reviews, k)
    ex = mix.select("article_id", F.posexplode("topic_distribution").alias("topic", "weight"))
    return ex.groupBy("article_id", "topic").agg(F.avg("weight").alias("weight"))


LABELS = ["negative", "neutral", "positive"]


def sentiment_classifiers(reviews: DataFrame, vocab: int = 5000, out_dir: str | None = None) -> DataFrame:
    """Class-balanced logistic regression, linear SVM (one-vs-rest) and naive Bayes on
    TF-IDF of the review text; accuracy and macro F1 on validation and test parts."""
    lab = reviews.select("review_id", norm_label().alias("label"), "review_text") \
        .where(F.col("label").isin(LABELS) & (F.trim(F.coalesce("review_text", F.lit(""))) != ""))
    split = stratified_split(lab.select("review_id", F.col("label").alias("sentiment_label")))
    data = _token_frame(lab.withColumn("article_id", F.lit(None).cast("string"))).join(
        split.select("review_id", "label", "split", "class_weight"), "review_id").checkpoint()
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    feats = [CountVectorizer(inputCol="words", outputCol="tf", vocabSize=vocab),
             IDF(inputCol="tf", outputCol="features")]
    models = {
        "logistic_regression": LogisticRegression(labelCol="y", weightCol="class_weight", maxIter=50, regParam=0.01),
        "linear_svm": OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), labelCol="y",
                                weightCol="class_weight"),
        "naive_bayes": NaiveBayes(labelCol="y", weightCol="class_weight", modelType="multinomial"),
    }
    train = data.where(F.col("split") == "train")
    rows = []
    for name, clf in models.items():
        fitted = Pipeline(stages=[indexer, *feats, clf]).fit(train)
        if out_dir:
            fitted.write().overwrite().save(f"{out_dir}/{name}")
        pred = fitted.transform(data.where(F.col("split") != "train"))
        if out_dir:
            pred.where(F.col("split") == "test").select("review_id", "label", "prediction") \
                .write.mode("overwrite").parquet(f"{out_dir}/{name}_test_predictions")
        rows.append(macro_scores(pred, name))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def sentiment_vote(reviews: DataFrame, vocab: int = 5000) -> DataFrame:
    """Majority label of the three class-weighted classifiers for every labelled
    review; when all three disagree the logistic regression's label wins."""
    lab = reviews.select("review_id", norm_label().alias("label"), "review_text") \
        .where(F.col("label").isin(LABELS) & (F.trim(F.coalesce("review_text", F.lit(""))) != ""))
    split = stratified_split(lab.select("review_id", F.col("label").alias("sentiment_label")))
    data = _token_frame(lab.withColumn("article_id", F.lit(None).cast("string"))).join(
        split.select("review_id", "label", "split", "class_weight"), "review_id").checkpoint()
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    feats = [CountVectorizer(inputCol="words", outputCol="tf", vocabSize=vocab),
             IDF(inputCol="tf", outputCol="features")]
    models = [("lr", LogisticRegression(labelCol="y", weightCol="class_weight", maxIter=50, regParam=0.01)),
              ("svm", OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01), labelCol="y",
                                weightCol="class_weight")),
              ("nb", NaiveBayes(labelCol="y", weightCol="class_weight", modelType="multinomial"))]
    train = data.where(F.col("split") == "train")
    votes = None
    for name, clf in models:
        fitted = Pipeline(stages=[indexer, *feats, clf]).fit(train)
        p = fitted.transform(data).select("review_id", F.col("prediction").cast("int").alias(name))
        votes = p if votes is None else votes.join(p, "review_id")
    lr, svm, nb = F.col("lr"), F.col("svm"), F.col("nb")
    vote = F.when((svm == nb) & (svm != lr), svm).otherwise(lr)
    names = F.array(*[F.lit(x) for x in sorted(LABELS)])
    return votes.join(data.select("review_id", "label", "split"), "review_id").select(
        "review_id", "label", "split", F.element_at(names, vote + 1).alias("voted_label"),
        *[F.element_at(names, F.col(m) + 1).alias(f"{m}_label") for m in ("lr", "svm", "nb")])


def macro_scores(pred: DataFrame, model: str) -> DataFrame:
    """Accuracy and unweighted mean of per-class F1 per part, by aggregation."""
    per = pred.groupBy("split", "y").agg(
        F.count_if(F.col("prediction") == F.col("y")).alias("tp"), F.count(F.lit(1)).alias("actual"))
    predicted = pred.groupBy("split", F.col("prediction").alias("y")).agg(F.count(F.lit(1)).alias("predicted"))
    j = per.join(predicted, ["split", "y"], "full").fillna(0)
    f1 = F.when(F.col("actual") + F.col("predicted") == 0, 0.0) \
        .otherwise(2 * F.col("tp") / (F.col("actual") + F.col("predicted")))
    return j.groupBy("split").agg((F.sum("tp") / F.sum("actual")).alias("accuracy"), F.avg(f1).alias("macro_f1")) \
        .select(F.lit(model).alias("model"), F.col("split").alias("part"), "accuracy", "macro_f1")


def detect_language(reviews: DataFrame, min_hits: int = 1) -> DataFrame:
    """Language with the most function-word hits (ties or no hits: 'unknown')."""
    spark = reviews.sparkSession
    prof = spark.createDataFrame([(w, lang) for lang, ws in LANGUAGE_WORDS.items() for w in ws],
                                 "word string, lang string")
    t = reviews.select("review_id", F.explode(tokens(clean_text("review_text"))).alias("word"))
    hits = t.join(F.broadcast(prof), "word").groupBy("review_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("review_id")
    best = hits.withColumn("_max", F.max("n").over(w)).where(F.col("n") == F.col("_max")) \
        .groupBy("review_id").agg(F.count(F.lit(1)).alias("_ties"), F.first("lang").alias("_lang"),
                                  F.max("n").alias("_n"))
    out = reviews.select("review_id", F.col("language").alias("stored_language")).join(best, "review_id", "left")
    tag = F.when((F.col("_ties") == 1) & (F.col("_n") >= min_hits), F.col("_lang")).otherwise("unknown")
    return out.select("review_id", tag.alias("language_detected"), "stored_language",
                      (tag == F.col("stored_language")).alias("agrees"))


def _lemma(word: Column) -> Column:
    """Light suffix rules in place of a dictionary lemmatizer."""
    return (F.when(word.rlike("ies$") & (F.length(word) > 4), F.regexp_replace(word, "ies$", "y"))
            .when(word.rlike("(ss|us|is)$"), word)
            .when(word.rlike("s$") & (F.length(word) > 3), F.regexp_replace(word, "s$", ""))
            .otherwise(word))


def review_text_preprocessing(reviews: DataFrame) -> DataFrame:
    """Strip markup and emoji, expand contractions, keep letters, drop stop words and
    digits, reduce words to a base form and tag the language."""
    t = F.regexp_replace(F.coalesce(F.col("review_text"), F.lit("")), "<[^>]*>", " ")
    t = F.regexp_replace(t, "[\\x{10000}-\\x{10FFFF}]", " ")
    t = expand_contractions(t)
    t = F.trim(F.regexp_replace(F.regexp_replace(t, "[^\\p{L}\\s]", " "), "\\s+", " "))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS_EN])
    df = reviews.select("review_id", t.alias("clean_text"))
    df = df.withColumn("tokens", F.filter(F.split("clean_text", " "),
                                          lambda w: (w != "") & ~F.array_contains(stop, w)))
    df = df.withColumn("tokens", F.transform("tokens", _lemma)).withColumn("final_text", F.array_join("tokens", " "))
    lang = detect_language(reviews).select("review_id", "language_detected")
    return df.join(lang, "review_id", "left")


def review_sentiment_dataset(reviews: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Enriched reviews with cleaned text, lexicon sentiment and parsed aspects
    (the TF-IDF matrix is written beside it by ``write_review_sentiment``)."""
    from atelier.plans.reviews import aspect_array
    base = reviews_enriched(reviews, articles, customers)
    extra = reviews.select("review_id", clean_text("review_text").alias("clean_text"), "sentiment_label",
                           F.filter(F.transform(aspect_array(), lambda x: F.lower(F.trim(x))),
                                    lambda x: x.isNotNull() & (x != "")).alias("aspects"))
    sent = lexicon_sentiment(reviews).select("review_id", F.col("compound").alias("lexicon_compound"),
                                            F.col("score").alias("lexicon_score"),
                                            F.col("label").alias("lexicon_label"))
    return base.join(extra, "review_id").join(sent, "review_id")


def write_review_sentiment(reviews: DataFrame, articles: DataFrame, customers: DataFrame, out_dir: str) -> None:
    review_sentiment_dataset(reviews, articles, customers).write.mode("overwrite").parquet(f"{out_dir}/reviews")
    review_tfidf(reviews).write.mode("overwrite").parquet(f"{out_dir}/tfidf")


# ---------------------------------------------------------------- runners

def _run(fn, *tables):
    def runner(spark: SparkSession, base: str) -> DataFrame:
        s = Shop(spark, base)
        return fn(*[getattr(s, t) for t in tables])
    runner.__name__ = f"run_{fn.__name__}"
    runner.__doc__ = fn.__doc__
    return runner


run_lexicon_sentiment = _run(lexicon_sentiment, "reviews")
run_aspect_sentiment = _run(aspect_sentiment, "reviews")
run_aspect_stars = _run(aspect_stars, "reviews")
run_review_tfidf = _run(review_tfidf, "reviews")
run_product_complaints = _run(product_complaints, "reviews")
run_category_complaints = _run(category_complaints, "reviews", "articles")
run_category_keywords = _run(category_keywords, "reviews", "articles")
run_topic_model = _run(topic_model, "reviews")
run_product_topics = _run(product_topics, "reviews")


def run_sentiment_classifiers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stores the fitted models and their predictions for the test part; returns their scores."""
    return sentiment_classifiers(Shop(spark, base).reviews, out_dir=output_folder(spark, out))


run_detect_language = _run(detect_language, "reviews")
run_sentiment_vote = _run(sentiment_vote, "reviews")
run_review_text_preprocessing = _run(review_text_preprocessing, "reviews")
run_review_sentiment_dataset = _run(review_sentiment_dataset, "reviews", "articles", "customers")
