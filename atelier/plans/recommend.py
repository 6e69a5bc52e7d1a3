"""Recommenders: implicit feedback, matrix factorisation, item/user
neighbourhoods, co-purchase, popularity, engagement feeds, content
similarity, trending, blends and serving lists."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.dates import ts_lit
from atelier.functions.events import DEFAULT_STAGES
from atelier.functions.ids import canonical_article_id
from atelier.functions.pricing import shop_price
from atelier.operators.cooccurrence import dense_ids_for
from atelier.operators.knn import exact_top_k
from atelier.operators.ranking import global_row_number, top_n_per_group
from atelier.operators.tfidf import dense_vectors, tfidf
from atelier.plans.sales import top_n_global
from atelier.sources.conformed import (EVENTS_SQL, TX_ALL_SQL, TX_SQL, canon_sql, latest_articles,
                                       unique_events, unique_transactions)
from atelier.sources.tables import Shop
from atelier.sources.writers import output_folder

TEST_DAYS = 7
#: Split that keeps every day for training: lists for customers, not for evaluation.
NO_TEST_DAYS = -1
#: Summed floating scores are ranked after rounding to this many decimals, so
#: scores equal in exact arithmetic tie (and fall back to the id) whatever the
#: order in which partial sums were added.
SCORE_DIGITS = 12
FEED_AS_OF = "2025-01-01 00:00:00"


# ---------------------------------------------------------------- inputs

def purchases(transactions: DataFrame, drop_null_date: bool = False) -> DataFrame:
    """Sales once per transaction_id with canonical ids."""
    return unique_transactions(transactions, drop_null_date=drop_null_date)


def split_days(transactions: DataFrame, days: int = TEST_DAYS):
    """(train, test, D): test rows have t_dat >= D - days, D the latest sale day. Re-sent copies of
    sales are still there."""
    d = transactions.select(F.max("t_dat")).scalar()
    cut = F.date_sub(d, days)
    return transactions.where(F.col("t_dat") < cut), transactions.where(F.col("t_dat") >= cut), d


def temporal_split(transactions: DataFrame, days: int = TEST_DAYS):
    """As ``split_days``, every sale once. Days are chosen before copies are dropped, so that the
    test week is not looked for among all sales."""
    train, test, d = split_days(transactions, days)
    return purchases(train, drop_null_date=True), purchases(test, drop_null_date=True), d


def cf_interactions(transactions: DataFrame, days: int = TEST_DAYS, half: float = 30.0) -> DataFrame:
    """Price-weighted, time-decayed purchase strength per (customer, article) over training rows."""
    train, _, d = temporal_split(transactions, days)
    age = F.datediff(d, F.col("t_dat"))
    weight = F.coalesce(F.col("price").cast("double"), F.lit(0.0)) * 100 * F.exp(-age / half) * 40
    return train.groupBy("customer_id", "article_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(weight).alias("score"))


def dense_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """(value, name) integer ids 0.. assigned by a distributed sort (no driver-side label list)."""
    values = df.select(col).distinct()
    return global_row_number(values, [F.col(col)], name).withColumn(name, (F.col(name) - 1).cast("int"))


# ---------------------------------------------------------------- factorisation

def als_recommendations(transactions: DataFrame, rank: int = 100, reg: float = 0.01,
                        iterations: int = 50, k: int = 12, seed: int = 7, every_customer: bool = False) -> DataFrame:
    """Implicit ALS on purchase scores; 12 articles for each customer active in the
    test week, or, learned from all purchases, for every customer."""
    scores = cf_interactions(transactions, NO_TEST_DAYS if every_customer else TEST_DAYS)
    test = scores if every_customer else temporal_split(transactions)[1]
    users = dense_index(scores, "customer_id", "u")
    items = dense_index(scores, "article_id", "i")
    ratings = scores.join(users, "customer_id").join(items, "article_id").select("u", "i", "score")
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, implicitPrefs=True, userCol="u", itemCol="i",
              ratingCol="score", seed=seed, checkpointInterval=10, coldStartStrategy="drop")
    model = als.fit(ratings)
    wanted = test.select("customer_id").distinct().join(users, "customer_id").select("u")
    recs = model.recommendForUserSubset(wanted, k)
    flat = recs.select("u", F.posexplode("recommendations").alias("_p", "r"))
    return (flat.join(users, "u").join(items, flat["r"]["i"] == items["i"])
            .select("customer_id", (F.col("_p") + 1).cast("int").alias("rank"), "article_id",
                    F.col("r")["rating"].cast("double").alias("score")))


def als_user_factors(transactions: DataFrame, rank: int = 32, reg: float = 0.01, iterations: int = 10,
                     seed: int = 7) -> DataFrame:
    """(customer_id, vector) user factors of implicit ALS on the scores of all purchases."""
    scores = cf_interactions(transactions, NO_TEST_DAYS)
    users = dense_index(scores, "customer_id", "u")
    items = dense_index(scores, "article_id", "i")
    ratings = scores.join(users, "customer_id").join(items, "article_id").select("u", "i", "score")
    model = ALS(rank=rank, regParam=reg, maxIter=iterations, implicitPrefs=True, userCol="u", itemCol="i",
                ratingCol="score", seed=seed, checkpointInterval=10).fit(ratings)
    return model.userFactors.join(users, model.userFactors["id"] == users["u"]) \
        .select("customer_id", F.col("features").alias("vector"))


def neighbor_recommendations(transactions: DataFrame, neighbours: int = 20, seeds: int = 3,
                             k: int = 20) -> DataFrame:
    """Unseen articles of each customer's nearest customers (cosine of learned factors,
    weighted by similarity and their purchases) plus articles similar to the
    customer's most bought ones; summed, scaled to 0..1 per customer, top ``k``."""
    tx = purchases(transactions)
    owned = _purchase_counts(tx)
    nn = exact_top_k(als_user_factors(transactions).checkpoint(), "customer_id", "vector", neighbours)
    theirs = owned.select(F.col("customer_id").alias("other_id"), "article_id", "w")
    from_nb = nn.join(theirs, "other_id").groupBy("customer_id", "article_id") \
        .agg(F.sum(F.col("similarity") * F.col("w")).alias("score"))
    top_owned = top_n_per_group(owned, ["customer_id"], [F.col("w").desc(), F.col("article_id")], seeds, "_r")
    edges = item_item_similarity(transactions).select(F.col("article_id").alias("_seed"),
                                                      F.col("other_id").alias("article_id"), "similarity")
    from_items = top_owned.select("customer_id", F.col("article_id").alias("_seed")).join(edges, "_seed") \
        .groupBy("customer_id", "article_id").agg(F.sum("similarity").alias("score"))
    u = from_nb.unionByName(from_items).groupBy("customer_id", "article_id").agg(F.sum("score").alias("score")) \
        .join(owned.select("customer_id", "article_id"), ["customer_id", "article_id"], "left_anti")
    w = Window.partitionBy("customer_id")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    scaled = u.withColumn("score", F.when(hi > lo, (F.col("score") - lo) / (hi - lo)).otherwise(F.lit(1.0)))
    top = top_n_per_group(scaled, ["customer_id"], [F.col("score").desc(), F.col("article_id")], k)
    return top.select("customer_id", F.col("rank").cast("int"), "article_id", "score")


def similar_customers_recommendations(transactions: DataFrame, events: DataFrame, neighbours: int = 20,
                                      k: int = 12) -> DataFrame:
    """Articles from the item-based lists of each customer's nearest customers in
    learned-factor space, weighted by similarity and their scores; customers
    without any get the trending articles."""
    nn = exact_top_k(als_user_factors(transactions).checkpoint(), "customer_id", "vector", neighbours)
    recs = item_based_recommendations(transactions).select(F.col("customer_id").alias("other_id"),
                                                            "article_id", F.col("score").alias("_s"))
    owned = _purchase_counts(purchases(transactions)).select("customer_id", "article_id")
    scored = nn.join(recs, "other_id").groupBy("customer_id", "article_id") \
        .agg(F.sum(F.col("similarity") * F.col("_s")).alias("score")) \
        .join(owned, ["customer_id", "article_id"], "left_anti")
    top = top_n_per_group(scored, ["customer_id"], [F.col("score").desc(), F.col("article_id")], k) \
        .select("customer_id", F.col("rank").cast("int"), "article_id", "score", F.lit("neighbours").alias("source"))
    trending = [(int(r["rank"]), r["article_id"], float(r["trend_score"]))
                for r in trending_articles(transactions, events, k=k).collect()]
    arr = F.array(*[F.struct(F.lit(a).alias("rank"), F.lit(b).alias("article_id"), F.lit(c).alias("score"))
                    for a, b, c in trending]) if trending else \
        F.array().cast("array<struct<rank:int,article_id:string,score:double>>")
    cold = purchases(transactions).select("customer_id").distinct() \
        .join(top.select("customer_id").distinct(), "customer_id", "left_anti") \
        .select("customer_id", F.inline(arr)).withColumn("source", F.lit("trending"))
    return top.unionByName(cold.select("customer_id", F.col("rank").cast("int"), "article_id", "score", "source"))


def write_recommendations(recs: DataFrame, path: str) -> None:
    """Replace a recommendation table, stamped with the run time."""
    recs.withColumn("updated_at", F.current_timestamp()).write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- neighbourhoods

def set_neighbours(counts: DataFrame, row: str, col: str, k: int, by_common: bool = False) -> DataFrame:
    """(a, b, similarity, common): for every ``row`` id its ``k`` nearest other ids by
    |A ∩ B| / sqrt(|A| |B|) of their ``col`` sets, or by |A ∩ B|, above 0, ties by id.

    Blocks of sets are compared at once. A best-seller or a reseller is one member of
    a set like any other, so neither makes pair rows."""
    sets = counts.groupBy(row).agg(F.collect_set(col).alias("members"))
    top = exact_top_k(sets, row, "members", k, block_rows=2048, binary=True, by_common=by_common)
    return top.where(F.col("similarity") > 0).select(F.col(row).alias("a"), F.col("other_id").alias("b"),
                                                     "similarity", "common")


def item_item_similarity(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Top-``k`` articles by cosine similarity of buyer sets."""
    counts, users, items = indexed_counts(purchases(transactions))
    top = set_neighbours(counts, "_i", "_u", k)
    w = Window.partitionBy("a").orderBy(F.col("similarity").desc(), F.col("b"))
    ia = items.select(F.col("_i").alias("a"), "article_id")
    ib = items.select(F.col("_i").alias("b"), F.col("article_id").alias("other_id"))
    return top.withColumn("rank", F.row_number().over(w)).join(ia, "a").join(ib, "b") \
        .select("article_id", F.col("rank").cast("int"), "other_id", "similarity",
                F.col("common").cast("bigint").alias("common_buyers"))


def _purchase_counts(tx: DataFrame) -> DataFrame:
    return tx.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("w"))


def indexed_counts(tx: DataFrame):
    """Purchase counts (_u, _i, w) on dense integer ids, with the two id maps.
    Ids follow the sort order of the original strings."""
    owned = _purchase_counts(tx)
    ids = dense_ids_for(owned, {"article_id": "_i", "customer_id": "_u"})
    items, users = ids["article_id"], ids["customer_id"]
    counts = owned.join(items, "article_id").join(users, "customer_id").select("_u", "_i", "w").checkpoint()
    return counts, users, items


def unseen_scores(offers: DataFrame) -> DataFrame:
    """(_u, _c, score): summed scores of articles offered to customers as (_u, _cs, _ss), lists of
    articles and of their scores. An article offered without a score is owned and left out.

    All lists of a customer meet in one place, so nothing is exchanged once they are unfolded."""
    each = offers.repartition("_u").select("_u", F.inline(F.arrays_zip("_cs", "_ss"))) \
        .groupBy("_u", F.col("_cs").alias("_c")).agg(F.sum("_ss").alias("score"), F.bool_or(F.isnull("_ss")).alias("_own"))
    return each.where(~F.col("_own")).drop("_own")


def item_based_from(tx: DataFrame, k: int = 12, neighbours: int = 20) -> DataFrame:
    """Item-based scores on integer ids; strings come back only for the final lists, which
    are stored, as most callers read them more than once."""
    counts, users, items = indexed_counts(tx)
    near = set_neighbours(counts, "_i", "_u", neighbours).groupBy(F.col("a").alias("_i")) \
        .agg(F.collect_list(F.struct("b", "similarity")).alias("_n"))
    scores = F.transform("_n.similarity", lambda s: s * F.col("w"))
    unscored = F.array(F.lit(None).cast("double"))
    offers = counts.join(near, "_i", "left").select(
        "_u", F.when(F.isnull("_n"), F.array("_i")).otherwise(F.concat(F.array("_i"), F.col("_n.b"))).alias("_cs"),
        F.when(F.isnull("_n"), unscored).otherwise(F.concat(unscored, scores)).alias("_ss"))
    fresh = unseen_scores(offers).withColumn("score", F.round("score", SCORE_DIGITS))
    top = top_n_per_group(fresh, ["_u"], [F.col("score").desc(), F.col("_c")], k)
    return (top.join(users, "_u").join(items.select(F.col("_i").alias("_c"), "article_id"), "_c")
            .select("customer_id", F.col("rank").cast("int"), "article_id", "score").checkpoint())


def item_based_recommendations(transactions: DataFrame, k: int = 12) -> DataFrame:
    """12 unseen articles per customer scored by item-item similarity × purchase counts."""
    return item_based_from(purchases(transactions), k)


def customer_neighbours(counts: DataFrame, neighbours: int = 20) -> DataFrame:
    """(_u, _v, similarity): each customer's nearest customers by the cosine of their
    article sets (similarity above 0, ties by id). Customer pairs meet through
    shared articles, and a best-seller bought by most customers would emit a
    quadratic number of pair rows; blocked 0/1 matrix products avoid that."""
    return set_neighbours(counts, "_u", "_i", neighbours) \
        .select(F.col("a").alias("_u"), F.col("b").alias("_v"), "similarity")


def user_based_recommendations(transactions: DataFrame, neighbours: int = 20, k: int = 12) -> DataFrame:
    """Unseen articles from each customer's most similar customers, similarity-weighted
    (all on integer ids; strings come back for the final lists)."""
    counts, users, items = indexed_counts(purchases(transactions))
    nb = customer_neighbours(counts, neighbours).checkpoint()
    denom = nb.groupBy("_u").agg(F.sum("similarity").alias("_den"))
    baskets = counts.groupBy(F.col("_u").alias("_v")).agg(F.collect_list(F.struct("_i", "w")).alias("_b"))
    # Customers are neighbours of themselves without a similarity: what they own gets no score.
    own = denom.select("_u", F.col("_u").alias("_v"), F.lit(None).cast("double").alias("similarity"))
    offers = nb.unionByName(own).join(baskets, "_v").select(
        "_u", F.col("_b._i").alias("_cs"), F.transform("_b.w", lambda w: F.col("similarity") * w).alias("_ss"))
    fresh = unseen_scores(offers).join(denom, "_u") \
        .withColumn("score", F.round(F.col("score") / F.col("_den"), SCORE_DIGITS))
    top = top_n_per_group(fresh, ["_u"], [F.col("score").desc(), F.col("_c")], k)
    return top.join(users, "_u").join(items.withColumnRenamed("_i", "_c"), "_c") \
        .select("customer_id", F.col("rank").cast("int"), "article_id", "score")


def also_bought(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Customers who bought this also bought: top ``k`` by share of the article's buyers."""
    counts, _, items = indexed_counts(purchases(transactions))
    # An article's buyers are the same for all its pairs, so the most common buyers are the largest share.
    pairs = set_neighbours(counts, "_i", "_u", k, by_common=True)
    buyers = counts.groupBy(F.col("_i").alias("a")).agg(F.count(F.lit(1)).alias("_buyers"))
    top = top_n_per_group(pairs, ["a"], [F.col("common").desc(), F.col("b")], k)
    ia = items.select(F.col("_i").alias("a"), "article_id")
    ib = items.select(F.col("_i").alias("b"), F.col("article_id").alias("other_id"))
    return top.join(buyers, "a").join(ia, "a").join(ib, "b").select(
        "article_id", F.col("rank").cast("int"), "other_id", F.col("common").alias("common_buyers"),
        (F.col("common") / F.col("_buyers")).alias("confidence"))


def popular_items(transactions: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` most purchased articles for customers without history."""
    per = purchases(transactions).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("buyers"))
    top = top_n_global(per, [F.col("purchases").desc(), F.col("article_id")], n)
    return top.select(F.col("rank").cast("int"), "article_id", "purchases", "buyers",
                      F.lit("NEW_USER").alias("reason"))


#: Weight of each score in a customer's affinity to an article.
AFFINITY_WEIGHTS = {"cf_score": 0.3, "event_score": 0.2, "trend_score": 0.15}


def weighted_present_mean(weights: dict[str, float]) -> Column:
    """Weighted mean of the score columns that are not null, so that a missing one is no penalty."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) * w for c, w in weights.items()), F.lit(0.0))
    present = sum((F.when(F.col(c).isNotNull(), w).otherwise(0.0) for c, w in weights.items()), F.lit(0.0))
    return F.when(present > 0, total / present)


def affinity_scores(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Affinity of every (customer, article) pair with a purchase or an event."""
    keys = ["customer_id", "article_id"]
    seen = events.where(F.col("customer_id").isNotNull() & F.col("article_id").isNotNull())
    rows = [source.select(F.lit(name).alias("_source"), F.col(row).alias("_row"), "customer_id",
                          canonical_article_id("article_id").alias("article_id"))
            for source, name, row in ((transactions, "cf_score", "transaction_id"), (seen, "event_score", "event_id"))]
    # Copies of a row have the same customer and article: rows are counted where they meet.
    counts = rows[0].unionByName(rows[1]).repartition(*keys).distinct().groupBy(*keys).agg(
        *[F.count_if(F.col("_source") == name).alias(name) for name in ("cf_score", "event_score")])
    most = Window.partitionBy("customer_id")
    pairs = counts.select(*keys, *[F.when(F.col(name) > 0, F.col(name) / F.max(name).over(most)).alias(name)
                                   for name in ("cf_score", "event_score")])
    sold = purchases(transactions).groupBy("article_id").agg(F.count(F.lit(1)).alias("_sold"))
    trend = sold.select("article_id", (F.col("_sold") / sold.select(F.max("_sold")).scalar()).alias("trend_score"))
    return pairs.join(trend, "article_id", "left") \
        .select(*keys, *AFFINITY_WEIGHTS, weighted_present_mean(AFFINITY_WEIGHTS).alias("score"))


def interaction_stats(transactions: DataFrame) -> DataFrame:
    tx = purchases(transactions)
    users = tx.select(F.count_distinct("customer_id")).scalar()
    items = tx.select(F.count_distinct("article_id")).scalar()
    nz = tx.select("customer_id", "article_id").distinct().select(F.count(F.lit(1))).scalar()
    return tx.sparkSession.range(1).select(
        users.alias("users"), items.alias("items"), nz.alias("nonzeros"),
        (F.lit(1.0) - nz / (users * items)).alias("sparsity"))


# ---------------------------------------------------------------- engagement feed

FEED_WEIGHTS = {"view": 1, "click": 2, "wishlist": 3, "cart": 4}


def personalized_feed(events: DataFrame, as_of=FEED_AS_OF, days: int = 30, decay: float = 0.95,
                      k: int = 12, stages=None) -> DataFrame:
    """Recent engagement score per (customer, article) with daily decay; top ``k`` per customer."""
    stages = stages or DEFAULT_STAGES
    t = ts_lit(as_of)
    ev = unique_events(events.where(
        F.col("customer_id").isNotNull() & F.col("article_id").isNotNull()
        & (F.col("created_at") >= t - F.expr(f"INTERVAL {days} DAYS")) & (F.col("created_at") < t)), canonical=True)
    w = F.lit(0)
    for stage, weight in FEED_WEIGHTS.items():
        w = F.when(F.col("etype").isin(stages[stage]), F.lit(weight)).otherwise(w)
    age = F.floor((F.unix_micros(t.cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp")))
                  / F.lit(86_400_000_000))
    per = ev.groupBy("customer_id", "article_id").agg(
        F.sum(w).alias("_base"), F.avg(F.pow(F.lit(decay), age)).alias("_decay"))
    per = per.where(F.col("_base") > 0).withColumn("score", F.col("_base") * F.col("_decay"))
    top = top_n_per_group(per, ["customer_id"], [F.col("score").desc(), F.col("article_id")], k)
    return top.select("customer_id", F.col("rank").cast("int"), "article_id", "score")


# ---------------------------------------------------------------- serving

def served_top_n(recs: DataFrame, fallback: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` stored recommendations per customer; customers without any get
    the first ``n`` fallback articles. The fallback list has at most ``n`` rows,
    so it travels as a literal array instead of a join."""
    personal = recs.where(F.col("rank") <= n).join(customers.select("customer_id"), "customer_id", "left_semi") \
        .select("customer_id", "rank", "article_id", F.lit("personal").alias("source"))
    top = [(int(r["rank"]), r["article_id"]) for r in
           fallback.where(F.col("rank") <= n).select("rank", "article_id").collect()]
    lit_list = F.array(*[F.struct(F.lit(rk).alias("rank"), F.lit(a).alias("article_id")) for rk, a in top]) \
        if top else F.array().cast("array<struct<rank:int,article_id:string>>")
    cold = customers.select("customer_id").join(recs.select("customer_id").distinct(), "customer_id", "left_anti") \
        .select("customer_id", F.inline(lit_list)).withColumn("source", F.lit("trending"))
    return personal.unionByName(cold.select("customer_id", "rank", "article_id", "source"))


def served_top_n_default(transactions: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    return served_top_n(item_based_recommendations(transactions), popular_items(transactions), customers, n)


# ---------------------------------------------------------------- content similarity

CONTENT_COLUMNS = ("prod_name", "product_type_name", "product_group_name", "graphical_appearance_name",
                   "colour_group_name", "department_name", "index_name", "section_name",
                   "garment_group_name", "detail_desc")


def content_vectors(articles: DataFrame, max_features: int = 500, price_weight: float = 0.05) -> DataFrame:
    """(article_id, vector): TF-IDF of the article text (1-2 grams, min_df 2, max_df 0.8)
    and the min-max scaled shop price, weighted 0.95 / 0.05."""
    arts = latest_articles(articles)
    cols = [c for c in CONTENT_COLUMNS if c in arts.columns]
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    docs = arts.select("article_id", text.alias("text"), shop_price("price").cast("double").alias("_p"))
    # Checkpoints cut the lineage: the weights and vectors are read several times.
    w = tfidf(docs, "article_id", "text", max_features=max_features, min_df=2, max_df=0.8,
              ngram=(1, 2)).checkpoint()
    vocab = w.select(F.count_distinct("term")).first()[0]
    dense = dense_vectors(w, "article_id", vocab)
    lo = docs.select(F.min("_p")).scalar()
    hi = docs.select(F.max("_p")).scalar()
    price = docs.select("article_id", F.coalesce((F.col("_p") - lo) / (hi - lo + F.lit(1e-9)), F.lit(0.0))
                        .alias("_ps"))
    joined = docs.select("article_id").join(dense, "article_id", "left").join(price, "article_id", "left")
    vec = F.coalesce(F.col("vector"), F.array_repeat(F.lit(0.0), F.lit(int(vocab))))
    return joined.select("article_id", F.concat(F.transform(vec, lambda x: x * (1 - price_weight)),
                                                F.array(F.col("_ps") * price_weight)).alias("vector")) \
        .checkpoint()


def content_similar_items(articles: DataFrame, k: int = 10) -> DataFrame:
    """For every article, the ``k`` most similar other articles by content (similarity > 0)."""
    top = exact_top_k(content_vectors(articles), "article_id", "vector", k)
    return top.where(F.col("similarity") > 0).select(
        "article_id", "rank", F.col("other_id").alias("similar_article_id"),
        F.col("similarity").alias("similarity_score"))


def you_may_also_like(articles: DataFrame, n: int = 10, pool: int = 50) -> DataFrame:
    """Content-similar articles kept to the same product group and index group;
    when fewer than n/2 survive, the unfiltered top ``n`` is served instead."""
    arts = latest_articles(articles).select("article_id", "product_group_name", "index_group_name")
    sim = content_similar_items(articles, pool)
    other = arts.select(F.col("article_id").alias("similar_article_id"),
                        F.col("product_group_name").alias("_og"), F.col("index_group_name").alias("_oi"))
    j = sim.join(arts, "article_id").join(other, "similar_article_id")
    same = (F.col("_og") == F.col("product_group_name")) & (F.col("_oi") == F.col("index_group_name"))
    j = j.withColumn("_same", F.coalesce(same, F.lit(False)))
    kept = j.groupBy("article_id").agg(F.count_if("_same").alias("_kept"))
    j = j.join(kept, "article_id").withColumn(
        "filtered", F.col("_kept") >= F.lit(n / 2.0))
    cand = j.where(~F.col("filtered") | F.col("_same"))
    top = top_n_per_group(cand, ["article_id"], [F.col("similarity_score").desc(), F.col("similar_article_id")],
                          n, "position")
    return top.select("article_id", F.col("position").cast("int").alias("rank"), "similar_article_id",
                      "similarity_score", "filtered")


# ---------------------------------------------------------------- trending and blends

TREND_EVENT_WEIGHTS = {"view": 1, "click": 2, "cart": 3}


def trending_articles(transactions: DataFrame, events: DataFrame, days: int = 7, k: int | None = None) -> DataFrame:
    """Trend score per article: recent daily sales sums and their growth (70 %) plus a
    normalised event score of the last ``days`` days (30 %)."""
    tx = purchases(transactions, drop_null_date=True)
    daily = tx.groupBy("article_id", "t_dat").agg(F.count(F.lit(1)).alias("s"))
    w = Window.partitionBy("article_id").orderBy(F.col("t_dat").desc())
    r = daily.withColumn("_i", F.row_number().over(w))
    per = r.groupBy("article_id").agg(
        F.sum(F.when(F.col("_i") <= 7, F.col("s"))).alias("s7"),
        F.sum(F.when(F.col("_i") <= 30, F.col("s"))).alias("s30"),
        F.sum(F.when((F.col("_i") > 7) & (F.col("_i") <= 14), F.col("s"))).alias("prev7"),
        F.count(F.lit(1)).alias("rows"))
    growth = F.when((F.col("rows") >= 14) & (F.col("prev7") > 0),
                    (F.col("s7") - F.col("prev7")) / F.col("prev7")).otherwise(F.lit(0.0))
    per = per.withColumn("growth_rate", growth) \
        .withColumn("_sales", 0.6 * F.col("s7") + 0.3 * F.col("s30") + 0.1 * F.greatest(growth, F.lit(0.0)))
    top_sales = per.select(F.max("_sales")).scalar()
    named = events.where(F.col("article_id").isNotNull())
    last = named.select(F.max("created_at")).scalar()
    ev = unique_events(named.where(F.col("created_at") > last - F.expr(f"INTERVAL {days} DAYS")), canonical=True)
    ew = F.lit(0)
    for stage, weight in TREND_EVENT_WEIGHTS.items():
        ew = F.when(F.col("etype").isin(DEFAULT_STAGES[stage]), F.lit(weight)).otherwise(ew)
    es = ev.groupBy("article_id").agg(F.sum(ew).alias("_ev"))
    top_ev = es.select(F.max("_ev")).scalar()
    out = per.join(es, "article_id", "left").select(
        "article_id", "growth_rate",
        (0.7 * F.coalesce(F.col("_sales") / top_sales, F.lit(0.0))
         + 0.3 * F.coalesce(F.col("_ev") / top_ev, F.lit(0.0))).alias("trend_score"))
    ranked = global_row_number(out, [F.col("trend_score").desc(), F.col("article_id")], "rank")
    if k:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "article_id", "trend_score", "growth_rate")


def _normalised(signal: DataFrame, name: str) -> DataFrame:
    """Scores divided by the customer's largest score (1 / rank when all are 0)."""
    w = Window.partitionBy("customer_id")
    mx = F.max(F.abs("score")).over(w)
    return signal.select("customer_id", "article_id", F.lit(name).alias("signal"),
                         F.when(mx > 0, F.col("score") / mx).otherwise(1.0 / F.col("rank")).alias("score"))


HYBRID_WEIGHTS = {"item_based": 0.3, "user_based": 0.2, "content": 0.2, "also_bought": 0.15, "trending": 0.15}


def content_for_customers(tx: DataFrame, similar: DataFrame, k: int = 12) -> DataFrame:
    """Unseen articles most similar in content to what each customer bought."""
    owned = _purchase_counts(tx)
    s = similar.select("article_id", F.col("similar_article_id").alias("candidate"), "similarity_score")
    scored = owned.join(s, "article_id").groupBy("customer_id", "candidate") \
        .agg(F.sum("similarity_score").alias("score"))
    fresh = scored.join(owned.select("customer_id", F.col("article_id").alias("candidate")),
                        ["customer_id", "candidate"], "left_anti")
    top = top_n_per_group(fresh, ["customer_id"], [F.col("score").desc(), F.col("candidate")], k)
    return top.select("customer_id", "rank", F.col("candidate").alias("article_id"), "score")


def also_bought_for_customers(tx: DataFrame, pairs: DataFrame, k: int = 12) -> DataFrame:
    owned = _purchase_counts(tx)
    p = pairs.select("article_id", F.col("other_id").alias("candidate"), "confidence")
    scored = owned.join(p, "article_id").groupBy("customer_id", "candidate") \
        .agg(F.sum("confidence").alias("score"))
    fresh = scored.join(owned.select("customer_id", F.col("article_id").alias("candidate")),
                        ["customer_id", "candidate"], "left_anti")
    top = top_n_per_group(fresh, ["customer_id"], [F.col("score").desc(), F.col("candidate")], k)
    return top.select("customer_id", "rank", F.col("candidate").alias("article_id"), "score")


def preferred_category(tx: DataFrame, articles: DataFrame) -> DataFrame:
    arts = latest_articles(articles).select("article_id", "category_id")
    counts = tx.join(arts, "article_id").where(F.col("category_id").isNotNull()) \
        .groupBy("customer_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counts, ["customer_id"], [F.col("n").desc(), F.col("category_id")], 1)
    return top.select("customer_id", F.col("category_id").alias("preferred_category"))


def hybrid_recommendations(transactions: DataFrame, events: DataFrame, articles: DataFrame,
                           weights: dict[str, float] | None = None, boost: float = 1.2,
                           k: int = 12) -> DataFrame:
    """Blend five recommenders per customer: each signal is scaled to 0..1 per customer,
    weighted, summed per article (one groupBy over the union), boosted 1.2× in the
    customer's preferred category; the top ``k`` articles are kept."""
    weights = weights or HYBRID_WEIGHTS
    tx = purchases(transactions)
    buyers = tx.select("customer_id").distinct()
    trending = trending_articles(transactions, events, k=k)
    top_trend = [(int(r["rank"]), r["article_id"], float(r["trend_score"])) for r in trending.collect()]
    arr = F.array(*[F.struct(F.lit(a).alias("rank"), F.lit(b).alias("article_id"), F.lit(c).alias("score"))
                    for a, b, c in top_trend]) if top_trend else \
        F.array().cast("array<struct<rank:int,article_id:string,score:double>>")
    trend_sig = buyers.select("customer_id", F.inline(arr))
    similar = content_similar_items(articles, k)
    signals = [
        _normalised(item_based_from(tx, k), "item_based"),
        _normalised(user_based_recommendations(transactions, k=k), "user_based"),
        _normalised(content_for_customers(tx, similar, k), "content"),
        _normalised(also_bought_for_customers(tx, also_bought(transactions), k), "also_bought"),
        _normalised(trend_sig, "trending"),
    ]
    u = signals[0]
    for s in signals[1:]:
        u = u.unionByName(s)
    wmap = F.create_map(*[x for kv in weights.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    blended = u.withColumn("_w", F.col("score") * F.element_at(wmap, F.col("signal"))) \
        .groupBy("customer_id", "article_id").agg(F.sum("_w").alias("score"))
    cats = latest_articles(articles).select("article_id", "category_id")
    pref = preferred_category(tx, articles)
    blended = blended.join(cats, "article_id", "left").join(pref, "customer_id", "left") \
        .withColumn("final_score", F.when(F.col("category_id") == F.col("preferred_category"),
                                          F.col("score") * boost).otherwise(F.col("score")))
    top = top_n_per_group(blended, ["customer_id"], [F.col("final_score").desc(), F.col("article_id")], k)
    return top.select("customer_id", F.col("rank").cast("int"), "article_id", "final_score")


def blend_lists(primary: DataFrame, secondary: DataFrame, w1: float = 0.7, w2: float = 0.3,
                k: int = 12, key: str = "customer_id") -> DataFrame:
    """Scale each list by its own maximum per key, weight, and let secondary
    articles count only when absent from the primary list."""
    def scaled(df, w, tag):
        mx = F.max(F.abs("score")).over(Window.partitionBy(key))
        return df.select(key, "article_id", F.lit(tag).alias("signal"),
                         (F.when(mx > 0, F.col("score") / mx).otherwise(1.0 / F.col("rank")) * w).alias("score"))
    p = scaled(primary, w1, "primary")
    s = scaled(secondary, w2, "secondary").join(p.select(key, "article_id"), [key, "article_id"], "left_anti")
    u = p.unionByName(s)
    top = top_n_per_group(u, [key], [F.col("score").desc(), F.col("article_id")], k)
    return top.select(key, F.col("rank").cast("int"), "article_id", "score", "signal")


def hybrid_item_recommendations(transactions: DataFrame, articles: DataFrame, n: int = 10) -> DataFrame:
    """Item-page list: co-purchase edges (0.6) blended with content edges (0.4)."""
    cf = also_bought(transactions, n).select("article_id", "rank", F.col("other_id").alias("_o"),
                                            F.col("confidence").alias("score"))
    cb = content_similar_items(articles, n).select("article_id", "rank", F.col("similar_article_id").alias("_o"),
                                                   F.col("similarity_score").alias("score"))
    blended = blend_lists(cf.withColumnRenamed("_o", "_x").withColumnRenamed("article_id", "base_id")
                          .withColumnRenamed("_x", "article_id"),
                          cb.withColumnRenamed("_o", "_x").withColumnRenamed("article_id", "base_id")
                          .withColumnRenamed("_x", "article_id"), 0.6, 0.4, n, key="base_id")
    return blended.select(F.col("base_id").alias("article_id"), "rank", F.col("article_id").alias("other_id"),
                          "score", "signal")


def routed_recommendations(transactions: DataFrame, events: DataFrame, articles: DataFrame,
                           customers: DataFrame | None = None, k: int = 12) -> DataFrame:
    """Route each customer by history: collaborative + trending for customers with
    collaborative recommendations, content + trending for other buyers, trending alone
    for everyone else."""
    tx = purchases(transactions)
    cf = item_based_from(tx, k)
    content = content_for_customers(tx, content_similar_items(articles, k), k)
    trending = trending_articles(transactions, events, k=k)
    top = [(int(r["rank"]), r["article_id"], float(r["trend_score"])) for r in trending.collect()]
    arr = F.array(*[F.struct(F.lit(a).alias("rank"), F.lit(b).alias("article_id"), F.lit(c).alias("score"))
                    for a, b, c in top]) if top else \
        F.array().cast("array<struct<rank:int,article_id:string,score:double>>")
    everyone = tx.select("customer_id").distinct()
    if customers is not None:
        everyone = everyone.unionByName(customers.select("customer_id")).distinct()
    trend_all = everyone.select("customer_id", F.inline(arr))
    warm = cf.select("customer_id").distinct()
    cold_hist = content.select("customer_id").distinct().join(warm, "customer_id", "left_anti")
    a = blend_lists(cf, trend_all.join(warm, "customer_id", "left_semi"), k=k).withColumn("route", F.lit("collaborative"))
    b = blend_lists(content.join(cold_hist, "customer_id", "left_semi"),
                    trend_all.join(cold_hist, "customer_id", "left_semi"), k=k).withColumn("route", F.lit("content"))
    rest = trend_all.join(warm, "customer_id", "left_anti").join(cold_hist, "customer_id", "left_anti") \
        .select("customer_id", F.col("rank").cast("int"), "article_id", "score",
                F.lit("primary").alias("signal"), F.lit("trending").alias("route"))
    return a.unionByName(b).unionByName(rest)


# ---------------------------------------------------------------- runners

def _run(fn, *tables, **kw):
    def runner(spark: SparkSession, base: str) -> DataFrame:
        s = Shop(spark, base)
        return fn(*[getattr(s, t) for t in tables], **kw)
    runner.__name__ = f"run_{fn.__name__}"
    runner.__doc__ = fn.__doc__
    return runner


run_cf_interactions = _run(cf_interactions, "transactions")


def run_als_recommendations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replaces the recommendation table, stamped with the run time."""
    path = f"{output_folder(spark, out)}/als_recommendations"
    write_recommendations(als_recommendations(Shop(spark, base).transactions), path)
    return spark.read.parquet(path).drop("updated_at")


run_item_item_similarity = _run(item_item_similarity, "transactions")
run_item_based_recommendations = _run(item_based_recommendations, "transactions")
run_user_based_recommendations = _run(user_based_recommendations, "transactions")
run_also_bought = _run(also_bought, "transactions")
run_popular_items = _run(popular_items, "transactions")
run_interaction_stats = _run(interaction_stats, "transactions")
run_affinity_scores = _run(affinity_scores, "transactions", "site_events")
run_personalized_feed = _run(personalized_feed, "site_events")
run_served_top_n = _run(served_top_n_default, "transactions", "customers")
run_content_similar_items = _run(content_similar_items, "articles")
run_you_may_also_like = _run(you_may_also_like, "articles")
run_trending_articles = _run(trending_articles, "transactions", "site_events")
run_hybrid_recommendations = _run(hybrid_recommendations, "transactions", "site_events", "articles")
run_neighbor_recommendations = _run(neighbor_recommendations, "transactions")
run_similar_customers_recommendations = _run(similar_customers_recommendations, "transactions", "site_events")
run_hybrid_item_recommendations = _run(hybrid_item_recommendations, "transactions", "articles")
run_routed_recommendations = _run(routed_recommendations, "transactions", "site_events", "articles", "customers")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CF_INTERACTIONS_SQL = f"""
WITH {TX_SQL}, d AS (SELECT max(t_dat) AS d FROM tx)
SELECT customer_id, article_id, count(*) AS purchases,
       sum(CAST(coalesce(price, 0) AS DOUBLE) * 100 * exp(-date_diff('day', t_dat, d) / 30.0) * 40) AS score
FROM tx, d WHERE t_dat < d - 7 GROUP BY 1, 2"""

PAIRS_SQL = f"""{TX_ALL_SQL},
b AS (SELECT DISTINCT customer_id, article_id FROM tx_all),
deg AS (SELECT article_id, count(*) AS n FROM b GROUP BY 1),
pc AS (SELECT x.article_id AS a, y.article_id AS b, count(*) AS common FROM b x JOIN b y
       ON x.customer_id = y.customer_id AND x.article_id <> y.article_id GROUP BY 1, 2),
sims AS (SELECT pc.*, common / sqrt(da.n * db.n) AS similarity, common / da.n AS confidence FROM pc
         JOIN deg da ON da.article_id = pc.a JOIN deg db ON db.article_id = pc.b)"""

ITEM_ITEM_SIMILARITY_SQL = f"""
WITH {PAIRS_SQL}
SELECT a AS article_id, rank, b AS other_id, similarity, common AS common_buyers FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM sims) WHERE rank <= 20"""

ALSO_BOUGHT_SQL = f"""
WITH {PAIRS_SQL}
SELECT a AS article_id, rank, b AS other_id, common AS common_buyers, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY confidence DESC, common DESC, b) AS rank FROM sims)
WHERE rank <= 10"""

ITEM_BASED_RECOMMENDATIONS_SQL = f"""
WITH {PAIRS_SQL},
edges AS (SELECT a, b, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rk FROM sims) WHERE rk <= 20),
w AS (SELECT customer_id, article_id, count(*) AS w FROM tx_all GROUP BY 1, 2),
sc AS (SELECT w.customer_id, e.b AS article_id, round(sum(e.similarity * w.w), 12) AS score FROM w
       JOIN edges e ON e.a = w.article_id GROUP BY 1, 2),
fresh AS (SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = sc.customer_id
                                             AND w.article_id = sc.article_id))
SELECT customer_id, rank, article_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id) AS rank FROM fresh)
WHERE rank <= 12"""

USER_BASED_RECOMMENDATIONS_SQL = f"""
WITH {TX_ALL_SQL},
b AS (SELECT DISTINCT customer_id, article_id FROM tx_all),
deg AS (SELECT customer_id, count(*) AS n FROM b GROUP BY 1),
pc AS (SELECT x.customer_id AS u, y.customer_id AS v, count(*) AS common FROM b x JOIN b y
       ON x.article_id = y.article_id AND x.customer_id <> y.customer_id GROUP BY 1, 2),
sims AS (SELECT u, v, common / sqrt(du.n * dv.n) AS sim FROM pc JOIN deg du ON du.customer_id = u
         JOIN deg dv ON dv.customer_id = v),
nb AS (SELECT u, v, sim FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY sim DESC, v) AS rk FROM sims
                            WHERE sim > 0) WHERE rk <= 20),
den AS (SELECT u, sum(sim) AS s FROM nb GROUP BY 1),
w AS (SELECT customer_id, article_id, count(*) AS w FROM tx_all GROUP BY 1, 2),
sc AS (SELECT nb.u AS customer_id, w.article_id, sum(nb.sim * w.w) AS num FROM nb JOIN w ON w.customer_id = nb.v
       GROUP BY 1, 2),
fresh AS (SELECT sc.customer_id, sc.article_id, round(sc.num / den.s, 12) AS score FROM sc
          JOIN den ON den.u = sc.customer_id
          WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = sc.customer_id AND w.article_id = sc.article_id))
SELECT customer_id, rank, article_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id) AS rank FROM fresh)
WHERE rank <= 12"""

POPULAR_ITEMS_SQL = f"""
WITH {TX_ALL_SQL},
p AS (SELECT article_id, count(*) AS purchases, count(DISTINCT customer_id) AS buyers FROM tx_all GROUP BY 1)
SELECT rank, article_id, purchases, buyers, 'NEW_USER' AS reason FROM (
  SELECT *, row_number() OVER (ORDER BY purchases DESC, article_id) AS rank FROM p) WHERE rank <= 12"""

INTERACTION_STATS_SQL = f"""
WITH {TX_ALL_SQL},
s AS (SELECT count(DISTINCT customer_id) AS users, count(DISTINCT article_id) AS items,
             (SELECT count(*) FROM (SELECT DISTINCT customer_id, article_id FROM tx_all)) AS nonzeros FROM tx_all)
SELECT users, items, nonzeros, 1 - nonzeros / (users * items) AS sparsity FROM s"""

PERSONALIZED_FEED_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT customer_id, {canon_sql('article_id')} AS article_id, etype,
             floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - created_at) / 86400) AS age FROM ev
      WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
        AND created_at >= TIMESTAMP '2024-12-02 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'),
p AS (SELECT customer_id, article_id,
             sum(CASE etype WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'wishlist' THEN 3 WHEN 'add_to_cart' THEN 4
                            WHEN 'cart' THEN 4 ELSE 0 END) AS base, avg(pow(0.95, age)) AS decay FROM e GROUP BY 1, 2)
SELECT customer_id, rank, article_id, score FROM (
  SELECT customer_id, article_id, base * decay AS score,
         row_number() OVER (PARTITION BY customer_id ORDER BY base * decay DESC, article_id) AS rank
  FROM p WHERE base > 0) WHERE rank <= 12"""

SERVED_TOP_N_SQL = f"""
WITH recs AS ({ITEM_BASED_RECOMMENDATIONS_SQL}),
pop AS ({POPULAR_ITEMS_SQL})
SELECT c.customer_id, r.rank, r.article_id, 'personal' AS source FROM customers c JOIN recs r USING (customer_id)
WHERE r.rank <= 5
UNION ALL
SELECT c.customer_id, p.rank, p.article_id, 'trending' FROM customers c, pop p
WHERE p.rank <= 5 AND c.customer_id NOT IN (SELECT customer_id FROM recs)"""

AFFINITY_SCORES_SQL = f"""
WITH {TX_ALL_SQL}, {EVENTS_SQL},
t AS (SELECT customer_id, article_id, count(*) AS n FROM tx_all GROUP BY 1, 2),
e AS (SELECT customer_id, {canon_sql('article_id')} AS article_id, count(*) AS n FROM ev
      WHERE customer_id IS NOT NULL AND article_id IS NOT NULL GROUP BY 1, 2),
cf AS (SELECT *, n / max(n) OVER (PARTITION BY customer_id) AS cf_score FROM t),
es AS (SELECT *, n / max(n) OVER (PARTITION BY customer_id) AS event_score FROM e),
tr AS (SELECT article_id, n / max(n) OVER () AS trend_score FROM (SELECT article_id, count(*) AS n FROM tx_all GROUP BY 1))
SELECT customer_id, article_id, cf_score, event_score, trend_score,
       (coalesce(cf_score, 0) * 0.3 + coalesce(event_score, 0) * 0.2 + coalesce(trend_score, 0) * 0.15)
       / (CASE WHEN cf_score IS NULL THEN 0 ELSE 0.3 END + CASE WHEN event_score IS NULL THEN 0 ELSE 0.2 END
          + CASE WHEN trend_score IS NULL THEN 0 ELSE 0.15 END) AS score
FROM cf FULL JOIN es USING (customer_id, article_id) LEFT JOIN tr USING (article_id)"""
