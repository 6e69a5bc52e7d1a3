"""Customer segmentation: behaviour features, category preferences, feature
profiling, standardisation, clustering sweeps, mixture segments and labels."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.dates import date_lit
from atelier.functions.ids import canonical_article_id
from atelier.operators import clustering
from atelier.operators.quantiles import exact_quantiles
from atelier.operators.ranking import exact_ntile
from atelier.plans.sales import top_n_global
from atelier.sources.conformed import (EVENTS_SQL, LATEST_ARTICLES_SQL, TX_SQL, canon_sql, latest_articles, unique_events,
                                       unique_transactions)
from atelier.sources.tables import Shop, read_optional
from atelier.sources.writers import output_folder, stored

SEG_AS_OF = "2025-01-01"
FEATURES = ["recency_days", "frequency", "monetary", "cat_top1", "cat_top2", "cat_top3", "total_events",
            "unique_sessions", "purchase_count", "avg_price", "conversion", "has_purchase"]
NO_PURCHASE_RECENCY = 9999
SEGMENT_NAMES = ("High-Value Loyalists", "Steady Buyers", "Dormant")


def event_categories(events: DataFrame, articles: DataFrame, categories: DataFrame) -> DataFrame:
    """Events (once per id, known customer) with the name of the parent of their
    article's category, 'unknown' when any link is missing."""
    ev = unique_events(events).where(F.col("customer_id").isNotNull())
    arts = latest_articles(articles).select(F.col("article_id").alias("_aid"), "category_id")
    c = categories.dropDuplicates(["category_id"])
    cat = c.select(F.col("category_id").alias("_cid"), F.col("parent_category_id").alias("_pid"))
    par = c.select(F.col("category_id").alias("_pcid"), F.col("name").alias("_pname"))
    j = ev.join(arts, canonical_article_id(ev["article_id"]) == F.col("_aid"), "left") \
        .join(cat, F.col("category_id") == F.col("_cid"), "left") \
        .join(par, F.col("_pid") == F.col("_pcid"), "left")
    return j.withColumn("category", F.coalesce(F.col("_pname"), F.lit("unknown")))


def top_categories(ev_cat: DataFrame, n: int) -> list[str]:
    """The ``n`` categories with most events (ties by name); at most n names reach the driver."""
    counts = ev_cat.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    return [r["category"] for r in top_n_global(counts, [F.col("_n").desc(), F.col("category")], n)
            .orderBy("rank").collect()]


def category_preference_pivot(events: DataFrame, articles: DataFrame, categories: DataFrame,
                              top_n: int = 20) -> DataFrame:
    """Per customer, events in each of the ``top_n`` most active parent categories (long form)."""
    ev = event_categories(events, articles, categories)
    keep = top_categories(ev, top_n)
    return ev.where(F.col("category").isin(keep)).groupBy("customer_id", "category") \
        .agg(F.count(F.lit(1)).alias("events"))


def segmentation_features(transactions: DataFrame, events: DataFrame, articles: DataFrame,
                          categories: DataFrame, as_of=SEG_AS_OF) -> DataFrame:
    """The twelve behaviour features per customer seen in sales or events."""
    tx = unique_transactions(transactions, canonical=False)
    t = tx.groupBy("customer_id").agg(
        F.datediff(date_lit(as_of), F.max("t_dat")).alias("_rec"), F.count(F.lit(1)).alias("_cnt"),
        F.sum(F.col("price").cast("double")).alias("_mon"), F.avg(F.col("price").cast("double")).alias("_avg"))
    ev = event_categories(events, articles, categories)
    top3 = top_categories(ev, 3)
    aggs = [F.count(F.lit(1)).alias("total_events"), F.count_distinct("session_id").alias("unique_sessions")]
    for i in range(3):
        name = top3[i] if i < len(top3) else None
        aggs.append((F.count_if(F.col("category") == name) if name is not None else F.lit(0))
                    .cast("bigint").alias(f"cat_top{i + 1}"))
    e = ev.groupBy("customer_id").agg(*aggs)
    ids = t.select("customer_id").unionByName(e.select("customer_id")).distinct()
    j = ids.join(t, "customer_id", "left").join(e, "customer_id", "left")
    cnt = F.coalesce("_cnt", F.lit(0)).cast("bigint")
    tot = F.coalesce("total_events", F.lit(0)).cast("bigint")
    return j.select(
        "customer_id", F.coalesce("_rec", F.lit(NO_PURCHASE_RECENCY)).cast("int").alias("recency_days"),
        cnt.alias("frequency"), F.coalesce("_mon", F.lit(0.0)).alias("monetary"),
        *[F.coalesce(f"cat_top{i}", F.lit(0)).cast("bigint").alias(f"cat_top{i}") for i in (1, 2, 3)],
        tot.alias("total_events"), F.coalesce("unique_sessions", F.lit(0)).cast("bigint").alias("unique_sessions"),
        cnt.alias("purchase_count"), F.coalesce("_avg", F.lit(0.0)).alias("avg_price"),
        F.when(tot > 0, cnt / tot).otherwise(F.lit(0.0)).alias("conversion"),
        F.when(cnt > 0, 1).otherwise(0).cast("int").alias("has_purchase"))


def segmentation_features_full(transactions: DataFrame, events: DataFrame, articles: DataFrame, categories: DataFrame,
                               orders: DataFrame, order_items: DataFrame, wishlist: DataFrame, returns: DataFrame,
                               customers: DataFrame, as_of=SEG_AS_OF) -> DataFrame:
    """The wide feature table: orders, baskets, categories, sessions, wishlist, carts, returns and
    tenure of every customer seen in sales or events. Each side is reduced to one row per
    customer before it is joined."""
    base = segmentation_features(transactions, events, articles, categories, as_of)
    days = unique_transactions(transactions, canonical=False).groupBy("customer_id").agg(
        F.count_distinct("t_dat").alias("total_orders"))
    lines = order_items.groupBy("order_id").agg(F.sum("quantity").alias("_q"), F.sum("line_total").alias("_v"))
    baskets = orders.join(lines, "order_id", "left").groupBy("customer_id").agg(
        F.avg(F.col("_q").cast("double")).alias("avg_basket_size"),
        F.avg(F.coalesce("_v", "total_amount").cast("double")).alias("avg_basket_value"))
    seen = unique_events(events).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.count_distinct(F.when(F.col("etype").isin("add_to_cart", "cart"), F.col("session_id"))).alias("cart_sessions"))
    wishes = wishlist.groupBy("customer_id").agg(F.count(F.lit(1)).alias("wishlist_count"))
    back = returns.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_returns"))
    tenure = customers.select("customer_id", F.datediff(date_lit(as_of), F.to_date("signup_date")).alias("tenure_days"))
    for side in (days, baskets, seen, wishes, back, tenure):
        base = base.join(side, "customer_id", "left")

    def number(name: str, kind: str = "bigint") -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    returned = F.when(F.col("total_orders") > 0, F.coalesce("_returns", F.lit(0)) / F.col("total_orders")).otherwise(0.0)
    return base.select(
        "customer_id", "recency_days", number("total_orders"), F.col("frequency").alias("total_items"),
        F.col("monetary").alias("lifetime_value"), "avg_price", number("avg_basket_size", "double"),
        number("avg_basket_value", "double"), "cat_top1", "cat_top2", "cat_top3", "total_events", "unique_sessions",
        "conversion", number("active_days"), number("wishlist_count"), number("cart_sessions"),
        returned.alias("return_rate"), number("tenure_days", "int"))


def feature_summary(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """count, mean, sample std, min, seven interpolated percentiles and max per feature."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    q = exact_quantiles(features, cols, probs)
    basic = features.agg(*[x for c in cols for x in (
        F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
        F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max"))]).first()
    rows = []
    for c in cols:
        rows.append((c, basic[f"{c}__n"], basic[f"{c}__mean"], basic[f"{c}__std"], basic[f"{c}__min"],
                     *q[c], basic[f"{c}__max"]))
    schema = "feature string, count bigint, mean double, std double, min double, p01 double, p05 double, " \
             "p25 double, p50 double, p75 double, p95 double, p99 double, max double"
    return features.sparkSession.createDataFrame(rows, schema)


def feature_correlations(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every ordered feature pair, computed in one aggregate pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = features.agg(
        *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd") for c in cols]).first()
    out = []
    for a, b in pairs:
        sa, sb, cv = row[f"{a}__sd"], row[f"{b}__sd"], row[f"{a}__{b}"]
        v = None if not sa or not sb or cv is None else max(-1.0, min(1.0, cv / (sa * sb)))
        out.append((a, b, v))
        if a != b:
            out.append((b, a, v))
    return features.sparkSession.createDataFrame(out, "feature_a string, feature_b string, correlation double")


def standardize_features(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """(x - mean) / population deviation per column; 0 where the column does not vary."""
    st = features.agg(*[x for c in cols for x in (F.avg(F.col(c).cast("double")).alias(f"{c}__m"),
                                                  F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s"))]).first()
    exprs = []
    for c in cols:
        m, s = st[f"{c}__m"], st[f"{c}__s"]
        if not s:
            exprs.append(F.lit(0.0).alias(c))
        else:
            exprs.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
    return features.select("customer_id", *exprs)


def kmeans_sweep(z: DataFrame, ks=range(3, 13), cols: list[str] = FEATURES, seed: int = 7) -> DataFrame:
    labelled = vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(z).checkpoint()
    labels = [f"_label{k}" for k in ks]
    for k, label in zip(ks, labels):
        labelled = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol=label).fit(vec).transform(labelled)
    found = clustering.scores(labelled.select("customer_id", *labels, *cols).checkpoint(), "customer_id", labels, cols)
    rows = [(k, s["silhouette"], s["davies_bouldin"], s["calinski_harabasz"]) for k, s in zip(ks, found)]
    best = max(rows, key=lambda r: (r[1] if r[1] is not None else -2))[0]
    out = [(k, si, db, ch, k == best) for k, si, db, ch in rows]
    return z.sparkSession.createDataFrame(
        out, "k int, silhouette double, davies_bouldin double, calinski_harabasz double, best boolean")


def gmm_sweep(z: DataFrame, ks=range(3, 8), kinds=("diag", "tied"), cols: list[str] = FEATURES,
              seed: int = 7) -> DataFrame:
    fits = [(k, kind) for k in ks for kind in kinds]
    models = {f"_{kind}{k}": clustering.gaussian_mixture(z, cols, k, kind, seed=seed, max_iter=30, tol=1e-3)
              for k, kind in fits}
    labelled = clustering.with_components(z.select("customer_id", *cols), models).checkpoint()
    rows = [(k, kind, s["silhouette"], s["davies_bouldin"], s["calinski_harabasz"])
            for (k, kind), s in zip(fits, clustering.scores(labelled, "customer_id", list(models), cols))]
    best = max(range(len(rows)), key=lambda i: (rows[i][2] if rows[i][2] is not None else -2))
    out = [(k, kind, si, db, ch, i == best) for i, (k, kind, si, db, ch) in enumerate(rows)]
    return z.sparkSession.createDataFrame(
        out, "k int, covariance string, silhouette double, davies_bouldin double, calinski_harabasz double, "
             "best boolean")


def cluster_scores(z: DataFrame, features: DataFrame, groups: int = 4, cols: list[str] = FEATURES) -> DataFrame:
    """Scores of a labelling; the stand-in label is each customer's frequency quartile."""
    lab = exact_ntile(features.select("customer_id", "frequency"),
                      [F.col("frequency"), F.col("customer_id")], groups, "_label").select("customer_id", "_label")
    labelled = z.join(lab, "customer_id").checkpoint()
    s, = clustering.scores(labelled, "customer_id", ["_label"], cols)
    return z.sparkSession.createDataFrame([(s["silhouette"], s["davies_bouldin"], s["calinski_harabasz"])],
                                          "silhouette double, davies_bouldin double, calinski_harabasz double")


def label_segments(profiles: DataFrame, segment: str = "segment", by: str = "monetary") -> DataFrame:
    """Business names by mean monetary: top 'High-Value Loyalists', bottom 'Dormant',
    the rest 'Steady Buyers' (profiles hold one row per segment)."""
    order = [(r[segment], r[by]) for r in profiles.select(segment, by).collect()]
    order.sort(key=lambda x: (-(x[1] if x[1] is not None else float("-inf")), x[0]))
    names = {}
    for i, (seg, _) in enumerate(order):
        names[seg] = SEGMENT_NAMES[0] if i == 0 else (SEGMENT_NAMES[2] if i == len(order) - 1 else SEGMENT_NAMES[1])
    m = F.create_map(*[x for s, nme in names.items() for x in (F.lit(s), F.lit(nme))])
    return profiles.withColumn("label", F.element_at(m, F.col(segment)))


def segment_profiles(features: DataFrame, groups: int = 4) -> DataFrame:
    """Size, share, mean recency/frequency/monetary and business label per segment;
    the stand-in segment is the monetary quartile."""
    seg = exact_ntile(features, [F.col("monetary"), F.col("customer_id")], groups, "segment")
    total = seg.select(F.count(F.lit(1))).scalar()
    prof = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency_days").alias("recency_days"),
        F.avg("frequency").alias("frequency"), F.avg("monetary").alias("monetary"))
    prof = prof.withColumn("share_pct", F.round(F.col("customers") / total * 100, 2))
    return label_segments(prof).select("segment", "customers", "share_pct", "recency_days", "frequency",
                                       "monetary", "label")


def pca_projection(z: DataFrame, k: int = 2, cols: list[str] = FEATURES) -> DataFrame:
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(z)
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
    projected = model.transform(vec).withColumn("_a", vector_to_array("_p"))
    return projected.select("customer_id", F.col("_a")[0].alias("pc1"), F.col("_a")[1].alias("pc2"))


def customer_segments(z: DataFrame, features: DataFrame, k: int = 3, kind: str = "tied",
                      cols: list[str] = FEATURES) -> tuple[DataFrame, dict, DataFrame]:
    """Fit the mixture, label customers and name segments by mean monetary.

    Returns (segments, model, profiles); names follow the raw mean monetary."""
    model = clustering.gaussian_mixture(z, cols, k, kind)
    labels = clustering.mixture_labels(z, model, "customer_id").checkpoint()
    prof = labels.join(features.select("customer_id", "monetary"), "customer_id") \
        .groupBy(F.col("component").alias("segment")).agg(F.count(F.lit(1)).alias("customers"),
                                                          F.avg("monetary").alias("monetary"))
    prof = label_segments(prof)
    names = {r["segment"]: r["label"] for r in prof.collect()}
    m = F.create_map(*[x for s, nme in names.items() for x in (F.lit(s), F.lit(nme))])
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    segs = labels.select("customer_id", F.element_at(m, F.col("component")).alias("segment"),
                         F.lit(run_time).cast("timestamp").alias("updated_at"))
    return segs, model, prof


def write_segmentation(segments: DataFrame, model: dict, profiles: DataFrame, out_dir: str) -> None:
    """Replace the segment table, store the fitted mixture and the segment profiles."""
    segments.write.mode("overwrite").parquet(f"{out_dir}/customer_segments")
    profiles.write.mode("overwrite").parquet(f"{out_dir}/segment_profiles")
    payload = {k: (v.tolist() if isinstance(v, np.ndarray) else v) for k, v in model.items()}
    segments.sparkSession.createDataFrame([(json.dumps(payload),)], "model string") \
        .write.mode("overwrite").text(f"{out_dir}/segment_model")


# ---------------------------------------------------------------- runners

def _tables(spark, base):
    s = Shop(spark, base)
    return s.transactions, s.site_events, s.articles, s.categories


def _features(spark: SparkSession, base: str) -> DataFrame:
    """The behaviour features, stored: what is made of them reads them several times."""
    return segmentation_features(*_tables(spark, base)).checkpoint()


def run_segmentation_features(spark: SparkSession, base: str) -> DataFrame:
    return segmentation_features(*_tables(spark, base))


def run_segmentation_features_full(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replaces the feature table. Shops without a wishlist or returns table get zeros."""
    s = Shop(spark, base)
    return stored(segmentation_features_full(
        *_tables(spark, base), s.shop_orders, s.order_items, read_optional(spark, base, "wishlist"),
        read_optional(spark, base, "order_returns"), s.customers), "segmentation_features", out)


def run_category_preference_pivot(spark: SparkSession, base: str) -> DataFrame:
    t, e, a, c = _tables(spark, base)
    return category_preference_pivot(e, a, c)


def run_feature_summary(spark: SparkSession, base: str) -> DataFrame:
    return feature_summary(_features(spark, base))


def run_feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    return feature_correlations(_features(spark, base))


def run_standardize_features(spark: SparkSession, base: str) -> DataFrame:
    return standardize_features(_features(spark, base))


def run_kmeans_sweep(spark: SparkSession, base: str) -> DataFrame:
    return kmeans_sweep(standardize_features(_features(spark, base)))


def run_gmm_sweep(spark: SparkSession, base: str) -> DataFrame:
    return gmm_sweep(standardize_features(_features(spark, base)))


def run_cluster_scores(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base)
    return cluster_scores(standardize_features(feats), feats)


def run_segment_profiles(spark: SparkSession, base: str) -> DataFrame:
    return segment_profiles(_features(spark, base))


def run_pca_projection(spark: SparkSession, base: str) -> DataFrame:
    return pca_projection(standardize_features(_features(spark, base)))


def run_customer_segmentation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replaces the segment table, the stored mixture and the segment profiles."""
    feats, path = _features(spark, base), output_folder(spark, out)
    write_segmentation(*customer_segments(standardize_features(feats), feats), path)
    return spark.read.parquet(f"{path}/customer_segments")


# ---------------------------------------------------------------- segment pages

#: Thresholds of the suggested action per segment (first matching rule wins).
PROTECT_MONETARY = 25000
PROTECT_FREQUENCY = 8
RECOVER_RECENCY_DAYS = 60
GROW_FREQUENCY = 3


def segment_action(name: str = "label", recency: str = "recency_days", frequency: str = "frequency",
                   monetary: str = "monetary"):
    """Protect, Recover, Grow or Nurture from the segment name and mean behaviour."""
    low = F.lower(F.coalesce(F.col(name), F.lit("")))
    rec, freq, mon = (F.coalesce(F.col(c), F.lit(0)) for c in (recency, frequency, monetary))
    return (F.when(low.contains("high") | low.contains("loyal") | (mon > PROTECT_MONETARY)
                   | (freq > PROTECT_FREQUENCY), "Protect")
            .when(low.contains("dormant") | low.contains("inactive") | (rec > RECOVER_RECENCY_DAYS), "Recover")
            .when(low.contains("steady") | (freq >= GROW_FREQUENCY), "Grow")
            .otherwise("Nurture"))


def segment_overview(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Customers, share, mean recency/frequency/monetary and suggested action per segment."""
    j = segments.join(features.select("customer_id", "recency_days", "frequency", "monetary"), "customer_id")
    total = segments.select(F.count(F.lit(1))).scalar()
    per = j.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                   F.avg("recency_days").alias("recency_days"),
                                   F.avg("frequency").alias("frequency"), F.avg("monetary").alias("monetary"))
    return per.withColumn("share_pct", F.round(F.col("customers") / total * 100, 2)) \
        .withColumn("priority", segment_action("segment"))


def segment_members(segments: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` customers (by id) of every segment."""
    from atelier.operators.ranking import top_n_per_group
    return top_n_per_group(segments, ["segment"], [F.col("customer_id")], n, "position") \
        .select("segment", "position", "customer_id")


def run_segment_overview(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base)
    segs, _, _ = customer_segments(standardize_features(feats), feats)
    return segment_overview(segs, feats)


def run_segment_members(spark: SparkSession, base: str) -> DataFrame:
    feats = _features(spark, base)
    segs, _, _ = customer_segments(standardize_features(feats), feats)
    return segment_members(segs)


def top_ltv_customers(features: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest monetary value."""
    return top_n_global(features.select("customer_id", "monetary", "frequency", "recency_days"),
                        [F.col("monetary").desc(), F.col("customer_id")], k)


def category_sums(events: DataFrame, articles: DataFrame, categories: DataFrame) -> DataFrame:
    """Events per parent category over all customers, largest first."""
    ev = event_categories(events, articles, categories)
    return ev.groupBy("category").agg(F.count(F.lit(1)).alias("events")).orderBy(F.col("events").desc(), "category")


def run_top_ltv_customers(spark: SparkSession, base: str) -> DataFrame:
    return top_ltv_customers(_features(spark, base))


def run_category_sums(spark: SparkSession, base: str) -> DataFrame:
    t, e, a, c = _tables(spark, base)
    return category_sums(e, a, c)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SEGMENTATION_PARTS_SQL = f"""{TX_SQL}, {EVENTS_SQL}, {LATEST_ARTICLES_SQL},
known AS (SELECT * FROM ev WHERE customer_id IS NOT NULL),
named AS (SELECT e.*, coalesce(p.name, 'unknown') AS category FROM known e
          LEFT JOIN latest_articles a ON a.article_id = {canon_sql('e.article_id')}
          LEFT JOIN categories c ON c.category_id = a.category_id
          LEFT JOIN categories p ON p.category_id = c.parent_category_id),
top AS (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) AS place FROM named GROUP BY 1),
t AS (SELECT customer_id, date_diff('day', max(t_dat), DATE '2025-01-01') AS rec, count(*) AS n,
             count(DISTINCT t_dat) AS days, sum(CAST(price AS DOUBLE)) AS mon, avg(CAST(price AS DOUBLE)) AS pr
      FROM tx GROUP BY 1),
e AS (SELECT customer_id, count(*) AS n_events, count(DISTINCT session_id) AS n_sessions,
             count(*) FILTER (WHERE place = 1) AS c1, count(*) FILTER (WHERE place = 2) AS c2,
             count(*) FILTER (WHERE place = 3) AS c3, count(DISTINCT CAST(created_at AS DATE)) AS n_days,
             count(DISTINCT session_id) FILTER (WHERE etype IN ('add_to_cart', 'cart')) AS n_carts
      FROM named JOIN top USING (category) GROUP BY 1),
b AS (SELECT * FROM t FULL JOIN e USING (customer_id))"""

SEGMENTATION_FEATURES_SQL = f"""
WITH {_SEGMENTATION_PARTS_SQL}
SELECT customer_id, coalesce(rec, 9999) AS recency_days, coalesce(n, 0) AS frequency, coalesce(mon, 0) AS monetary,
       coalesce(c1, 0) AS cat_top1, coalesce(c2, 0) AS cat_top2, coalesce(c3, 0) AS cat_top3,
       coalesce(n_events, 0) AS total_events, coalesce(n_sessions, 0) AS unique_sessions,
       coalesce(n, 0) AS purchase_count, coalesce(pr, 0) AS avg_price,
       coalesce(coalesce(n, 0) / n_events, 0) AS conversion, CASE WHEN n > 0 THEN 1 ELSE 0 END AS has_purchase FROM b"""

SEGMENTATION_FEATURES_FULL_SQL = f"""
WITH {_SEGMENTATION_PARTS_SQL},
l AS (SELECT order_id, sum(quantity) AS q, sum(line_total) AS v FROM order_items GROUP BY 1),
o AS (SELECT customer_id, avg(q) AS size, avg(CAST(coalesce(v, total_amount) AS DOUBLE)) AS val
      FROM shop_orders LEFT JOIN l USING (order_id) GROUP BY 1),
w AS (SELECT customer_id, count(*) AS wishes FROM wishlist GROUP BY 1),
r AS (SELECT customer_id, count(*) AS sent_back FROM order_returns GROUP BY 1)
SELECT customer_id, coalesce(rec, 9999) AS recency_days, coalesce(days, 0) AS total_orders, coalesce(n, 0) AS total_items,
       coalesce(mon, 0) AS lifetime_value, coalesce(pr, 0) AS avg_price, coalesce(size, 0) AS avg_basket_size,
       coalesce(val, 0) AS avg_basket_value, coalesce(c1, 0) AS cat_top1, coalesce(c2, 0) AS cat_top2,
       coalesce(c3, 0) AS cat_top3, coalesce(n_events, 0) AS total_events, coalesce(n_sessions, 0) AS unique_sessions,
       coalesce(coalesce(n, 0) / n_events, 0) AS conversion, coalesce(n_days, 0) AS active_days,
       coalesce(wishes, 0) AS wishlist_count, coalesce(n_carts, 0) AS cart_sessions,
       coalesce(coalesce(sent_back, 0) / days, 0) AS return_rate,
       coalesce(date_diff('day', CAST(signup_date AS DATE), DATE '2025-01-01'), 0) AS tenure_days
FROM b LEFT JOIN o USING (customer_id) LEFT JOIN w USING (customer_id) LEFT JOIN r USING (customer_id)
LEFT JOIN customers USING (customer_id)"""
