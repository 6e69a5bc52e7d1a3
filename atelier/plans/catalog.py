"""Product and catalog marts: performance, inventory, storefront sections,
style roll-ups, category trees and catalog conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.dates import ts_lit
from atelier.functions.events import count_stage
from atelier.functions.ids import canonical_article_id
from atelier.functions.pricing import sale_active, shop_price, stock_status
from atelier.plans.sales import top_n_global
from atelier.operators.ranking import top_n_per_group
from atelier.sources.conformed import (EVENTS_SQL, LATEST_ARTICLES_SQL, SHOP_PRICE_SQL, TX_ALL_SQL, canon_sql,
                                       latest_articles, unique_events, unique_transactions, valid_reviews)
from atelier.sources.tables import Shop
from atelier.sources.writers import output_folder, read_latest_version, replace_table, stored, write_versioned

CATALOG_AS_OF = "2024-12-01 00:00:00"
CONTENT_AS_OF = "2025-01-01 00:00:00"


def _rating_stats(reviews: DataFrame) -> DataFrame:
    """Per canonical article: sum and count of valid ratings (mergeable partials)."""
    return (valid_reviews(reviews)
            .groupBy(canonical_article_id("article_id").alias("article_id"))
            .agg(F.sum("rating").alias("_rsum"), F.count(F.lit(1)).alias("_rcnt")))


def product_performance(articles: DataFrame, events: DataFrame, reviews: DataFrame,
                        order_items: DataFrame, stages=None) -> DataFrame:
    """Funnel counts, rating and order revenue per article. Events, reviews and
    order lines are each reduced per article first, so joining them cannot
    multiply one side by another."""
    arts = latest_articles(articles).select("article_id", "prod_name")
    ev = (unique_events(events, canonical=True).groupBy("article_id")
          .agg(count_stage("view", stages).alias("total_views"),
               count_stage("cart", stages).alias("total_carts"),
               count_stage("purchase", stages).alias("total_purchases")))
    rv = _rating_stats(reviews)
    rev = (order_items.groupBy(canonical_article_id("article_id").alias("article_id"))
           .agg(F.sum("line_total").alias("_rev")))
    out = arts.join(ev, "article_id", "left").join(rv, "article_id", "left").join(rev, "article_id", "left")
    return out.select(
        "article_id", "prod_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("total_views", "total_carts", "total_purchases")],
        F.round(F.col("_rsum") / F.col("_rcnt"), 2).cast("decimal(10,2)").alias("avg_rating"),
        F.coalesce("_rcnt", F.lit(0)).cast("bigint").alias("total_reviews"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))


def category_sales(categories: DataFrame, articles: DataFrame, order_items: DataFrame,
                   reviews: DataFrame) -> DataFrame:
    """Articles, items sold, revenue and mean rating per category, from per-article
    partial sums (no line × review fan-out)."""
    arts = latest_articles(articles).select("article_id", "category_id")
    items = (order_items.groupBy(canonical_article_id("article_id").alias("article_id"))
             .agg(F.sum("quantity").alias("_q"), F.sum("line_total").alias("_rev")))
    per_art = arts.join(items, "article_id", "left").join(_rating_stats(reviews), "article_id", "left")
    per_cat = (per_art.groupBy("category_id")
               .agg(F.count(F.lit(1)).alias("total_articles"), F.sum("_q").alias("_q"),
                    F.sum("_rev").alias("_rev"), F.sum("_rsum").alias("_rsum"),
                    F.sum("_rcnt").alias("_rcnt")))
    cats = categories.dropDuplicates(["category_id"]).select("category_id", F.col("name").alias("category_name"))
    out = cats.join(per_cat, "category_id", "left")
    return out.select(
        "category_id", "category_name",
        F.coalesce("total_articles", F.lit(0)).cast("bigint").alias("total_articles"),
        F.coalesce("_q", F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.round(F.col("_rsum") / F.col("_rcnt"), 2).cast("decimal(10,2)").alias("avg_rating"))


def article_inventory(articles: DataFrame, low: int = 5) -> DataFrame:
    arts = latest_articles(articles).withColumn("stock", F.coalesce("stock", F.lit(0)))
    return arts.select("article_id", "stock", stock_status("stock", low).alias("status"))


# ---------------------------------------------------------------- storefront sections

def _ci_contains(col: Column, *needles: str) -> Column:
    low = F.lower(col)
    out = None
    for n in needles:
        c = F.coalesce(low.contains(n.lower()), F.lit(False))
        out = c if out is None else (out | c)
    return out


def section_rules() -> dict[str, Column]:
    """Storefront sections as predicates over a catalog row (sections overlap:
    'Womens' also contains 'men')."""
    sec = F.col("section_name")
    low = F.lower(sec)
    acc = F.coalesce(F.col("product_group_name") == "Accessories", F.lit(False))
    men = _ci_contains(sec, "men", "boy")
    women = _ci_contains(sec, "women", "ladies") | F.coalesce(low == "mama", F.lit(False))
    kids = _ci_contains(sec, "kids", "baby") | F.coalesce(low.isin("young girl", "young boy"), F.lit(False))
    unisex = ~(acc | _ci_contains(sec, "men", "women", "kids", "boy", "girl", "baby"))
    return {"men": men, "women": women, "kids": kids, "unisex": unisex, "accessories": acc}


SECTIONS = ["men", "women", "kids", "unisex", "accessories"]


def section_counts(articles: DataFrame) -> DataFrame:
    """Articles per storefront section from a single scan of conditional counts."""
    rules = section_rules()
    counts = latest_articles(articles).agg(*[F.count_if(rules[s]).alias(s) for s in SECTIONS])
    stack = F.expr("stack(5, " + ", ".join(
        f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(SECTIONS)) + ") as (section_id, section_name, total_products)")
    return counts.select(stack).select(F.col("section_id").cast("int"), "section_name",
                                       F.col("total_products").cast("bigint"))


def section_labels(articles: DataFrame) -> DataFrame:
    """The storefront section of every free section label; the first rule that fits wins."""
    low = F.lower(F.regexp_replace("label", r"^\s+|\s+$", ""))
    section = (F.when(low.isin(SECTIONS), low)
               .when(low.contains("men") & ~low.rlike("women|lady|ladies|girl|kid"), "men")
               .when(low.rlike("women|woman|ladies|lady"), "women")
               .when(low.rlike("kid|girl|boy|baby|teen"), "kids")
               .when(low.contains("accessor"), "accessories")
               .when(low.contains("unisex"), "unisex"))
    labels = articles.select(F.explode(F.array("section_name", "index_group_name")).alias("label"))
    return labels.where("label is not null").distinct().select("label", section.alias("section"))


# ---------------------------------------------------------------- category tree

def category_tree(categories: DataFrame) -> DataFrame:
    """Each category with depth (0..2), parent name and ascending direct children."""
    c = categories.dropDuplicates(["category_id"])
    par = c.select(F.col("category_id").alias("_pid"), F.col("name").alias("parent_name"),
                   F.col("parent_category_id").alias("_gp"))
    kids = (c.where(F.col("parent_category_id").isNotNull()
                    & (F.col("parent_category_id") != F.col("category_id")))
            .groupBy(F.col("parent_category_id").alias("category_id"))
            .agg(F.sort_array(F.collect_list("category_id")).alias("children")))
    out = c.join(par, c["parent_category_id"] == par["_pid"], "left").join(kids, "category_id", "left")
    depth = (F.when(F.col("parent_category_id").isNull(), 0)
             .when(F.col("_pid").isNull() | F.col("_gp").isNull(), 1).otherwise(2))
    return out.select("category_id", "name", "parent_name", depth.cast("int").alias("depth"),
                      F.coalesce("children", F.array().cast("array<int>")).alias("children"))


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Ancestor chain of every category, walked one parent per step with a join.

    The walk stops at a null parent (root reached), a parent without a row or
    a repeat (cycle). Each step joins the unfinished walks with the category
    table; the loop ends when no walk advances.
    """
    c = categories.dropDuplicates(["category_id"]).select("category_id", "name", "parent_category_id")
    par = c.select(F.col("category_id").alias("_pid"), F.col("name").alias("_pname"),
                   F.col("parent_category_id").alias("_pparent"))
    state = c.select("category_id", F.array("name").alias("path"),
                     F.array("category_id").alias("seen"), F.lit(0).alias("depth"),
                     F.col("parent_category_id").alias("cur"),
                     F.lit(None).cast("boolean").alias("root_reached"))
    max_steps = c.count() + 1
    for step in range(max_steps):
        j = state.join(par, state["cur"] == par["_pid"], "left")
        open_ = F.col("root_reached").isNull()
        stop_null = open_ & F.col("cur").isNull()
        stop_missing = open_ & F.col("cur").isNotNull() & F.col("_pid").isNull()
        stop_cycle = open_ & F.col("_pid").isNotNull() & F.array_contains("seen", F.col("cur"))
        advance = open_ & F.col("_pid").isNotNull() & ~F.array_contains("seen", F.col("cur"))
        state = j.select(
            "category_id",
            F.when(advance, F.concat(F.array("_pname"), "path")).otherwise(F.col("path")).alias("path"),
            F.when(advance, F.concat("seen", F.array("cur"))).otherwise(F.col("seen")).alias("seen"),
            F.when(advance, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(advance, F.col("_pparent")).otherwise(F.col("cur")).alias("cur"),
            F.when(stop_null, F.lit(True)).when(stop_missing | stop_cycle, F.lit(False))
            .otherwise(F.col("root_reached")).alias("root_reached"))
        if step % 4 == 3:
            state = state.checkpoint()
            if state.where(F.col("root_reached").isNull()).limit(1).count() == 0:
                break
    return state.select("category_id", F.array_join("path", " > ").alias("path"),
                        F.col("depth").cast("int"), "root_reached")


# ---------------------------------------------------------------- styles

def style_key() -> Column:
    return F.coalesce(F.col("product_code").cast("string"), F.col("article_id"))


def product_rollup(articles: DataFrame) -> DataFrame:
    """One row per style: representative variant (most stock), shop price range,
    stock, variant and colour counts, and the sorted variant ids."""
    arts = latest_articles(articles).withColumn("shop_price", shop_price("price")) \
        .withColumn("style_key", style_key())
    rep = F.min(F.struct(F.coalesce(-F.col("stock").cast("long"), F.lit(2 ** 62)), F.col("article_id")))
    return (arts.groupBy("style_key")
            .agg(rep["article_id"].alias("representative_id"),
                 F.min("shop_price").alias("min_price"), F.max("shop_price").alias("max_price"),
                 F.sum(F.coalesce("stock", F.lit(0))).cast("bigint").alias("total_stock"),
                 F.count(F.lit(1)).alias("variant_count"),
                 F.count_distinct("colour_group_name").alias("colour_count"),
                 F.sort_array(F.collect_list("article_id")).alias("variants")))


def catalog_health(articles: DataFrame, as_of=CATALOG_AS_OF, low_max: int = 50) -> DataFrame:
    """Styles, variants, styles on sale, low-stock and sold-out styles in one row."""
    arts = latest_articles(articles).withColumn("stock", F.coalesce("stock", F.lit(0))) \
        .withColumn("style", style_key())
    per = arts.groupBy("style").agg(F.count(F.lit(1)).alias("_n"),
                                    F.bool_or(sale_active(as_of)).alias("_sale"),
                                    F.sum("stock").alias("_stock"))
    return per.agg(F.count(F.lit(1)).alias("styles"), F.sum("_n").cast("bigint").alias("articles"),
                   F.count_if("_sale").alias("styles_on_sale"),
                   F.count_if(F.col("_stock").between(1, low_max)).alias("low_stock_styles"),
                   F.count_if(F.col("_stock") == 0).alias("out_of_stock_styles"))


def top_selling_styles(order_items: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Top styles by units ordered and by stock on hand."""
    arts = latest_articles(articles).select("article_id", "product_code",
                                            F.coalesce("stock", F.lit(0)).alias("stock"))
    units = (order_items.withColumn("article_id", canonical_article_id("article_id"))
             .join(arts, "article_id").groupBy("product_code")
             .agg(F.sum("quantity").cast("bigint").alias("value")))
    stock = arts.groupBy("product_code").agg(F.sum("stock").cast("bigint").alias("value"))
    order = [F.col("value").desc(), F.col("product_code")]
    a = top_n_global(units, order, k).withColumn("list", F.lit("by_units"))
    b = top_n_global(stock, order, k).withColumn("list", F.lit("by_stock"))
    return a.unionByName(b).select("list", F.col("rank").cast("int"), "product_code", "value")


def article_search(articles: DataFrame, q: str = "ribbed") -> DataFrame:
    """Articles whose name, type, group or description contains ``q`` (any case)."""
    needle = q.lower()
    arts = latest_articles(articles)
    hit = _ci_contains(F.col("prod_name"), needle) | _ci_contains(F.col("product_type_name"), needle) \
        | _ci_contains(F.col("product_group_name"), needle) | _ci_contains(F.col("detail_desc"), needle)
    return arts.where(hit).select(
        "article_id", "prod_name",
        F.coalesce(F.lower(F.trim("prod_name")) == F.lit(needle), F.lit(False)).alias("match_name"))


def filter_options(articles: DataFrame, reviews: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bounds of the storefront filters over the catalog: shop price, rating, popularity."""
    arts = latest_articles(articles).select("article_id", shop_price("price").alias("sp"))
    rv = _rating_stats(reviews)
    pop = unique_transactions(transactions, drop_null_date=False).groupBy("article_id") \
        .agg(F.count(F.lit(1)).alias("_pop"))
    per = arts.join(rv, "article_id", "left").join(pop, "article_id", "left") \
        .withColumn("rating", F.col("_rsum") / F.col("_rcnt")) \
        .withColumn("popularity", F.coalesce("_pop", F.lit(0)))
    return per.agg(F.min("sp").alias("min_price"), F.max("sp").alias("max_price"),
                   F.min("rating").cast("double").alias("min_rating"),
                   F.max("rating").cast("double").alias("max_rating"),
                   F.min("popularity").cast("bigint").alias("min_popularity"),
                   F.max("popularity").cast("bigint").alias("max_popularity"))


# ---------------------------------------------------------------- conformance

def conform_articles(articles: DataFrame, transactions: DataFrame, floor_price: float = 0.01) -> DataFrame:
    """One clean row per article: missing prices imputed from its sales, then
    source-unit prices converted to shop units; missing stock is 0. Takes the raw
    feed or its own output, which stays as it is."""
    arts = latest_articles(articles) if "last_updated" in articles.columns else articles
    avg_tx = (unique_transactions(transactions, drop_null_date=False).where(F.col("price") > 0)
              .groupBy("article_id").agg(F.avg("price").alias("_avg")))
    out = arts.join(avg_tx, "article_id", "left")
    base = F.when(F.col("price").isNull() | (F.col("price") == 0),
                  F.coalesce(F.col("_avg"), F.lit(floor_price).cast("decimal(14,8)"))) \
        .otherwise(F.col("price").cast("decimal(14,8)"))
    return out.select(
        "article_id", "product_code", F.trim("prod_name").alias("prod_name"),
        F.trim("product_type_name").alias("product_type_name"), "section_name",
        "index_group_name", "category_id", shop_price(base).alias("price"),
        F.coalesce("stock", F.lit(0)).cast("int").alias("stock"))


def derive_categories(articles: DataFrame) -> DataFrame:
    """One category per distinct trimmed product type (numbered in binary order of
    the text) and each article's category id."""
    arts = latest_articles(articles).drop("category_id") \
        .withColumn("_t", F.nullif(F.trim("product_type_name"), F.lit("")))
    # One row per product type: a small table, numbered on one task.
    types = arts.where(F.col("_t").isNotNull()).select("_t").distinct() \
        .withColumn("category_id", F.dense_rank().over(Window.orderBy("_t")).cast("int"))
    return arts.join(types, "_t", "left").select(
        "article_id", F.col("_t").alias("category_name"), "category_id")


def derived_category_table(articles: DataFrame) -> DataFrame:
    d = derive_categories(articles).where(F.col("category_id").isNotNull())
    return d.select("category_id", F.col("category_name").alias("name")).distinct() \
        .withColumn("parent_category_id", F.lit(None).cast("int"))


SUBSET_TYPES = ("Jacket", "Hoodie", "Cap")
SUBSET_PAIR = ("Trousers", "Tailoring")


def subset_by_catalog(articles: DataFrame, transactions: DataFrame, customers: DataFrame,
                      types=SUBSET_TYPES, pair=SUBSET_PAIR) -> dict[str, DataFrame]:
    """Cut the shop to a niche: kept articles, their sales and their buyers."""
    arts = latest_articles(articles)
    t = F.trim("product_type_name")
    keep = t.isin(list(types)) | ((t == pair[0]) & F.coalesce(F.col("section_name").contains(pair[1]),
                                                            F.lit(False)))
    kept = arts.where(keep)
    tx = unique_transactions(transactions, drop_null_date=False) \
        .join(kept.select("article_id"), "article_id", "left_semi") \
        .select("transaction_id", "t_dat", "customer_id", "article_id", "price", "sales_channel_id")
    buyers = customers.join(tx.select("customer_id"), "customer_id", "left_semi")
    return {"articles": kept, "transactions": tx, "customers": buyers}


def write_subset(articles: DataFrame, transactions: DataFrame, customers: DataFrame, out_dir: str, **kw) -> None:
    """Write the kept articles, their transactions and their buyers (each once)."""
    for name, df in subset_by_catalog(articles, transactions, customers, **kw).items():
        replace_table(df, f"{out_dir.rstrip('/')}/{name}")


def write_derived_categories(articles: DataFrame, out_dir: str) -> None:
    """Write the category table (id, name, null parent) and articles with the new category_id."""
    replace_table(derived_category_table(articles), f"{out_dir.rstrip('/')}/categories")
    ids = derive_categories(articles).select("article_id", F.col("category_id").alias("_cid"))
    arts = latest_articles(articles).join(ids, "article_id").withColumn("category_id", F.col("_cid")).drop("_cid")
    replace_table(arts, f"{out_dir.rstrip('/')}/articles")


def article_content_dataset(articles: DataFrame, categories: DataFrame, as_of=CONTENT_AS_OF) -> DataFrame:
    """Article content features: category, parent, depth, age, scaled price, text."""
    arts = latest_articles(articles)
    c = categories.dropDuplicates(["category_id"])
    cat = c.select(F.col("category_id").alias("_cid"), F.col("name").alias("category_name"),
                   F.col("parent_category_id").alias("_parent"))
    par = c.select(F.col("category_id").alias("_pid"), F.col("name").alias("parent_name"),
                   F.col("parent_category_id").alias("_gp"))
    j = arts.join(cat, arts["category_id"] == cat["_cid"], "left") \
        .join(par, F.col("_parent") == par["_pid"], "left")
    depth = (F.when(F.col("_cid").isNull(), F.lit(None))
             .when(F.col("_parent").isNull(), 0)
             .when(F.col("_pid").isNull() | F.col("_gp").isNull(), 1).otherwise(2))
    price = F.col("price").cast("double")
    lo = arts.select(F.min(F.col("price").cast("double"))).scalar()
    hi = arts.select(F.max(F.col("price").cast("double"))).scalar()
    secs = F.unix_micros(ts_lit(as_of).cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))
    text = F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in
                              ("prod_name", "product_type_name", "colour_group_name")])
    return j.select("article_id", "category_name", "parent_name", depth.cast("int").alias("depth"),
                    F.floor(secs / F.lit(86_400_000_000)).cast("int").alias("lifecycle_days"),
                    ((price - lo) / (hi - lo + F.lit(0.0001))).alias("price_scaled"),
                    text.alias("content_text"))


# ---------------------------------------------------------------- runners

def run_product_performance(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return product_performance(s.articles, s.site_events, s.reviews, s.order_items)


def run_category_sales(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return category_sales(s.categories, s.articles, s.order_items, s.reviews)


def run_article_inventory(spark: SparkSession, base: str) -> DataFrame:
    return article_inventory(Shop(spark, base).articles)


def run_section_labels(spark: SparkSession, base: str) -> DataFrame:
    return section_labels(Shop(spark, base).articles)


def run_section_counts(spark: SparkSession, base: str) -> DataFrame:
    return section_counts(Shop(spark, base).articles)


def run_category_tree(spark: SparkSession, base: str) -> DataFrame:
    return category_tree(Shop(spark, base).categories)


def run_category_ancestry(spark: SparkSession, base: str) -> DataFrame:
    return category_ancestry(Shop(spark, base).categories)


def run_product_rollup(spark: SparkSession, base: str) -> DataFrame:
    return product_rollup(Shop(spark, base).articles)


def run_catalog_health(spark: SparkSession, base: str) -> DataFrame:
    return catalog_health(Shop(spark, base).articles)


def run_top_selling_styles(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return top_selling_styles(s.order_items, s.articles)


def run_article_search(spark: SparkSession, base: str) -> DataFrame:
    return article_search(Shop(spark, base).articles)


def run_filter_options(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return filter_options(s.articles, s.reviews, s.transactions)


def run_conform_articles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    s = Shop(spark, base)
    return stored(conform_articles(s.articles, s.transactions), "articles", out)


def run_derive_categories(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the category table and the articles with their new category ids."""
    path, articles = output_folder(spark, out), Shop(spark, base).articles
    write_derived_categories(articles, path)
    return stored(derive_categories(articles), "article_categories", path)


def run_subset_by_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the kept articles, transactions and customers; returns the transactions."""
    s, path = Shop(spark, base), output_folder(spark, out)
    write_subset(s.articles, s.transactions, s.customers, path)
    return spark.read.parquet(f"{path}/transactions")


def run_article_content_dataset(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    s = Shop(spark, base)
    path = f"{output_folder(spark, out)}/article_content"
    write_versioned(article_content_dataset(s.articles, s.categories), path)
    return read_latest_version(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_PERFORMANCE_SQL = f"""
WITH {LATEST_ARTICLES_SQL}, {EVENTS_SQL},
e AS (SELECT {canon_sql('article_id')} AS aid, count(*) FILTER (WHERE etype = 'view') AS v,
             count(*) FILTER (WHERE etype IN ('add_to_cart', 'cart')) AS c,
             count(*) FILTER (WHERE etype IN ('purchase', 'buy')) AS p FROM ev GROUP BY 1),
r AS (SELECT {canon_sql('article_id')} AS aid, avg(rating) AS ar, count(*) AS n FROM reviews
      WHERE rating BETWEEN 1 AND 5 GROUP BY 1),
o AS (SELECT {canon_sql('article_id')} AS aid, sum(line_total) AS rev FROM order_items GROUP BY 1)
SELECT a.article_id, a.prod_name, coalesce(e.v, 0) AS total_views, coalesce(e.c, 0) AS total_carts,
       coalesce(e.p, 0) AS total_purchases, CAST(round(r.ar, 2) AS DECIMAL(10,2)) AS avg_rating,
       coalesce(r.n, 0) AS total_reviews, CAST(coalesce(o.rev, 0) AS DECIMAL(22,2)) AS total_revenue
FROM latest_articles a LEFT JOIN e ON e.aid = a.article_id LEFT JOIN r ON r.aid = a.article_id
LEFT JOIN o ON o.aid = a.article_id"""

CATEGORY_SALES_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
items AS (SELECT {canon_sql('article_id')} AS aid, sum(quantity) AS q, sum(line_total) AS rev
          FROM order_items GROUP BY 1),
rv AS (SELECT {canon_sql('article_id')} AS aid, rating FROM reviews WHERE rating BETWEEN 1 AND 5),
cats AS (SELECT DISTINCT ON (category_id) category_id, name FROM categories ORDER BY category_id)
SELECT c.category_id, c.name AS category_name,
  (SELECT count(*) FROM latest_articles a WHERE a.category_id = c.category_id) AS total_articles,
  coalesce((SELECT sum(i.q) FROM latest_articles a JOIN items i ON i.aid = a.article_id
            WHERE a.category_id = c.category_id), 0) AS total_items_sold,
  CAST(coalesce((SELECT sum(i.rev) FROM latest_articles a JOIN items i ON i.aid = a.article_id
                 WHERE a.category_id = c.category_id), 0) AS DECIMAL(22,2)) AS total_revenue,
  CAST(round((SELECT avg(rv.rating) FROM latest_articles a JOIN rv ON rv.aid = a.article_id
              WHERE a.category_id = c.category_id), 2) AS DECIMAL(10,2)) AS avg_rating
FROM cats c"""

ARTICLE_INVENTORY_SQL = f"""
WITH {LATEST_ARTICLES_SQL}
SELECT article_id, coalesce(stock, 0) AS stock,
       CASE WHEN coalesce(stock, 0) = 0 THEN 'Out of Stock' WHEN coalesce(stock, 0) < 5 THEN 'Low Stock'
            ELSE 'In Stock' END AS status FROM latest_articles"""

SECTION_LABELS_SQL = r"""
SELECT label, CASE
  WHEN low IN ('men', 'women', 'kids', 'unisex', 'accessories') THEN low
  WHEN low LIKE '%men%' AND NOT regexp_matches(low, 'women|lady|ladies|girl|kid') THEN 'men'
  WHEN regexp_matches(low, 'women|woman|ladies|lady') THEN 'women'
  WHEN regexp_matches(low, 'kid|girl|boy|baby|teen') THEN 'kids'
  WHEN low LIKE '%accessor%' THEN 'accessories'
  WHEN low LIKE '%unisex%' THEN 'unisex' END AS section
FROM (SELECT label, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS low FROM (
  SELECT section_name AS label FROM articles UNION SELECT index_group_name FROM articles) WHERE label IS NOT NULL)"""

SECTION_COUNTS_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
f AS (SELECT lower(section_name) AS s, product_group_name AS g FROM latest_articles)
SELECT 1 AS section_id, 'men' AS section_name,
       count(*) FILTER (WHERE s LIKE '%men%' OR s LIKE '%boy%') AS total_products FROM f
UNION ALL SELECT 2, 'women', count(*) FILTER (WHERE s LIKE '%women%' OR s LIKE '%ladies%' OR s = 'mama') FROM f
UNION ALL SELECT 3, 'kids', count(*) FILTER (WHERE s LIKE '%kids%' OR s LIKE '%baby%' OR s IN ('young girl', 'young boy'))
  FROM f
UNION ALL SELECT 4, 'unisex', count(*) FILTER (WHERE NOT (coalesce(g = 'Accessories', false) OR coalesce(
  s LIKE '%men%' OR s LIKE '%women%' OR s LIKE '%kids%' OR s LIKE '%boy%' OR s LIKE '%girl%' OR s LIKE '%baby%',
  false))) FROM f
UNION ALL SELECT 5, 'accessories', count(*) FILTER (WHERE g = 'Accessories') FROM f"""

CATEGORY_TREE_SQL = """
WITH c AS (SELECT DISTINCT ON (category_id) * FROM categories ORDER BY category_id)
SELECT c.category_id, c.name, p.name AS parent_name,
       CASE WHEN c.parent_category_id IS NULL THEN 0
            WHEN p.category_id IS NULL OR p.parent_category_id IS NULL THEN 1 ELSE 2 END AS depth,
       coalesce((SELECT list(k.category_id ORDER BY k.category_id) FROM c k
                 WHERE k.parent_category_id = c.category_id AND k.category_id <> c.category_id),
                CAST([] AS INTEGER[])) AS children
FROM c LEFT JOIN c p ON p.category_id = c.parent_category_id"""

CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (category_id) * FROM categories ORDER BY category_id),
walk AS (
  SELECT category_id, parent_category_id AS cur, name AS path, [category_id] AS seen, 0 AS depth FROM c
  UNION ALL
  SELECT w.category_id, p.parent_category_id, p.name || ' > ' || w.path, list_append(w.seen, p.category_id),
         w.depth + 1
  FROM walk w JOIN c p ON p.category_id = w.cur WHERE NOT list_contains(w.seen, w.cur))
SELECT category_id, path, depth, cur IS NULL AS root_reached FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1"""

PRODUCT_ROLLUP_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
p AS (SELECT *, coalesce(CAST(product_code AS VARCHAR), article_id) AS style_key, {SHOP_PRICE_SQL.format(p='price')} AS sp
      FROM latest_articles)
SELECT style_key, list(article_id ORDER BY stock DESC NULLS LAST, article_id)[1] AS representative_id,
       min(sp) AS min_price, max(sp) AS max_price, sum(coalesce(stock, 0)) AS total_stock, count(*) AS variant_count,
       count(DISTINCT colour_group_name) AS colour_count, list(article_id ORDER BY article_id) AS variants
FROM p GROUP BY 1"""

CATALOG_HEALTH_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
s AS (SELECT coalesce(CAST(product_code AS VARCHAR), article_id) AS st, count(*) AS n,
             bool_or(coalesce(sale_discount_pct, 0) > 0
                     AND (sale_starts_at IS NULL OR sale_starts_at <= TIMESTAMP '2024-12-01 00:00:00')
                     AND (sale_ends_at IS NULL OR TIMESTAMP '2024-12-01 00:00:00' <= sale_ends_at)) AS sale,
             sum(coalesce(stock, 0)) AS stk FROM latest_articles GROUP BY 1)
SELECT count(*) AS styles, sum(n) AS articles, count(*) FILTER (WHERE sale) AS styles_on_sale,
       count(*) FILTER (WHERE stk BETWEEN 1 AND 50) AS low_stock_styles,
       count(*) FILTER (WHERE stk = 0) AS out_of_stock_styles FROM s"""

TOP_SELLING_STYLES_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
u AS (SELECT a.product_code, sum(i.quantity) AS value FROM order_items i
      JOIN latest_articles a ON a.article_id = {canon_sql('i.article_id')} GROUP BY 1),
st AS (SELECT product_code, sum(coalesce(stock, 0)) AS value FROM latest_articles GROUP BY 1)
SELECT 'by_units' AS list, rank, product_code, value FROM (
  SELECT *, row_number() OVER (ORDER BY value DESC, product_code) AS rank FROM u) WHERE rank <= 10
UNION ALL
SELECT 'by_stock', rank, product_code, value FROM (
  SELECT *, row_number() OVER (ORDER BY value DESC, product_code) AS rank FROM st) WHERE rank <= 10"""

ARTICLE_SEARCH_SQL = f"""
WITH {LATEST_ARTICLES_SQL}
SELECT article_id, prod_name, coalesce(lower(trim(prod_name)) = 'ribbed', false) AS match_name
FROM latest_articles
WHERE coalesce(contains(lower(prod_name), 'ribbed'), false) OR coalesce(contains(lower(product_type_name), 'ribbed'), false)
   OR coalesce(contains(lower(product_group_name), 'ribbed'), false)
   OR coalesce(contains(lower(detail_desc), 'ribbed'), false)"""

FILTER_OPTIONS_SQL = f"""
WITH {LATEST_ARTICLES_SQL}, {TX_ALL_SQL},
r AS (SELECT {canon_sql('article_id')} AS aid, avg(rating) AS ar FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1),
pop AS (SELECT article_id, count(*) AS n FROM tx_all GROUP BY 1)
SELECT min({SHOP_PRICE_SQL.format(p='a.price')}) AS min_price, max({SHOP_PRICE_SQL.format(p='a.price')}) AS max_price,
       min(r.ar) AS min_rating, max(r.ar) AS max_rating, min(coalesce(pop.n, 0)) AS min_popularity,
       max(coalesce(pop.n, 0)) AS max_popularity
FROM latest_articles a LEFT JOIN r ON r.aid = a.article_id LEFT JOIN pop ON pop.article_id = a.article_id"""

CONFORM_ARTICLES_SQL = f"""
WITH {LATEST_ARTICLES_SQL}, {TX_ALL_SQL},
avgp AS (SELECT article_id, avg(price) AS ap FROM tx_all WHERE price > 0 GROUP BY 1),
b AS (SELECT a.*, CASE WHEN a.price IS NULL OR a.price = 0 THEN coalesce(avgp.ap, 0.01) ELSE a.price END AS bp
      FROM latest_articles a LEFT JOIN avgp USING (article_id))
SELECT article_id, product_code, trim(prod_name) AS prod_name, trim(product_type_name) AS product_type_name,
       section_name, index_group_name, category_id, {SHOP_PRICE_SQL.format(p='bp')} AS price,
       coalesce(stock, 0) AS stock FROM b"""

DERIVE_CATEGORIES_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
t AS (SELECT article_id, nullif(trim(product_type_name), '') AS ty FROM latest_articles),
ids AS (SELECT ty, dense_rank() OVER (ORDER BY ty) AS id FROM (SELECT DISTINCT ty FROM t WHERE ty IS NOT NULL))
SELECT t.article_id, t.ty AS category_name, CAST(ids.id AS INTEGER) AS category_id FROM t LEFT JOIN ids USING (ty)"""

SUBSET_BY_CATALOG_SQL = f"""
WITH {LATEST_ARTICLES_SQL}, {TX_ALL_SQL},
kept AS (SELECT article_id FROM latest_articles WHERE trim(product_type_name) IN ('Jacket', 'Hoodie', 'Cap')
         OR (trim(product_type_name) = 'Trousers' AND coalesce(contains(section_name, 'Tailoring'), false)))
SELECT transaction_id, t_dat, customer_id, article_id, price, sales_channel_id FROM tx_all
WHERE article_id IN (SELECT article_id FROM kept)"""

ARTICLE_CONTENT_DATASET_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
c AS (SELECT DISTINCT ON (category_id) * FROM categories ORDER BY category_id),
s AS (SELECT min(CAST(price AS DOUBLE)) AS mn, max(CAST(price AS DOUBLE)) AS mx FROM latest_articles)
SELECT a.article_id, c.name AS category_name, p.name AS parent_name,
       CASE WHEN c.category_id IS NULL THEN NULL WHEN c.parent_category_id IS NULL THEN 0
            WHEN p.category_id IS NULL OR p.parent_category_id IS NULL THEN 1 ELSE 2 END AS depth,
       CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - a.created_at) / 86400) AS INTEGER) AS lifecycle_days,
       (CAST(a.price AS DOUBLE) - s.mn) / (s.mx - s.mn + 0.0001) AS price_scaled,
       concat_ws(' ', coalesce(a.prod_name, ''), coalesce(a.product_type_name, ''), coalesce(a.colour_group_name, ''))
         AS content_text
FROM latest_articles a LEFT JOIN c ON c.category_id = a.category_id
LEFT JOIN c p ON p.category_id = c.parent_category_id, s"""


def impute_article_price(articles: DataFrame, transactions: DataFrame, floor_price: float = 0.01) -> DataFrame:
    """Catalog prices with missing or zero values filled from the article's mean
    positive sale price, then the floor price; missing stock becomes 0."""
    arts = latest_articles(articles)
    avg_tx = (unique_transactions(transactions, drop_null_date=False).where(F.col("price") > 0)
              .groupBy("article_id").agg(F.avg("price").alias("_avg")))
    missing = F.col("price").isNull() | (F.col("price") == 0)
    return arts.join(avg_tx, "article_id", "left").select(
        "article_id",
        F.when(missing, F.coalesce(F.col("_avg"), F.lit(floor_price))).otherwise(F.col("price"))
        .cast("decimal(14,4)").alias("price"),
        missing.alias("imputed"), F.coalesce("stock", F.lit(0)).cast("int").alias("stock"))


def articles_by_category(articles: DataFrame, n: int = 24) -> DataFrame:
    """The first ``n`` articles of every category by name, the bulk form of the
    paged category listing (partial limit before the shuffle)."""
    arts = latest_articles(articles).where(F.col("category_id").isNotNull())
    top = top_n_per_group(arts, ["category_id"], [F.col("prod_name").asc_nulls_last(), F.col("article_id")],
                          n, "position")
    return top.select("category_id", "position", "article_id", "prod_name", shop_price("price").alias("price"),
                      F.coalesce("stock", F.lit(0)).alias("stock"))


def run_impute_article_price(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return impute_article_price(s.articles, s.transactions)


def run_articles_by_category(spark: SparkSession, base: str) -> DataFrame:
    return articles_by_category(Shop(spark, base).articles)
