"""Storefront listings: section pages and the paged catalog with variants rolled
up per style, active sale prices and review and sales statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.ids import canonical_article_id
from atelier.functions.pricing import sale_active, sale_price, shop_price
from atelier.plans.catalog import CATALOG_AS_OF, _ci_contains, section_rules
from atelier.sources.conformed import latest_articles, unique_transactions, valid_reviews
from atelier.sources.tables import Shop

GENDERED = ("men", "women", "ladies", "boy", "girl", "baby", "kids")


def display_category(trouser_needs_gender: bool = True) -> Column:
    """Display category of a catalog row; whether trousers need a gendered section
    is a parameter because the shop's two listings disagree on it."""
    t = F.lower(F.trim("product_type_name"))
    trouser = t == "trousers"
    if trouser_needs_gender:
        trouser = trouser & _ci_contains(F.col("section_name"), *GENDERED)
    return (F.when(t == "hoodie", "hoodie").when(t == "jacket", "jacket").when(t == "beanie", "beanie")
            .when(trouser, "trouser")
            .when(F.coalesce(F.col("product_group_name") == "Accessories", F.lit(False)), "accessory")
            .otherwise("other"))


def _review_stats(reviews: DataFrame) -> DataFrame:
    return (valid_reviews(reviews).groupBy(canonical_article_id("article_id").alias("article_id"))
            .agg(F.avg("rating").alias("average_rating"), F.count(F.lit(1)).alias("total_reviews")))


def _popularity(transactions: DataFrame) -> DataFrame:
    return unique_transactions(transactions, drop_null_date=False).groupBy("article_id") \
        .agg(F.count(F.lit(1)).alias("popularity_score"))


def section_products(articles: DataFrame, reviews: DataFrame, transactions: DataFrame,
                     section: str = "men", trouser_needs_gender: bool = True) -> DataFrame:
    """Articles of a storefront section with display category, rating, reviews and popularity."""
    arts = latest_articles(articles)
    arts = arts.where(section_rules()[section])
    out = arts.join(_review_stats(reviews), "article_id", "left").join(_popularity(transactions), "article_id", "left")
    return out.select(
        "article_id", "prod_name", shop_price("price").alias("price"),
        display_category(trouser_needs_gender).alias("category"), F.lit(section).alias("final_section"),
        F.coalesce("stock", F.lit(0)).alias("stock"), "average_rating",
        F.coalesce("total_reviews", F.lit(0)).alias("total_reviews"),
        F.coalesce("popularity_score", F.lit(0)).alias("popularity_score"))


CATEGORY_SYNONYMS = {
    "jacket": ["jacket"], "hoodie": ["hood"], "trouser": ["trouser", "jeans"], "beanie": ["beanie"],
}

def sort_order(sort: str) -> list[Column]:
    """The seven listing orders, each ending on the style key so pages are stable."""
    orders = {
        "popularity": [F.col("popularity_score").desc()],
        "price_asc": [F.col("min_price").asc_nulls_last()],
        "price_desc": [F.col("max_price").desc_nulls_last()],
        "rating": [F.col("average_rating").desc_nulls_last(), F.col("total_reviews").desc()],
        "newest": [F.col("created_at").desc_nulls_last()],
        "name": [F.col("prod_name").asc_nulls_last()],
        "discount": [F.col("max_discount_pct").desc()],
    }
    return orders[sort] + [F.col("product_key")]


def catalog_filter(section: str | None, category: str | None, search: str | None, on_sale: bool,
                   as_of) -> Column:
    cond = F.lit(True)
    if section and section != "all":
        cond = cond & section_rules()[section]
    if category and category != "all":
        c = category.lower()
        hit = _ci_contains(F.col("product_type_name"), c) | _ci_contains(F.col("product_group_name"), c) \
            | _ci_contains(F.col("garment_group_name"), c)
        for syn in CATEGORY_SYNONYMS.get(c, []):
            hit = hit | _ci_contains(F.col("product_type_name"), syn)
        if c == "accessory":
            hit = hit | _ci_contains(F.col("product_group_name"), "accessories")
        cond = cond & hit
    if search:
        q = search.lower()
        cond = cond & (_ci_contains(F.col("prod_name"), q) | _ci_contains(F.col("product_type_name"), q)
                       | _ci_contains(F.col("product_group_name"), q) | _ci_contains(F.col("detail_desc"), q))
    if on_sale:
        cond = cond & sale_active(as_of)
    return cond


def catalog_products(articles: DataFrame, reviews: DataFrame, transactions: DataFrame, *,
                     section: str | None = None, category: str | None = None, search: str | None = None,
                     on_sale: bool = False, sort: str = "popularity", skip: int = 0, limit: int | None = 24,
                     as_of=CATALOG_AS_OF) -> DataFrame:
    """One page of the storefront: filtered articles rolled up per style (product code,
    or the article when it has none) with the variant holding most stock as the
    representative, price and sale-price ranges, stock, variant and colour counts,
    the variants as an ordered array, review and sales statistics per style, the
    total number of matching styles, sorted and paged."""
    arts = latest_articles(articles).where(catalog_filter(section, category, search, on_sale, as_of))
    arts = arts.withColumn("product_key", F.coalesce(F.col("product_code").cast("string"), F.col("article_id"))) \
        .withColumn("shop_price", shop_price("price")) \
        .withColumn("sale_price", sale_price(F.col("shop_price"), as_of)) \
        .withColumn("active_pct", F.when(sale_active(as_of), F.col("sale_discount_pct")).otherwise(0))
    variants = F.sort_array(F.collect_list(F.struct(
        F.col("article_id"), F.col("colour_group_name"), F.col("shop_price").alias("price"),
        F.col("sale_price"), F.coalesce("stock", F.lit(0)).alias("stock"))))
    styles = arts.groupBy("product_key").agg(
        F.min_by("article_id", F.struct(-F.coalesce("stock", F.lit(0)), F.col("article_id"))).alias("article_id"),
        F.min("shop_price").alias("min_price"), F.max("shop_price").alias("max_price"),
        F.min("sale_price").alias("min_sale_price"), F.max("sale_price").alias("max_sale_price"),
        F.max("active_pct").alias("max_discount_pct"),
        F.sum(F.coalesce("stock", F.lit(0))).alias("total_stock"), F.count(F.lit(1)).alias("variant_count"),
        F.count_distinct("colour_group_name").alias("colour_count"), variants.alias("variants"))
    keys = arts.select("article_id", "product_key")
    rv = _review_stats(reviews).join(keys, "article_id") \
        .groupBy("product_key").agg((F.sum(F.col("average_rating") * F.col("total_reviews"))
                                     / F.sum("total_reviews")).alias("average_rating"),
                                    F.sum("total_reviews").alias("total_reviews"))
    pop = _popularity(transactions).join(keys, "article_id").groupBy("product_key") \
        .agg(F.sum("popularity_score").alias("popularity_score"))
    rep_cols = arts.select("article_id", "prod_name", "product_type_name", "product_group_name", "section_name",
                           "index_group_name", "image_path", "created_at")
    out = styles.join(rep_cols, "article_id").join(rv, "product_key", "left").join(pop, "product_key", "left") \
        .withColumn("total_reviews", F.coalesce("total_reviews", F.lit(0))) \
        .withColumn("popularity_score", F.coalesce("popularity_score", F.lit(0)))
    total = styles.select(F.count(F.lit(1))).scalar()
    out = out.withColumn("total_products", total).orderBy(*sort_order(sort))
    if skip:
        out = out.offset(skip)
    if limit is not None:
        out = out.limit(limit)
    return out


def run_section_products(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return section_products(s.articles, s.reviews, s.transactions)


def run_catalog_products(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return catalog_products(s.articles, s.reviews, s.transactions, limit=None)
