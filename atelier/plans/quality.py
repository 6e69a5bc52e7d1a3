"""Data-quality audits, profiling and sampling of the raw shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.ids import canonical_article_id
from atelier.operators.ranking import global_row_number
from atelier.sources.conformed import canon_sql, unique_transactions
from atelier.sources.tables import Shop

#: Critical columns audited for nulls, per raw table.
NULL_AUDIT_COLUMNS = {
    "articles": ["price", "stock", "category_id"],
    "customers": ["active", "email", "gender"],
    "transactions": ["t_dat", "price", "sales_channel_id"],
    "shop_orders": ["payment_status", "shipping_address"],
    "site_events": ["customer_id", "article_id", "event_type", "session_id"],
    "reviews": ["review_text", "language", "sentiment_label"],
}

#: Payment statuses the shop accepts.
PAYMENT_STATUSES = ["pending", "paid", "failed", "refunded", "shipped", "cancelled"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_audit(tables: dict[str, DataFrame], columns: dict[str, list[str]] = NULL_AUDIT_COLUMNS) -> DataFrame:
    """Row and null counts of the critical columns, one aggregate pass per table."""
    parts = []
    for name, cols in columns.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        extra = []
        if name == "articles":
            aggs.append(F.count_if(F.col("stock") == 0).alias("stock_zero"))
            extra = ["stock_zero"]
        one = df.agg(*aggs)
        stack = F.expr(f"stack({len(cols) + len(extra)}, " +
                       ", ".join(f"'{c}', `{c}`" for c in cols + extra) + ") as (column_name, nulls)")
        parts.append(one.select(F.lit(name).alias("table_name"), stack, F.col("_rows").alias("rows")))
    return _union(parts).select("table_name", "column_name", "rows", F.col("nulls").cast("bigint"))


def duplicate_key_audit(articles: DataFrame, transactions: DataFrame, events: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Key values seen more than once, and whether all their rows are identical."""
    def dupes(name, df, key):
        return (df.groupBy(key.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"),
                     (F.count_distinct(F.struct(*df.columns)) == 1).alias("identical"))
                .where(F.col("occurrences") > 1).withColumn("table_name", F.lit(name)))
    parts = [dupes("articles", articles, F.col("article_id")),
             dupes("transactions", transactions, F.col("transaction_id").cast("string")),
             dupes("site_events", events, F.col("event_id").cast("string")),
             dupes("customers", customers.where(F.col("email").isNotNull()), F.lower(F.trim("email")))]
    return _union(parts).select("table_name", "key_value", "occurrences", "identical")


def constraint_audit(reviews: DataFrame, orders: DataFrame, categories: DataFrame, wishlist: DataFrame,
                     order_items: DataFrame) -> DataFrame:
    """Violation counts of the shop's data rules (always all six rules)."""
    spark = reviews.sparkSession
    status = F.lower(F.trim("payment_status"))
    cat_ids = categories.select(F.col("category_id").alias("_pid")).distinct()
    rules = {
        "rating_range": reviews.agg(F.count_if(~F.col("rating").between(1, 5) | F.col("rating").isNull())).scalar(),
        "status_set": orders.agg(F.count_if(~F.coalesce(status.isin(PAYMENT_STATUSES), F.lit(False)))).scalar(),
        "self_parent": categories.agg(F.count_if(F.col("parent_category_id") == F.col("category_id"))).scalar(),
        "missing_parent": categories.where(F.col("parent_category_id").isNotNull())
        .join(cat_ids, F.col("parent_category_id") == F.col("_pid"), "left_anti")
        .agg(F.count(F.lit(1))).scalar(),
        "wishlist_pair": wishlist.groupBy("customer_id", "article_id").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1)).scalar(),
        "orphan_lines": order_items.join(orders.select("order_id"), "order_id", "left_anti")
        .agg(F.count(F.lit(1))).scalar(),
    }
    one = spark.range(1).select(*[v.alias(k) for k, v in rules.items()])
    stack = F.expr("stack(6, " + ", ".join(f"'{k}', `{k}`" for k in rules) + ") as (rule, violations)")
    return one.select(stack).select("rule", F.col("violations").cast("bigint"))


def orphan_audit(transactions: DataFrame, order_items: DataFrame, orders: DataFrame, reviews: DataFrame,
                 customers: DataFrame, articles: DataFrame) -> DataFrame:
    """Child rows without a parent row, per relationship, with the smallest orphan id."""
    cust = customers.select(F.col("customer_id").alias("_k")).distinct()
    arts = articles.select(canonical_article_id("article_id").alias("_k")).distinct()

    def orphans(name, child, col, parent, canonical):
        key = canonical_article_id(col) if canonical else F.col(col)
        c = child.select(F.col(col).alias("_v"), key.alias("_k"))
        o = c.join(parent, "_k", "left_anti")
        return o.agg(F.count(F.lit(1)).alias("orphans"), F.min("_v").alias("example")) \
            .withColumn("relationship", F.lit(name))
    parts = [orphans("transactions.customer_id", transactions, "customer_id", cust, False),
             orphans("transactions.article_id", transactions, "article_id", arts, True),
             orphans("order_items.article_id", order_items, "article_id", arts, True),
             orphans("shop_orders.customer_id", orders, "customer_id", cust, False),
             orphans("reviews.customer_id", reviews, "customer_id", cust, False),
             orphans("reviews.article_id", reviews, "article_id", arts, True)]
    return _union(parts).select("relationship", "orphans", "example")


PROFILE_ATTRIBUTES = ["product_type_name", "product_group_name", "section_name", "index_group_name",
                      "colour_group_name", "garment_group_name"]


def distinct_profile(articles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct values per catalog attribute plus sales row counts and date range."""
    spark = articles.sparkSession
    a = articles.agg(*[F.count_distinct(c).alias(c) for c in PROFILE_ATTRIBUTES])
    stack = F.expr(f"stack({len(PROFILE_ATTRIBUTES)}, " +
                   ", ".join(f"'{c}', `{c}`" for c in PROFILE_ATTRIBUTES) + ") as (attribute, number)")
    attrs = a.select(stack).select("attribute", F.col("number").cast("bigint"),
                                   F.lit(None).cast("string").alias("text_value"))
    t = transactions.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"),
                         F.count_distinct("article_id").alias("articles"),
                         F.date_format(F.min("t_dat"), "yyyy-MM-dd").alias("min_date"),
                         F.date_format(F.max("t_dat"), "yyyy-MM-dd").alias("max_date"))
    nums = t.select(F.expr("stack(3, 'rows', rows, 'customers', customers, 'articles', articles) "
                           "as (attribute, number)")).withColumn("text_value", F.lit(None).cast("string"))
    texts = t.select(F.expr("stack(2, 'min_date', min_date, 'max_date', max_date) as (attribute, text_value)")) \
        .withColumn("number", F.lit(None).cast("bigint"))
    return attrs.unionByName(nums.select("attribute", F.col("number").cast("bigint"), "text_value")) \
        .unionByName(texts.select("attribute", "number", "text_value"))


SPLITS = (70, 85)


def stratified_split(reviews: DataFrame, seed: int = 42, n_classes: int = 3) -> DataFrame:
    """70/15/15 split within each label by hashed order, with balanced class weights.

    Positions inside a label come from one global sort on (label, hash, id)
    minus the label's first row number, so a dominant label is not numbered
    in a single task.
    """
    lab = reviews.select("review_id", F.lower(F.trim("sentiment_label")).alias("label")) \
        .where(F.col("label").isNotNull()).withColumn("_h", F.xxhash64(F.lit(seed), "review_id"))
    numbered = global_row_number(lab, [F.col("label"), F.col("_h"), F.col("review_id")], "_rn")
    sizes = numbered.groupBy("label").agg(F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n"))
    total = lab.select(F.count(F.lit(1))).scalar()
    j = numbered.join(F.broadcast(sizes), "label").withColumn("_p", F.col("_rn") - F.col("_start"))
    split = F.when(F.col("_p") < F.expr(f"_n * {SPLITS[0]} div 100"), "train") \
        .when(F.col("_p") < F.expr(f"_n * {SPLITS[1]} div 100"), "validation").otherwise("test")
    return j.select("review_id", "label", split.alias("split"),
                    (total / (F.lit(n_classes) * F.col("_n"))).cast("double").alias("class_weight"))


def uniform_sample(transactions: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct transactions, uniformly by a seeded hash (repeatable)."""
    tx = unique_transactions(transactions, drop_null_date=False, canonical=False)
    return tx.orderBy(F.xxhash64(F.lit(seed), "transaction_id"), "transaction_id").limit(n) \
        .select("transaction_id", "t_dat", "customer_id", "article_id", "price")


def top_active_users(transactions: DataFrame, n: int = 1000) -> DataFrame:
    """All transactions of the ``n`` customers with the most transactions."""
    tx = unique_transactions(transactions, drop_null_date=False, canonical=False)
    top = tx.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), "customer_id").limit(n).select("customer_id")
    return tx.join(F.broadcast(top), "customer_id", "left_semi") \
        .select("transaction_id", "customer_id", "article_id", "t_dat", "price")


# ---------------------------------------------------------------- runners

def run_null_audit(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return null_audit({t: getattr(s, t) for t in NULL_AUDIT_COLUMNS})


def run_duplicate_key_audit(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return duplicate_key_audit(s.articles, s.transactions, s.site_events, s.customers)


def run_constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return constraint_audit(s.reviews, s.shop_orders, s.categories, s.wishlist, s.order_items)


def run_orphan_audit(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return orphan_audit(s.transactions, s.order_items, s.shop_orders, s.reviews, s.customers, s.articles)


def run_distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return distinct_profile(s.articles, s.transactions)


def run_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return stratified_split(Shop(spark, base).reviews)


def run_uniform_sample(spark: SparkSession, base: str) -> DataFrame:
    return uniform_sample(Shop(spark, base).transactions)


def run_top_active_users(spark: SparkSession, base: str) -> DataFrame:
    return top_active_users(Shop(spark, base).transactions)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
     f"FROM {t}" for t, cols in NULL_AUDIT_COLUMNS.items() for c in cols]
    + ["SELECT 'articles', 'stock_zero', count(*), count(*) FILTER (WHERE stock = 0) FROM articles"])

DUPLICATE_KEY_AUDIT_SQL = """
WITH k AS (
  SELECT 'articles' AS table_name, article_id AS key_value, md5(CAST(a AS VARCHAR)) AS h FROM articles a
  UNION ALL SELECT 'transactions', CAST(transaction_id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM transactions t
  UNION ALL SELECT 'site_events', CAST(event_id AS VARCHAR), md5(CAST(e AS VARCHAR)) FROM site_events e
  UNION ALL SELECT 'customers', lower(trim(email)), md5(CAST(c AS VARCHAR)) FROM customers c WHERE email IS NOT NULL)
SELECT table_name, key_value, count(*) AS occurrences, count(DISTINCT h) = 1 AS identical FROM k
GROUP BY 1, 2 HAVING count(*) > 1"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'rating_range' AS rule, count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS violations
FROM reviews
UNION ALL SELECT 'status_set', count(*) FILTER (WHERE lower(trim(payment_status)) IS NULL OR lower(trim(payment_status))
  NOT IN ('pending', 'paid', 'failed', 'refunded', 'shipped', 'cancelled')) FROM shop_orders
UNION ALL SELECT 'self_parent', count(*) FILTER (WHERE parent_category_id = category_id) FROM categories
UNION ALL SELECT 'missing_parent', count(*) FROM categories c WHERE parent_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = c.parent_category_id)
UNION ALL SELECT 'wishlist_pair', count(*) FROM (SELECT customer_id, article_id FROM wishlist GROUP BY 1, 2
  HAVING count(*) > 1)
UNION ALL SELECT 'orphan_lines', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"""

ORPHAN_AUDIT_SQL = f"""
WITH arts AS (SELECT DISTINCT {canon_sql('article_id')} AS k FROM articles)
SELECT 'transactions.customer_id' AS relationship, count(*) AS orphans, min(customer_id) AS example FROM transactions
  WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'transactions.article_id', count(*), min(article_id) FROM transactions
  WHERE {canon_sql('article_id')} NOT IN (SELECT k FROM arts)
UNION ALL SELECT 'order_items.article_id', count(*), min(article_id) FROM order_items
  WHERE {canon_sql('article_id')} NOT IN (SELECT k FROM arts)
UNION ALL SELECT 'shop_orders.customer_id', count(*), min(customer_id) FROM shop_orders
  WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'reviews.customer_id', count(*), min(customer_id) FROM reviews
  WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'reviews.article_id', count(*), min(article_id) FROM reviews
  WHERE {canon_sql('article_id')} NOT IN (SELECT k FROM arts)"""

DISTINCT_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS attribute, count(DISTINCT {c}) AS number, CAST(NULL AS VARCHAR) AS text_value FROM articles"
     for c in PROFILE_ATTRIBUTES]
    + ["SELECT 'rows', count(*), NULL FROM transactions",
       "SELECT 'customers', count(DISTINCT customer_id), NULL FROM transactions",
       "SELECT 'articles', count(DISTINCT article_id), NULL FROM transactions",
       "SELECT 'min_date', NULL, strftime(min(t_dat), '%Y-%m-%d') FROM transactions",
       "SELECT 'max_date', NULL, strftime(max(t_dat), '%Y-%m-%d') FROM transactions"])

TOP_ACTIVE_USERS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, customer_id, article_id, t_dat, price FROM transactions),
top AS (SELECT customer_id FROM t GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1000)
SELECT * FROM t WHERE customer_id IN (SELECT customer_id FROM top)"""


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls (and blank strings) of the given columns with their defaults."""
    out = df
    for col, value in defaults.items():
        c = F.col(col)
        if isinstance(df.schema[col].dataType, T.StringType):
            c = F.nullif(F.trim(c), F.lit(""))
        out = out.withColumn(col, F.coalesce(c, F.lit(value).cast(df.schema[col].dataType)))
    return out


#: Defaults applied to the shop's web orders.
ORDER_DEFAULTS = {"payment_status": "pending", "total_amount": 0, "shipping_address": ""}


def run_fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    orders = Shop(spark, base).shop_orders.withColumn("payment_status", F.lower(F.trim("payment_status")))
    return fill_defaults(orders, ORDER_DEFAULTS)
