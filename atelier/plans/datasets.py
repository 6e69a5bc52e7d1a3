"""Model-ready datasets built from the shop tables and written for training jobs:
user-item interactions, purchase activity, wide customer features, article
content, daily sales and review sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.dates import date_lit
from atelier.functions.events import count_stage
from atelier.plans.catalog import article_content_dataset
from atelier.plans.customers import (channel_preference, customer_demographics, order_behavior,
                                     top_category, trailing_window_spend)
from atelier.plans.timeseries import daily_sales_dataset
from atelier.sources.conformed import TX_SQL, unique_events, unique_transactions
from atelier.sources.tables import Shop
from atelier.sources.writers import output_folder, read_latest_version, replace_table, stored, write_versioned

DATASET_AS_OF = "2025-01-01"


def interactions_dataset(transactions: DataFrame, as_of=DATASET_AS_OF, half_life_days: float = 30.0) -> DataFrame:
    """Per (customer, article): purchases, spend, first/last day, recency and a
    time-decayed score count * exp(-recency / 30)."""
    tx = unique_transactions(transactions)
    per = tx.groupBy("customer_id", "article_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,4)").alias("total_spent"),
        F.min("t_dat").alias("first_purchase_date"), F.max("t_dat").alias("last_purchase_date"))
    rec = F.datediff(date_lit(as_of), F.col("last_purchase_date"))
    return per.withColumn("recency_days", rec) \
        .withColumn("time_weighted_score", F.col("purchase_count") * F.exp(-F.col("recency_days") / half_life_days))


def event_features_dataset(transactions: DataFrame) -> DataFrame:
    """Per customer purchase activity: count, first/last day, total and mean spend."""
    tx = unique_transactions(transactions, canonical=False)
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_events"), F.min("t_dat").alias("first_event_date"),
        F.max("t_dat").alias("last_event_date"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,4)").alias("total_spent"),
        F.avg(F.col("price").cast("double")).alias("avg_spent"))


def customer_features_dataset(customers: DataFrame, transactions: DataFrame, events: DataFrame,
                              articles: DataFrame, orders: DataFrame, order_items: DataFrame,
                              wishlist: DataFrame, as_of=DATASET_AS_OF) -> DataFrame:
    """Wide per-customer features: demographics, purchase RFM, trailing spend, order
    behaviour, event behaviour, top category, channels and wishlist, each group
    aggregated on its own and left-joined to the customers; ratios are null
    (not infinite) when their divisor is 0."""
    demo = customer_demographics(customers, as_of)
    tx = unique_transactions(transactions, canonical=False)
    rfm = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("total_amount_spent"),
        F.min("t_dat").alias("first_purchase_date"), F.max("t_dat").alias("last_purchase_date"),
        F.datediff(date_lit(as_of), F.max("t_dat")).alias("recency_days"))
    trailing = trailing_window_spend(transactions, as_of).select(
        "customer_id", "frequency_6m", "monetary_6m", "frequency_12m", "monetary_12m")
    orders_f = order_behavior(orders, order_items).withColumnRenamed("total_revenue", "order_revenue")
    ev = unique_events(events).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("event_count"), count_stage("view").alias("views"),
        count_stage("click").alias("clicks"), count_stage("cart").alias("cart_additions"),
        count_stage("purchase").alias("buys"), count_stage("wishlist").alias("wishlist_events"))
    top = top_category(transactions, articles).select("customer_id", F.col("top_type").alias("top_category"))
    chan = channel_preference(transactions).select("customer_id", "preferred_channel")
    wish = wishlist.groupBy("customer_id").agg(F.count(F.lit(1)).alias("wishlist_size"))
    out = demo
    for part in (rfm, trailing, orders_f, ev, top, chan, wish):
        out = out.join(part, "customer_id", "left")
    ratio = F.try_divide
    return out.select(
        "*",
        ratio(F.col("total_amount_spent"), F.col("total_transactions")).alias("avg_transaction_value"),
        ratio(F.col("total_items").cast("double"), F.col("total_orders")).alias("basket_size"),
        F.when(F.col("cart_additions") > 0, F.lit(1.0) - F.col("buys") / F.col("cart_additions"))
        .alias("abandon_rate"),
        ratio(F.col("buys").cast("double"), F.col("event_count")).alias("conversion_rate"),
        ratio(F.col("clicks").cast("double"), F.col("views")).alias("click_through_rate"),
        ratio(F.col("cart_additions").cast("double"), F.col("views")).alias("add_to_cart_rate"),
        ratio(F.col("buys").cast("double"), F.col("views")).alias("view_to_buy_rate"))


def write_interactions(df: DataFrame, path: str) -> str:
    return write_versioned(df, path)


def write_daily_sales(df: DataFrame, path: str) -> None:
    replace_table(df, path, ["year", "month"])


# ---------------------------------------------------------------- runners

def run_interactions_dataset(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    path = f"{output_folder(spark, out)}/interactions"
    write_interactions(interactions_dataset(Shop(spark, base).transactions), path)
    return read_latest_version(spark, path)


def run_event_features_dataset(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return stored(event_features_dataset(Shop(spark, base).transactions), "event_features", out)


def run_customer_features_dataset(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return customer_features_dataset(s.customers, s.transactions, s.site_events, s.articles, s.shop_orders,
                                     s.order_items, s.wishlist)


def build_all(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Build and write every dataset: versioned folders for interactions and
    article content, year/month partitions for daily sales, plain tables else."""
    s = Shop(spark, base)
    out = out_dir.rstrip("/")
    paths = {
        "interactions": write_versioned(interactions_dataset(s.transactions), f"{out}/interactions"),
        "article_content": write_versioned(article_content_dataset(s.articles, s.categories),
                                           f"{out}/article_content"),
    }
    replace_table(daily_sales_dataset(s.transactions, s.articles), f"{out}/daily_sales", ["year", "month"])
    replace_table(event_features_dataset(s.transactions), f"{out}/event_features")
    replace_table(customer_features_dataset(s.customers, s.transactions, s.site_events, s.articles,
                                            s.shop_orders, s.order_items, s.wishlist), f"{out}/customer_features")
    paths.update({n: f"{out}/{n}" for n in ("daily_sales", "event_features", "customer_features")})
    return paths


# ---------------------------------------------------------------- reference SQL (DuckDB)

INTERACTIONS_DATASET_SQL = f"""
WITH {TX_SQL}
SELECT customer_id, article_id, count(*) AS purchase_count, coalesce(sum(price), 0) AS total_spent,
       min(t_dat) AS first_purchase_date, max(t_dat) AS last_purchase_date,
       date_diff('day', max(t_dat), DATE '2025-01-01') AS recency_days,
       count(*) * exp(-date_diff('day', max(t_dat), DATE '2025-01-01') / 30.0) AS time_weighted_score
FROM tx GROUP BY 1, 2"""

EVENT_FEATURES_DATASET_SQL = f"""
WITH {TX_SQL}
SELECT customer_id, count(*) AS total_events, min(t_dat) AS first_event_date, max(t_dat) AS last_event_date,
       coalesce(sum(price), 0) AS total_spent, avg(CAST(price AS DOUBLE)) AS avg_spent FROM tx GROUP BY 1"""
