"""What happens around an order: the campaign that led to it, repeat purchases,
articles bought together and parcels sent back."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.ids import canonical_article_id
from atelier.operators.asof import latest_before
from atelier.sources.conformed import LATEST_ARTICLES_SQL, TX_SQL, canon_sql, unique_events, unique_transactions
from atelier.sources.tables import Shop
from atelier.sources.writers import output_folder, stored


def campaign_attribution(shop_orders: DataFrame, site_events: DataFrame) -> DataFrame:
    """Every order with the campaign its customer last met before ordering, however long before."""
    met = unique_events(site_events).where("customer_id IS NOT NULL AND campaign_id IS NOT NULL")
    orders = shop_orders.select("order_id", "customer_id", "total_amount", "order_date")
    last = latest_before(orders, met, "customer_id", "order_date", "created_at", ["event_id", "campaign_id"])
    return last.select("order_id", "customer_id", "total_amount", "latest.campaign_id", "latest.event_id",
                       F.extract(F.lit("DAY"), F.col("order_date") - F.col("latest.created_at")).cast("int").alias("days_since"))


def campaign_revenue(attributed: DataFrame) -> DataFrame:
    """Orders and revenue per campaign; orders without one have a row of their own."""
    return attributed.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many bought in each later
    month and for how much. Months in which nobody bought count with zero."""
    monthly = (unique_transactions(transactions).groupBy("customer_id", F.trunc("t_dat", "month").alias("month"))
               .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spent")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (monthly.withColumn("cohort", cohort).groupBy("cohort", "month")
             .agg(F.count("customer_id").alias("active_customers"), F.sum("spent").alias("revenue")))
    # One row per pair of calendar months is left here, so a single window over all of them is small.
    sizes = (cells.withColumn("last", F.max("month").over(Window.partitionBy())).where("month = cohort")
             .select("cohort", F.col("active_customers").alias("cohort_size"),
                     F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    active = F.coalesce("active_customers", F.lit(0))
    number = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return sizes.join(cells, ["cohort", "month"], "left").select(
        "cohort", number.cast("int").alias("month_number"), "cohort_size", active.cast("long").alias("active_customers"),
        (active / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,4)").alias("revenue"))


def return_rates(shop_orders: DataFrame, order_items: DataFrame, order_returns: DataFrame, articles: DataFrame) -> DataFrame:
    """Per article of the catalog: orders that held it, the share of them that came back
    (in however many parcels) and the mean days until the first parcel."""
    back = order_returns.groupBy("order_id").agg(F.min("returned_at").alias("back_at"), F.lit(True).alias("returned"))
    orders = (shop_orders.select("order_id", "order_date").dropDuplicates(["order_id"]).join(back, "order_id", "left")
              .select("order_id", "returned", F.datediff("back_at", "order_date").alias("days")))
    held = order_items.select("order_id", canonical_article_id("article_id").alias("article_id")).distinct()
    rates = held.join(orders, "order_id").groupBy("article_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("returned").alias("returned_orders"), F.avg("days").alias("first_return_days"))
    catalog = articles.select(canonical_article_id("article_id").alias("article_id")).distinct()
    return catalog.join(rates, "article_id", "left").select(
        "article_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("returned_orders", F.lit(0)).cast("long").alias("returned_orders"),
        (F.col("returned_orders") / F.col("orders")).alias("return_rate"), "first_return_days")


def basket_rules(order_items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Rules from any set of articles to one further article that share at least
    ``min_orders`` baskets. Frequent sets are grown by Spark's parallel FP-growth."""
    baskets = (order_items.where("order_id IS NOT NULL AND article_id IS NOT NULL").groupBy("order_id")
               .agg(F.collect_set(canonical_article_id("article_id")).alias("items")))
    n = baskets.count()
    # Half an order below the limit, so that rounding of the share never moves the limit.
    share = min(1.0, (min_orders - 0.5) / max(n, 1))
    rules = FPGrowth(itemsCol="items", minSupport=share, minConfidence=0.0).fit(baskets).associationRules
    return rules.where(F.round(F.col("support") * n) >= min_orders).select(
        F.array_join(F.sort_array("antecedent"), ",").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("orders"), "confidence", "lift")


# ---------------------------------------------------------------- runners

def run_campaign_attribution(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the credited orders and the revenue of every campaign."""
    s, path = Shop(spark, base), output_folder(spark, out)
    orders = stored(campaign_attribution(s.shop_orders, s.site_events), "order_campaigns", path)
    stored(campaign_revenue(orders), "campaign_revenue", path)
    return orders


def run_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(Shop(spark, base).transactions)


def run_return_rates(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return return_rates(s.shop_orders, s.order_items, s.order_returns, s.articles)


def run_basket_rules(spark: SparkSession, base: str) -> DataFrame:
    return basket_rules(Shop(spark, base).order_items)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CAMPAIGN_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT event_id, customer_id, campaign_id, created_at FROM site_events
           WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL),
best AS (SELECT o.order_id, max(struct_pack(t := e.created_at, i := e.event_id, c := e.campaign_id)) AS b
         FROM shop_orders o JOIN e ON e.customer_id = o.customer_id AND e.created_at <= o.order_date GROUP BY 1)
SELECT o.order_id, o.customer_id, o.total_amount, b.c AS campaign_id, b.i AS event_id,
       CAST(floor(epoch(o.order_date - b.t) / 86400) AS INT) AS days_since
FROM shop_orders o LEFT JOIN best USING (order_id)"""

COHORT_RETENTION_SQL = f"""
WITH {TX_SQL},
firsts AS (SELECT customer_id, date_trunc('month', min(t_dat)) AS cohort FROM tx GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(t_dat) FROM tx), INTERVAL 1 MONTH)) AS m
         FROM sizes),
bought AS (SELECT f.cohort, date_trunc('month', t.t_dat) AS m, count(DISTINCT t.customer_id) AS n, sum(t.price) AS r
           FROM tx t JOIN firsts f USING (customer_id) GROUP BY 1, 2)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(date_diff('month', g.cohort, g.m) AS INT) AS month_number, g.cohort_size,
       coalesce(b.n, 0) AS active_customers, coalesce(b.n, 0) / g.cohort_size AS retention, coalesce(b.r, 0) AS revenue
FROM grid g LEFT JOIN bought b ON b.cohort = g.cohort AND b.m = g.m"""

RETURN_RATES_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
held AS (SELECT DISTINCT {canon_sql('i.article_id')} AS article_id, o.order_id, CAST(o.order_date AS DATE) AS day
         FROM order_items i JOIN shop_orders o USING (order_id)),
back AS (SELECT order_id, CAST(min(returned_at) AS DATE) AS back_day FROM order_returns GROUP BY 1)
SELECT a.article_id, count(h.order_id) AS orders, count(b.order_id) AS returned_orders,
       CASE WHEN count(h.order_id) > 0 THEN count(b.order_id) / count(h.order_id) END AS return_rate,
       avg(b.back_day - h.day) AS first_return_days
FROM latest_articles a LEFT JOIN held h USING (article_id) LEFT JOIN back b ON b.order_id = h.order_id GROUP BY 1"""
