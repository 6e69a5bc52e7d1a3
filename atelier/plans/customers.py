"""Customer marts: lifetime value, RFM, engagement, preferences and conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.dates import date_lit, first_of_month
from atelier.functions.events import count_stage
from atelier.operators.quantiles import exact_quantiles
from atelier.operators.ranking import exact_ntiles, global_row_number, top_n_per_group
from atelier.plans.sales import top_n_global
from atelier.sources.conformed import (EVENTS_SQL, LATEST_ARTICLES_SQL, TX_ALL_SQL, TX_SQL, latest_articles,
                                       unique_events, unique_transactions)
from atelier.sources.tables import Shop
from atelier.sources.writers import stored

RFM_AS_OF = "2025-01-01"


def customer_clv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, spend, average order value and lifespan per customer (all customers kept)."""
    per = (orders.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_s"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))
    out = customers.select("customer_id").join(per, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("_s", F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        F.round(F.col("_s") / F.col("_n"), 2).cast("decimal(22,2)").alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date"))
        .alias("customer_lifespan_days"))


def purchase_frequency(orders: DataFrame) -> DataFrame:
    """Orders per active month over the whole calendar months between first and last order."""
    per = (orders.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                first_of_month(F.min("order_date")).alias("first_month"),
                first_of_month(F.max("order_date")).alias("last_month")))
    months = (F.months_between("last_month", "first_month").cast("int") + 1)
    return per.withColumn("months_active", months) \
        .withColumn("avg_orders_per_month", F.col("total_orders") / F.col("months_active"))


def rfm(orders: DataFrame, as_of=RFM_AS_OF, buckets: int = 4) -> DataFrame:
    """Recency, frequency and monetary value with equal-size quartile scores.

    The three scores come from one exact distributed sort (see
    ``operators.ranking.exact_ntiles``): a plain ``ntile`` window without
    partitions would sort all customers in one task, three times.
    """
    per = (orders.groupBy("customer_id")
           .agg(F.datediff(date_lit(as_of), F.to_date(F.max("order_date"))).alias("recency_days"),
                F.count(F.lit(1)).alias("frequency"),
                F.sum("total_amount").cast("decimal(22,2)").alias("monetary")))
    scored = exact_ntiles(per, "customer_id", {"r_score": "recency_days", "f_score": "frequency",
                                                "m_score": "monetary"}, buckets)
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def customer_engagement(customers: DataFrame, events: DataFrame, orders: DataFrame,
                        reviews: DataFrame, stages=None) -> DataFrame:
    """Per customer: events by funnel stage, orders and reviews, each table
    aggregated on its own before the joins so no side multiplies another."""
    ev = (unique_events(events).groupBy("customer_id")
          .agg(F.count(F.lit(1)).alias("total_events"),
               count_stage("view", stages).alias("views"),
               count_stage("click", stages).alias("clicks"),
               count_stage("wishlist", stages).alias("wishlists"),
               count_stage("cart", stages).alias("carts"),
               count_stage("purchase", stages).alias("purchases")))
    od = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))
    rv = reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_reviews"))
    out = customers.select("customer_id").join(ev, "customer_id", "left") \
        .join(od, "customer_id", "left").join(rv, "customer_id", "left")
    cols = ["total_events", "views", "clicks", "wishlists", "carts", "purchases",
            "total_orders", "total_reviews"]
    return out.select("customer_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def customer_demographics(customers: DataFrame, as_of=RFM_AS_OF) -> DataFrame:
    return customers.select(
        "customer_id", "age", "active", "club_member_status", "fashion_news_frequency",
        F.datediff(date_lit(as_of), F.to_date("signup_date")).alias("signup_age_days"))


def trailing_window_spend(transactions: DataFrame, as_of="2024-12-31",
                          months: tuple[int, ...] = (6, 12)) -> DataFrame:
    """Overall counts plus frequency and spend over trailing calendar-month windows,
    all in one pass of conditional aggregates."""
    tx = unique_transactions(transactions, canonical=False)
    day = date_lit(as_of)
    zero = F.lit(0).cast("decimal(20,4)")
    aggs = [F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("price"), zero).cast("decimal(20,4)").alias("total_spent"),
            F.min("t_dat").alias("first_purchase"), F.max("t_dat").alias("last_purchase")]
    for m in months:
        inside = F.col("t_dat").between(F.add_months(day, -m), day)
        aggs += [F.count_if(inside).alias(f"frequency_{m}m"),
                 F.coalesce(F.sum(F.when(inside, F.col("price"))), zero)
                 .cast("decimal(20,4)").alias(f"monetary_{m}m")]
    out = tx.groupBy("customer_id").agg(*aggs) \
        .withColumn("recency_days", F.datediff(day, F.col("last_purchase")))
    cols = ["customer_id", "transactions", "total_spent", "first_purchase", "last_purchase",
            "recency_days"]
    for m in months:
        cols += [f"frequency_{m}m", f"monetary_{m}m"]
    return out.select(*cols)


def order_behavior(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, items, revenue and average order value, each order counted once:
    lines are summed per order before meeting the order headers."""
    items = order_items.groupBy("order_id").agg(F.sum("quantity").alias("_q"))
    per = (orders.join(items, "order_id", "left").groupBy("customer_id")
           .agg(F.count_distinct("order_id").alias("total_orders"),
                F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("total_items"),
                F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue")))
    return per.withColumn("avg_order_value",
                          F.col("total_revenue").cast("double") / F.col("total_orders"))


def _typed_purchases(transactions: DataFrame, articles: DataFrame) -> DataFrame:
    tx = unique_transactions(transactions, drop_null_date=False)
    arts = latest_articles(articles).select(
        "article_id", F.lower(F.trim("product_type_name")).alias("ptype"))
    return tx.join(arts, "article_id")


def top_category(transactions: DataFrame, articles: DataFrame) -> DataFrame:
    """Each buyer's most bought product type (ties by type name)."""
    counts = _typed_purchases(transactions, articles).groupBy("customer_id", "ptype") \
        .agg(F.count(F.lit(1)).alias("purchases"))
    top = top_n_per_group(counts, ["customer_id"],
                          [F.col("purchases").desc(), F.col("ptype").asc_nulls_first()], 1)
    return top.select("customer_id", F.col("ptype").alias("top_type"), "purchases")


def top_k_categories(transactions: DataFrame, articles: DataFrame, k: int = 3) -> DataFrame:
    """Each buyer's ``k`` most bought product types as an ordered list."""
    counts = _typed_purchases(transactions, articles).where(F.col("ptype").isNotNull()) \
        .groupBy("customer_id", "ptype").agg(F.count(F.lit(1)).alias("n"))
    top = top_n_per_group(counts, ["customer_id"], [F.col("n").desc(), F.col("ptype")], k)
    return (top.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "ptype"))).alias("_l"))
            .select("customer_id", F.transform("_l", lambda x: x["ptype"]).alias("top_categories")))


def channel_preference(transactions: DataFrame, channels: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Purchases per sales channel and the preferred one (lowest id on ties)."""
    tx = unique_transactions(transactions, drop_null_date=False, canonical=False) \
        .where(F.col("sales_channel_id").isin(*channels))
    per = tx.groupBy("customer_id").agg(
        *[F.count_if(F.col("sales_channel_id") == c).alias(f"channel_{c}") for c in channels])
    best = F.greatest(*[F.col(f"channel_{c}") for c in channels])
    pref = F.lit(None)
    for c in reversed(channels):
        pref = F.when(F.col(f"channel_{c}") == best, F.lit(c)).otherwise(pref)
    return per.withColumn("preferred_channel", pref.cast("int"))


def customer_rfm_measures(transactions: DataFrame, as_of=RFM_AS_OF) -> DataFrame:
    tx = unique_transactions(transactions, canonical=False)
    return tx.groupBy("customer_id").agg(
        F.datediff(date_lit(as_of), F.max("t_dat")).alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce(F.col("price"), F.lit(0))).cast("double").alias("monetary"))


def quantile_bin(col: str, edges: list[float]) -> Column:
    """Right-closed bin of ``col`` among deduplicated ``edges``; lowest value in bin 0."""
    below = sum((F.when(F.col(col) > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return F.greatest(below - 1, F.lit(0)).cast("int")


def rfm_quintiles(transactions: DataFrame, as_of=RFM_AS_OF, q: int = 5) -> DataFrame:
    """Quantile bins 0..q-1 of recency, frequency and monetary, and their sum.

    Bin edges are exact interpolated quantiles from one distributed sort; the
    handful of edges then become literals in a per-row expression.
    """
    per = customer_rfm_measures(transactions, as_of)
    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(per, ["recency", "frequency", "monetary"], probs)
    out = per
    for col, name in (("recency", "r_bin"), ("frequency", "f_bin"), ("monetary", "m_bin")):
        e = sorted(set(v for v in edges[col] if v is not None))
        out = out.withColumn(name, quantile_bin(col, e))
    return out.withColumn("rfm_score", (F.col("r_bin") + F.col("f_bin") + F.col("m_bin")).cast("int")) \
        .select("customer_id", F.col("recency").cast("int").alias("recency"), "frequency",
                "monetary", "r_bin", "f_bin", "m_bin", "rfm_score")


def loyalty_summary(customers: DataFrame, k: int = 20) -> DataFrame:
    """Summary statistics of the stored loyalty score plus the ``k`` most loyal customers."""
    summary = customers.agg(
        F.count("loyalty_score").alias("customers"), F.min("loyalty_score").alias("min_score"),
        F.max("loyalty_score").alias("max_score"),
        F.round(F.avg("loyalty_score"), 2).cast("decimal(16,2)").alias("avg_score"))
    summary = summary.select(F.lit("summary").alias("row_kind"), F.lit(None).cast("int").alias("rank"),
                             F.lit(None).cast("string").alias("customer_id"), "customers",
                             "min_score", "max_score", "avg_score")
    top = top_n_global(customers.select("customer_id", "loyalty_score"),
                       [F.col("loyalty_score").desc(), F.col("customer_id")], k)
    top = top.select(F.lit("top").alias("row_kind"), F.col("rank").cast("int"), "customer_id",
                     F.lit(None).cast("bigint").alias("customers"),
                     F.lit(None).cast("decimal(12,2)").alias("min_score"),
                     F.col("loyalty_score").cast("decimal(12,2)").alias("max_score"),
                     F.lit(None).cast("decimal(16,2)").alias("avg_score"))
    return summary.unionByName(top)


def customer_history(orders: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` orders of every customer (bulk form of the history page)."""
    top = top_n_per_group(orders, ["customer_id"],
                          [F.col("order_date").desc(), F.col("order_id").desc()], n, "position")
    return top.select("customer_id", F.col("position").cast("int"), "order_id", "order_date",
                      "total_amount", "payment_status")


def conform_customers(customers: DataFrame, transactions: DataFrame, active_days: int = 90) -> DataFrame:
    """Decide missing active flags, default blank gender, make duplicate e-mails unique.

    Missing flags become true for customers with a purchase in the last
    ``active_days`` of the sales fact. Customers sharing an e-mail ignoring case
    keep order by customer_id; the n-th copy gets ``local+n@domain``.
    """
    tx = unique_transactions(transactions, canonical=False)
    latest = tx.select(F.max("t_dat")).scalar()
    recent = (tx.where(F.col("t_dat") >= F.date_sub(latest, active_days))
              .select("customer_id").distinct().withColumn("_recent", F.lit(True)))
    email = F.trim("email")
    # Position inside each e-mail group from one global sort minus the group's
    # first row number: a junk address shared by many customers is not numbered
    # in a single task.
    keyed = customers.withColumn("_ek", F.lower(email))
    numbered = global_row_number(keyed, [F.col("_ek"), F.col("customer_id")], "_rn")
    starts = numbered.groupBy("_ek").agg(F.min("_rn").alias("_start"))
    customers = numbered.join(starts, numbered["_ek"].eqNullSafe(starts["_ek"])).drop(starts["_ek"])
    n = F.col("_rn") - F.col("_start") + 1
    at = F.instr(email, "@")
    local = F.when(at > 0, F.substring_index(email, "@", 1)).otherwise(email)
    domain = F.when(at > 0, F.expr("substr(trim(email), instr(trim(email), '@') + 1)")).otherwise(F.lit(""))
    unique_email = F.when(n >= 2, F.concat(F.lower(local), F.lit("+"), n.cast("string"), F.lit("@"),
                                           F.lower(domain))).otherwise(email)
    gender = F.coalesce(F.nullif(F.trim("gender"), F.lit("")), F.lit("Other"))
    out = customers.join(recent, "customer_id", "left")
    return out.select(
        "customer_id", unique_email.alias("email"),
        F.coalesce(F.col("active"), F.coalesce(F.col("_recent"), F.lit(False))).alias("active"),
        gender.alias("gender"), "age", "club_member_status", "signup_date")


# ---------------------------------------------------------------- runners

def run_customer_clv(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return customer_clv(s.customers, s.shop_orders)


def run_purchase_frequency(spark: SparkSession, base: str) -> DataFrame:
    return purchase_frequency(Shop(spark, base).shop_orders)


def run_rfm(spark: SparkSession, base: str) -> DataFrame:
    return rfm(Shop(spark, base).shop_orders)


def run_customer_engagement(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return customer_engagement(s.customers, s.site_events, s.shop_orders, s.reviews)


def run_customer_demographics(spark: SparkSession, base: str) -> DataFrame:
    return customer_demographics(Shop(spark, base).customers)


def run_trailing_window_spend(spark: SparkSession, base: str) -> DataFrame:
    return trailing_window_spend(Shop(spark, base).transactions)


def run_order_behavior(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return order_behavior(s.shop_orders, s.order_items)


def run_top_category(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return top_category(s.transactions, s.articles)


def run_top_k_categories(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return top_k_categories(s.transactions, s.articles)


def run_channel_preference(spark: SparkSession, base: str) -> DataFrame:
    return channel_preference(Shop(spark, base).transactions)


def run_rfm_quintiles(spark: SparkSession, base: str) -> DataFrame:
    return rfm_quintiles(Shop(spark, base).transactions)


def run_loyalty_summary(spark: SparkSession, base: str) -> DataFrame:
    return loyalty_summary(Shop(spark, base).customers)


def run_customer_history(spark: SparkSession, base: str) -> DataFrame:
    return customer_history(Shop(spark, base).shop_orders)


def run_conform_customers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    s = Shop(spark, base)
    return stored(conform_customers(s.customers, s.transactions), "customers", out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_CLV_SQL = """
WITH o AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS s, min(order_date) AS first_order_date,
                  max(order_date) AS last_order_date FROM shop_orders GROUP BY 1)
SELECT c.customer_id, coalesce(o.n, 0) AS total_orders, CAST(coalesce(o.s, 0) AS DECIMAL(22,2)) AS total_spent,
       CAST((2 * CAST(o.s * 100 AS HUGEINT) + o.n) // (2 * o.n) AS DECIMAL(24,0)) * CAST(0.01 AS DECIMAL(3,2))
         AS avg_order_value, o.first_order_date, o.last_order_date,
       date_diff('day', CAST(o.first_order_date AS DATE), CAST(o.last_order_date AS DATE)) AS customer_lifespan_days
FROM customers c LEFT JOIN o USING (customer_id)"""

PURCHASE_FREQUENCY_SQL = """
WITH p AS (SELECT customer_id, count(*) AS total_orders,
                  CAST(date_trunc('month', min(order_date)) AS DATE) AS first_month,
                  CAST(date_trunc('month', max(order_date)) AS DATE) AS last_month
           FROM shop_orders GROUP BY 1)
SELECT *, CAST(date_diff('month', first_month, last_month) + 1 AS INTEGER) AS months_active,
       total_orders / (date_diff('month', first_month, last_month) + 1) AS avg_orders_per_month FROM p"""

RFM_SQL = """
WITH p AS (SELECT customer_id, date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-01-01') AS recency_days,
                  count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
           FROM shop_orders GROUP BY 1)
SELECT *, ntile(4) OVER (ORDER BY recency_days, customer_id) AS r_score,
       ntile(4) OVER (ORDER BY frequency, customer_id) AS f_score,
       ntile(4) OVER (ORDER BY monetary, customer_id) AS m_score FROM p"""

CUSTOMER_ENGAGEMENT_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT customer_id, count(*) AS total_events, count(*) FILTER (WHERE etype = 'view') AS views,
             count(*) FILTER (WHERE etype = 'click') AS clicks, count(*) FILTER (WHERE etype = 'wishlist') AS wishlists,
             count(*) FILTER (WHERE etype IN ('add_to_cart', 'cart')) AS carts,
             count(*) FILTER (WHERE etype IN ('purchase', 'buy')) AS purchases FROM ev GROUP BY 1),
o AS (SELECT customer_id, count(*) AS n FROM shop_orders GROUP BY 1),
r AS (SELECT customer_id, count(*) AS n FROM reviews GROUP BY 1)
SELECT c.customer_id, coalesce(e.total_events, 0) AS total_events, coalesce(e.views, 0) AS views,
       coalesce(e.clicks, 0) AS clicks, coalesce(e.wishlists, 0) AS wishlists, coalesce(e.carts, 0) AS carts,
       coalesce(e.purchases, 0) AS purchases, coalesce(o.n, 0) AS total_orders, coalesce(r.n, 0) AS total_reviews
FROM customers c LEFT JOIN e USING (customer_id) LEFT JOIN o USING (customer_id) LEFT JOIN r USING (customer_id)"""

CUSTOMER_DEMOGRAPHICS_SQL = """
SELECT customer_id, age, active, club_member_status, fashion_news_frequency,
       date_diff('day', CAST(signup_date AS DATE), DATE '2025-01-01') AS signup_age_days FROM customers"""

TRAILING_WINDOW_SPEND_SQL = f"""
WITH {TX_SQL}
SELECT customer_id, count(*) AS transactions, coalesce(sum(price), 0) AS total_spent, min(t_dat) AS first_purchase,
       max(t_dat) AS last_purchase, date_diff('day', max(t_dat), DATE '2024-12-31') AS recency_days,
       count(*) FILTER (WHERE t_dat BETWEEN DATE '2024-12-31' - INTERVAL 6 MONTH AND DATE '2024-12-31') AS frequency_6m,
       coalesce(sum(price) FILTER (WHERE t_dat BETWEEN DATE '2024-12-31' - INTERVAL 6 MONTH AND DATE '2024-12-31'), 0)
         AS monetary_6m,
       count(*) FILTER (WHERE t_dat BETWEEN DATE '2024-12-31' - INTERVAL 12 MONTH AND DATE '2024-12-31')
         AS frequency_12m,
       coalesce(sum(price) FILTER (WHERE t_dat BETWEEN DATE '2024-12-31' - INTERVAL 12 MONTH AND DATE '2024-12-31'), 0)
         AS monetary_12m
FROM tx GROUP BY 1"""

ORDER_BEHAVIOR_SQL = """
WITH i AS (SELECT order_id, sum(quantity) AS q FROM order_items GROUP BY 1)
SELECT o.customer_id, count(DISTINCT o.order_id) AS total_orders, coalesce(sum(i.q), 0) AS total_items,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / count(DISTINCT o.order_id) AS avg_order_value
FROM shop_orders o LEFT JOIN i USING (order_id) GROUP BY 1"""

TOP_CATEGORY_SQL = f"""
WITH {TX_ALL_SQL}, {LATEST_ARTICLES_SQL},
c AS (SELECT t.customer_id, lower(trim(a.product_type_name)) AS ptype, count(*) AS n
      FROM tx_all t JOIN latest_articles a USING (article_id) GROUP BY 1, 2)
SELECT customer_id, ptype AS top_type, n AS purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, ptype NULLS FIRST) AS rn FROM c)
WHERE rn = 1"""

TOP_K_CATEGORIES_SQL = f"""
WITH {TX_ALL_SQL}, {LATEST_ARTICLES_SQL},
c AS (SELECT t.customer_id, lower(trim(a.product_type_name)) AS ptype, count(*) AS n
      FROM tx_all t JOIN latest_articles a USING (article_id) WHERE a.product_type_name IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, list_slice(list(ptype ORDER BY n DESC, ptype), 1, 3) AS top_categories FROM c GROUP BY 1"""

CHANNEL_PREFERENCE_SQL = f"""
WITH {TX_ALL_SQL},
p AS (SELECT customer_id, count(*) FILTER (WHERE sales_channel_id = 1) AS channel_1,
             count(*) FILTER (WHERE sales_channel_id = 2) AS channel_2,
             count(*) FILTER (WHERE sales_channel_id = 3) AS channel_3
      FROM tx_all WHERE sales_channel_id IN (1, 2, 3) GROUP BY 1)
SELECT *, CASE WHEN channel_1 >= channel_2 AND channel_1 >= channel_3 THEN 1
               WHEN channel_2 >= channel_3 THEN 2 ELSE 3 END AS preferred_channel FROM p"""

RFM_QUINTILES_SQL = f"""
WITH {TX_SQL},
p AS (SELECT customer_id, date_diff('day', max(t_dat), DATE '2025-01-01') AS recency, count(*) AS frequency,
             CAST(sum(coalesce(price, 0)) AS DOUBLE) AS monetary FROM tx GROUP BY 1),
e AS (SELECT list_distinct(quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS re,
             list_distinct(quantile_cont(frequency, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS fe,
             list_distinct(quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS me FROM p),
b AS (SELECT p.*, greatest(len(list_filter(re, lambda x: x < recency)) - 1, 0) AS r_bin,
             greatest(len(list_filter(fe, lambda x: x < frequency)) - 1, 0) AS f_bin,
             greatest(len(list_filter(me, lambda x: x < monetary)) - 1, 0) AS m_bin FROM p, e)
SELECT *, r_bin + f_bin + m_bin AS rfm_score FROM b"""

LOYALTY_SUMMARY_SQL = """
SELECT 'summary' AS row_kind, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS customer_id,
       count(loyalty_score) AS customers, min(loyalty_score) AS min_score, max(loyalty_score) AS max_score,
       CAST(round(avg(loyalty_score), 2) AS DECIMAL(16,2)) AS avg_score FROM customers
UNION ALL
SELECT 'top', rank, customer_id, NULL, NULL, loyalty_score, NULL FROM (
  SELECT row_number() OVER (ORDER BY loyalty_score DESC, customer_id) AS rank, customer_id, loyalty_score
  FROM customers) WHERE rank <= 20"""

CUSTOMER_HISTORY_SQL = """
SELECT customer_id, position, order_id, order_date, total_amount, payment_status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS position
  FROM shop_orders) WHERE position <= 10"""

CONFORM_CUSTOMERS_SQL = f"""
WITH {TX_SQL},
recent AS (SELECT DISTINCT customer_id FROM tx WHERE t_dat >= (SELECT max(t_dat) FROM tx) - INTERVAL 90 DAY),
c AS (SELECT *, trim(email) AS em,
             row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY customer_id) AS n FROM customers)
SELECT c.customer_id,
       CASE WHEN n >= 2 THEN
         lower(CASE WHEN strpos(em, '@') > 0 THEN split_part(em, '@', 1) ELSE em END) || '+' || n || '@' ||
         lower(CASE WHEN strpos(em, '@') > 0 THEN substr(em, strpos(em, '@') + 1) ELSE '' END)
       ELSE em END AS email,
       coalesce(c.active, r.customer_id IS NOT NULL) AS active,
       coalesce(nullif(trim(gender), ''), 'Other') AS gender, age, club_member_status, signup_date
FROM c LEFT JOIN recent r USING (customer_id)"""


def loyalty_score(orders: DataFrame, reviews: DataFrame, wishlist: DataFrame) -> DataFrame:
    """Loyalty points per customer: order spend, 5/3/1 points for 5/4/3-star reviews and
    half a point per wishlist item, as one union of point rows and one aggregate."""
    pts = F.when(F.col("rating") == 5, 5).when(F.col("rating") == 4, 3).when(F.col("rating") == 3, 1).otherwise(0)
    rows = orders.select("customer_id", F.col("total_amount").cast("double").alias("p")) \
        .unionByName(reviews.select("customer_id", pts.cast("double").alias("p"))) \
        .unionByName(wishlist.select("customer_id", F.lit(0.5).alias("p")))
    return rows.groupBy("customer_id").agg(F.round(F.sum("p"), 2).alias("loyalty_score"))


def run_loyalty_score(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return loyalty_score(s.shop_orders, s.reviews, s.wishlist)


LOYALTY_SCORE_SQL = """
SELECT customer_id, round(sum(p), 2) AS loyalty_score FROM (
  SELECT customer_id, CAST(total_amount AS DOUBLE) AS p FROM shop_orders
  UNION ALL SELECT customer_id, CASE rating WHEN 5 THEN 5 WHEN 4 THEN 3 WHEN 3 THEN 1 ELSE 0 END FROM reviews
  UNION ALL SELECT customer_id, 0.5 FROM wishlist) GROUP BY 1"""
