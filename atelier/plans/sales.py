"""Sales, orders and baskets: the order marts behind the shop dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.dates import date_lit, first_of_month, ts_lit
from atelier.functions.ids import canonical_article_id
from atelier.functions.pricing import sale_price, shop_price, stock_status
from atelier.operators.ranking import global_row_number
from atelier.sources.writers import output_folder, replace_table, stored
from atelier.sources.conformed import (LATEST_ARTICLES_SQL, SHOP_PRICE_SQL, TX_SQL, canon_sql,
                                       latest_articles, unique_transactions)
from atelier.sources.tables import Shop

ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("order_item_id", T.LongType()), T.StructField("article_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("line_total", T.DecimalType(12, 2))]))


def top_n_global(df: DataFrame, order, n: int, rank_col: str = "rank") -> DataFrame:
    """Global top-n: a per-partition top-n merged on one task (TakeOrderedAndProject),
    then numbered over the n survivors only."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# ---------------------------------------------------------------- order marts

def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct customers per calendar month of order_date."""
    return (orders.groupBy(first_of_month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.count_distinct("customer_id").alias("unique_customers")))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct customers per calendar day of order_date."""
    return (orders.groupBy(F.to_date("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.count_distinct("customer_id").alias("unique_customers")))


def revenue_by_channel_day(transactions: DataFrame, date_from=None, date_to=None,
                           channel_id: int | None = None) -> DataFrame:
    """Revenue and transactions per (day, channel); optional date and channel filters
    are applied before re-sent rows are removed (these are identical), so they reach
    the parquet scan."""
    if date_from is not None:
        transactions = transactions.where(F.col("t_dat") >= date_lit(date_from))
    if date_to is not None:
        transactions = transactions.where(F.col("t_dat") <= date_lit(date_to))
    if channel_id is not None:
        transactions = transactions.where(F.col("sales_channel_id") == channel_id)
    tx = unique_transactions(transactions, canonical=False)
    return (tx.groupBy("t_dat", "sales_channel_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0).cast("decimal(20,4)"))
                 .cast("decimal(20,4)").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_transactions")))


def order_details(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order with its lines as an id-ordered array (empty when it has none)."""
    lines = (order_items.groupBy("order_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "order_item_id", "article_id", "quantity", "unit_price", "line_total"))).alias("items"),
                 F.sum("quantity").alias("n_items")))
    return (orders.join(lines, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "total_amount", "payment_status",
                    F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("items", F.array().cast(ITEM_TYPE)).alias("items")))


def order_lines_flat(order_items: DataFrame, orders: DataFrame, articles: DataFrame,
                     customers: DataFrame) -> DataFrame:
    """Order lines widened with order, article and customer attributes."""
    arts = latest_articles(articles).select(F.col("article_id").alias("_aid"), "prod_name",
                                            "product_type_name")
    cust = customers.select("customer_id", "age")
    return (order_items
            .join(orders.select("order_id", "customer_id", "order_date", "payment_status"),
                  "order_id")
            .join(arts, canonical_article_id(order_items["article_id"]) == F.col("_aid"), "left")
            .join(cust, "customer_id", "left")
            .select("order_item_id", "order_id", "customer_id", "order_date", "payment_status",
                    "article_id", "prod_name", "product_type_name", "age", "quantity",
                    "unit_price", "line_total"))


def product_demand(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Quantity, revenue and orders per article and month of order_date."""
    return (order_items.join(orders.select("order_id", "order_date"), "order_id")
            .groupBy("article_id", first_of_month("order_date").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"),
                 F.sum("line_total").alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def sales_by_attribute(transactions: DataFrame, articles: DataFrame,
                       dims: tuple[str, ...] = ("product_group_name", "section_name"),
                       where=None) -> DataFrame:
    """Sales, buyers, articles, mean price and revenue per catalog attribute combination."""
    tx = unique_transactions(transactions)
    arts = latest_articles(articles).select("article_id", *dims)
    if where is not None:
        arts = arts.where(where)
    return (tx.join(arts, "article_id")
            .groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.count_distinct("article_id").alias("articles"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"),
                 F.sum("price").cast("decimal(20,4)").alias("revenue")))


def top_customers_by_spend(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest summed order amount."""
    per = (orders.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("total_spent")))
    return top_n_global(per, [F.col("total_spent").desc(), F.col("customer_id")], n) \
        .select("rank", "customer_id", "orders", "total_spent")


def top_orders(orders: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the highest total of their lines; lines of unknown orders do not count."""
    per = (items.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("num_items"), F.sum("line_total").cast("decimal(22,2)").alias("total"))
           .join(orders.select("order_id"), "order_id", "left_semi"))
    return top_n_global(per, [F.col("total").desc(), F.col("order_id")], n) \
        .select("rank", "order_id", "num_items", "total")


def normalized_payment_status(col="payment_status"):
    c = F.lower(F.trim(F.col(col)))
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("pending"))


def payment_status_summary(orders: DataFrame) -> DataFrame:
    """Count, oldest and newest order per normalised payment status."""
    return (orders.groupBy(normalized_payment_status().alias("payment_status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("oldest"),
                 F.max("order_date").alias("newest")))


def dashboard_kpis(orders: DataFrame, customers: DataFrame, articles: DataFrame,
                   reviews: DataFrame, as_of="2024-12-31", low_stock_below: int = 25) -> DataFrame:
    """One row of shop KPIs as of a day, each figure a scalar subquery of its own table."""
    day = date_lit(as_of)
    start = ts_lit(as_of)
    zero = F.lit(0).cast("decimal(22,2)")
    d = F.to_date("order_date")
    rev_today = orders.agg(F.coalesce(F.sum(F.when(d == day, F.col("total_amount"))), zero)
                           .cast("decimal(22,2)")).scalar()
    rev_month = orders.agg(F.coalesce(F.sum(F.when(
        (d >= F.trunc(day, "month")) & (d <= day), F.col("total_amount"))), zero)
        .cast("decimal(22,2)")).scalar()
    n_orders = orders.agg(F.count(F.lit(1))).scalar()
    n_customers = customers.agg(F.count(F.lit(1))).scalar()
    low = latest_articles(articles).agg(
        F.count_if((F.col("stock") > 0) & (F.col("stock") < low_stock_below))).scalar()
    recent = reviews.agg(F.count_if(
        (F.col("created_at") >= start - F.expr("INTERVAL 7 DAYS")) &
        (F.col("created_at") < start + F.expr("INTERVAL 1 DAYS")))).scalar()
    return orders.sparkSession.range(1).select(
        rev_today.alias("revenue_today"), rev_month.alias("revenue_month"),
        n_orders.alias("total_orders"), n_customers.alias("total_customers"),
        low.alias("low_stock_articles"), recent.alias("recent_reviews"))


def monthly_growth(transactions: DataFrame, last: int = 18) -> DataFrame:
    """Monthly revenue with percent change from the previous month; the newest ``last``.

    The window runs over one row per month (a few hundred at most), after the
    fact has been reduced by a partial aggregate.
    """
    tx = unique_transactions(transactions, canonical=False)
    monthly = (tx.groupBy(first_of_month("t_dat").alias("month"))
               .agg(F.sum("price").cast("decimal(20,4)").alias("revenue")))
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    growth = F.when(prev.isNull() & (F.row_number().over(w) == 1), F.lit(0.0)) \
        .when(prev == 0, F.lit(None)) \
        .otherwise(F.round((F.col("revenue").cast("double") - prev.cast("double"))
                           / prev.cast("double") * 100, 2))
    out = monthly.withColumn("growth_pct", growth.cast("double")) \
        .withColumn("_rk", F.row_number().over(Window.orderBy(F.col("month").desc())))
    return out.where(F.col("_rk") <= last).drop("_rk")


def revenue_window_compare(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Revenue of the newest ``days`` selling days against the ``days`` before."""
    tx = unique_transactions(transactions, canonical=False)
    daily = tx.groupBy("t_dat").agg(F.sum("price").alias("rev"))
    ranked = daily.withColumn("_rk", F.row_number().over(Window.orderBy(F.col("t_dat").desc())))
    zero = F.lit(0).cast("decimal(20,4)")
    agg = ranked.agg(
        F.coalesce(F.sum(F.when(F.col("_rk") <= days, F.col("rev"))), zero)
        .cast("decimal(20,4)").alias("recent"),
        F.coalesce(F.sum(F.when((F.col("_rk") > days) & (F.col("_rk") <= 2 * days), F.col("rev"))),
                   zero).cast("decimal(20,4)").alias("previous"))
    return agg.select(
        "recent", "previous",
        F.when(F.col("previous") == 0, F.lit(None).cast("double"))
        .otherwise((F.col("recent").cast("double") - F.col("previous").cast("double"))
                   / F.col("previous").cast("double") * 100).alias("change_pct"),
        (F.col("recent").cast("double") * 1.05).alias("predicted_next"))


# ---------------------------------------------------------------- baskets and stock

def priced_catalog(articles: DataFrame, as_of=None) -> DataFrame:
    """Latest catalog rows with shop price (and sale price when ``as_of`` is given)."""
    arts = latest_articles(articles).withColumn("shop_price", shop_price("price")) \
        .withColumn("stock", F.coalesce("stock", F.lit(0)))
    if as_of is not None:
        arts = arts.withColumn("line_price", sale_price(F.col("shop_price"), as_of))
    return arts


def basket_totals(cart: DataFrame, articles: DataFrame, as_of="2024-12-01 00:00:00",
                  free_shipping_at: float = 25000, tax_rate: float = 0.10,
                  shipping_fee: float = 350) -> DataFrame:
    """Price every open cart with active sale prices, tax and shipping."""
    arts = priced_catalog(articles, as_of).where(F.col("shop_price").isNotNull()) \
        .select(F.col("article_id").alias("_aid"), "line_price")
    lines = cart.join(arts, canonical_article_id(cart["article_id"]) == F.col("_aid"))
    per = (lines.groupBy("customer_id")
           .agg(F.sum("quantity").cast("bigint").alias("items"),
                F.sum(F.col("quantity") * F.col("line_price")).cast("decimal(22,2)").alias("subtotal")))
    tax = F.round(F.col("subtotal") * F.lit(tax_rate).cast("decimal(4,2)"), 2).cast("decimal(22,2)")
    ship = F.when(F.col("subtotal") > F.lit(free_shipping_at), F.lit(0)) \
        .otherwise(F.lit(shipping_fee)).cast("decimal(22,2)")
    return per.withColumn("tax", tax).withColumn("shipping", ship) \
        .withColumn("total", (F.col("subtotal") + F.col("tax") + F.col("shipping")).cast("decimal(22,2)"))


def checkout_batch(cart: DataFrame, articles: DataFrame) -> DataFrame:
    """Decide every basket: accepted only when each line's article exists, has a
    positive shop price and enough stock; total at shop price."""
    arts = priced_catalog(articles).select(F.col("article_id").alias("_aid"), "shop_price", "stock")
    lines = cart.withColumn("_cid", canonical_article_id("article_id")) \
        .join(arts, F.col("_cid") == F.col("_aid"), "left")
    bad = (F.col("_aid").isNull() | F.col("shop_price").isNull() | (F.col("shop_price") == 0)
           | (F.col("quantity") > F.col("stock")))
    per = (lines.groupBy("customer_id")
           .agg(F.bool_or(F.coalesce(bad, F.lit(True))).alias("_rejected"),
                F.count(F.lit(1)).alias("n_lines"),
                F.sum(F.col("quantity") * F.col("shop_price")).alias("_total")))
    return per.select("customer_id", (~F.col("_rejected")).alias("accepted"), "n_lines",
                      F.when(~F.col("_rejected"), F.round("_total", 2))
                      .cast("decimal(22,2)").alias("total_amount"))


def checkout_outputs(cart: DataFrame, articles: DataFrame) -> dict[str, DataFrame]:
    """Orders, order lines, new stock and remaining carts after a checkout batch.

    Lines come only from the accepted basket's own customer; stock drops once
    per line and never below zero; accepted carts are emptied.
    """
    decision = checkout_batch(cart, articles)
    accepted = global_row_number(decision.where("accepted").select("customer_id", "total_amount"),
                                 [F.col("customer_id")], "order_id")
    orders = accepted.withColumn("payment_status", F.lit("pending"))
    arts = priced_catalog(articles)
    lines = (cart.join(accepted.select("customer_id", "order_id"), "customer_id")
             .withColumn("article_id", canonical_article_id("article_id"))
             .join(arts.select("article_id", "shop_price"), "article_id")
             .select("order_id", "article_id", "quantity",
                     F.col("shop_price").alias("unit_price"),
                     (F.col("quantity") * F.col("shop_price")).cast("decimal(12,2)").alias("line_total")))
    taken = lines.groupBy("article_id").agg(F.sum("quantity").alias("_q"))
    stock = (arts.join(taken, "article_id", "left")
             .select("article_id", F.greatest(F.col("stock") - F.coalesce("_q", F.lit(0)), F.lit(0))
                     .cast("int").alias("stock")))
    remaining = cart.join(accepted.select("customer_id"), "customer_id", "left_anti")
    return {"orders": orders, "order_items": lines, "stock": stock, "cart": remaining}


def write_checkout(cart: DataFrame, articles: DataFrame, out_dir: str) -> None:
    """Write the orders, their lines, the reduced stock and the emptied carts."""
    for name, df in checkout_outputs(cart, articles).items():
        replace_table(df, f"{out_dir.rstrip('/')}/{name}")


def stock_after_orders(articles: DataFrame, order_items: DataFrame) -> DataFrame:
    """Stock after taking every ordered quantity off once, floored at zero."""
    arts = latest_articles(articles).select("article_id", F.coalesce("stock", F.lit(0)).alias("stock"))
    ordered = (order_items.groupBy(canonical_article_id("article_id").alias("article_id"))
               .agg(F.sum("quantity").alias("ordered")))
    out = arts.join(ordered, "article_id", "left") \
        .withColumn("ordered", F.coalesce("ordered", F.lit(0)).cast("bigint")) \
        .withColumn("stock", F.greatest(F.col("stock") - F.col("ordered"), F.lit(0)).cast("int"))
    return out.select("article_id", "ordered", "stock", stock_status("stock").alias("status"))


def recompute_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order totals recomputed from their lines; orders without lines keep theirs."""
    sums = order_items.groupBy("order_id").agg(F.sum("line_total").alias("_lines"))
    out = orders.join(sums, "order_id", "left").select(
        "order_id", F.col("total_amount").alias("old_total"),
        F.coalesce(F.round("_lines", 2).cast("decimal(12,2)"), F.col("total_amount")).alias("total_amount"))
    return out.withColumn("changed", F.col("total_amount") != F.col("old_total"))


def orders_from_transactions(transactions: DataFrame) -> DataFrame:
    """Order headers from the sales fact: one order per customer and day."""
    tx = unique_transactions(transactions)
    return (tx.groupBy("customer_id", F.col("t_dat").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.round(F.sum(F.coalesce("price", F.lit(0))), 2).cast("decimal(12,2)")
                 .alias("total_amount")))


def order_tables_from_transactions(transactions: DataFrame) -> dict[str, DataFrame]:
    """Headers with unique ids plus one line per sale joined back on (customer, day)."""
    headers = global_row_number(orders_from_transactions(transactions),
                                [F.col("customer_id"), F.col("order_date")], "order_id")
    tx = unique_transactions(transactions)
    lines = (tx.join(headers.select("customer_id", F.col("order_date").alias("t_dat"), "order_id"),
                     ["customer_id", "t_dat"])
             .select(F.col("transaction_id").alias("order_item_id"), "order_id", "article_id",
                     F.lit(1).alias("quantity"),
                     F.round("price", 2).cast("decimal(10,2)").alias("unit_price")))
    return {"orders": headers, "order_items": lines}


def write_order_tables(transactions: DataFrame, out_dir: str) -> None:
    """Write order headers (unique ids) and one line per sale joined on customer and day."""
    for name, df in order_tables_from_transactions(transactions).items():
        replace_table(df, f"{out_dir.rstrip('/')}/{name}")


def write_corrected_orders(orders: DataFrame, order_items: DataFrame, path: str) -> None:
    """Write the order table with totals recomputed from the lines."""
    fixed = recompute_order_totals(orders, order_items).select("order_id", F.col("total_amount").alias("_t"))
    replace_table(orders.join(fixed, "order_id").withColumn("total_amount", F.col("_t")).drop("_t"), path)


def approx_daily_reach(transactions: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimates of distinct buyers and articles per day from sketches of 2^sketch_bits
    registers: exact for small counts, with a standard error below 1 % for large ones."""
    def distinct(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits)), F.lit(0))

    return (transactions.where(F.col("t_dat").isNotNull()).groupBy("t_dat")
            .agg(distinct("customer_id").alias("customers"), distinct("article_id").alias("articles")))


def approx_price_quantiles(transactions: DataFrame, articles: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75/p99 of sale prices per product group (GK sketches)."""
    tx = unique_transactions(transactions, drop_null_date=False).where(F.col("price").isNotNull())
    arts = latest_articles(articles).select("article_id", "product_group_name")
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return (tx.join(arts, "article_id").groupBy("product_group_name").agg(q.alias("_q"))
            .select("product_group_name", *[F.col("_q")[i].alias(n) for i, n in
                                            enumerate(["p25", "p50", "p75", "p99"])]))


# ---------------------------------------------------------------- runners

def run_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return monthly_sales(Shop(spark, base).shop_orders)


def run_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    return daily_sales(Shop(spark, base).shop_orders)


def run_revenue_by_channel_day(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_channel_day(Shop(spark, base).transactions)


def run_order_details(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return order_details(s.shop_orders, s.order_items)


def run_order_lines_flat(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return order_lines_flat(s.order_items, s.shop_orders, s.articles, s.customers)


def run_product_demand(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return product_demand(s.order_items, s.shop_orders)


def run_sales_by_attribute(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return sales_by_attribute(s.transactions, s.articles)


def run_top_customers_by_spend(spark: SparkSession, base: str) -> DataFrame:
    return top_customers_by_spend(Shop(spark, base).shop_orders)


def run_top_orders(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return top_orders(s.shop_orders, s.order_items)


def run_payment_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return payment_status_summary(Shop(spark, base).shop_orders)


def run_dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return dashboard_kpis(s.shop_orders, s.customers, s.articles, s.reviews)


def run_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    return monthly_growth(Shop(spark, base).transactions)


def run_revenue_window_compare(spark: SparkSession, base: str) -> DataFrame:
    return revenue_window_compare(Shop(spark, base).transactions)


def run_basket_totals(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return basket_totals(s.cart, s.articles)


def run_checkout_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes orders, lines, reduced stock, remaining carts and the decision on every basket."""
    s, path = Shop(spark, base), output_folder(spark, out)
    write_checkout(s.cart, s.articles, path)
    return stored(checkout_batch(s.cart, s.articles), "baskets", path)


def run_stock_after_orders(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return stock_after_orders(s.articles, s.order_items)


def run_recompute_order_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    s = Shop(spark, base)
    return stored(recompute_order_totals(s.shop_orders, s.order_items), "order_totals", out)


def run_orders_from_transactions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes order headers with ids and their lines; returns the headers."""
    path = output_folder(spark, out)
    write_order_tables(Shop(spark, base).transactions, path)
    return spark.read.parquet(f"{path}/orders").drop("order_id")


def run_approx_daily_reach(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_reach(Shop(spark, base).transactions)


def run_approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return approx_price_quantiles(s.transactions, s.articles)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS total_orders,
       sum(total_amount) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM shop_orders GROUP BY 1"""

DAILY_SALES_SQL = """
SELECT CAST(order_date AS DATE) AS day, count(*) AS total_orders, sum(total_amount) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM shop_orders GROUP BY 1"""

REVENUE_BY_CHANNEL_DAY_SQL = f"""
WITH {TX_SQL}
SELECT t_dat, sales_channel_id, coalesce(sum(price), 0) AS total_revenue, count(*) AS total_transactions
FROM tx GROUP BY 1, 2"""

ORDER_LINES_FLAT_SQL = f"""
WITH {LATEST_ARTICLES_SQL}
SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, o.payment_status, i.article_id,
       a.prod_name, a.product_type_name, c.age, i.quantity, i.unit_price, i.line_total
FROM order_items i JOIN shop_orders o USING (order_id)
LEFT JOIN latest_articles a ON a.article_id = {canon_sql('i.article_id')}
LEFT JOIN customers c ON c.customer_id = o.customer_id"""

PRODUCT_DEMAND_SQL = """
SELECT i.article_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(i.quantity) AS quantity_sold,
       sum(i.line_total) AS revenue, count(DISTINCT i.order_id) AS orders
FROM order_items i JOIN shop_orders o USING (order_id) GROUP BY 1, 2"""

SALES_BY_ATTRIBUTE_SQL = f"""
WITH {TX_SQL}, {LATEST_ARTICLES_SQL}
SELECT a.product_group_name, a.section_name, count(*) AS sales, count(DISTINCT t.customer_id) AS unique_customers,
       count(DISTINCT t.article_id) AS articles, avg(CAST(t.price AS DOUBLE)) AS avg_price, sum(t.price) AS revenue
FROM tx t JOIN latest_articles a USING (article_id) GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT row_number() OVER (ORDER BY total_spent DESC, customer_id) AS rank, * FROM (
  SELECT customer_id, count(*) AS orders, sum(total_amount) AS total_spent FROM shop_orders GROUP BY 1)
ORDER BY total_spent DESC, customer_id LIMIT 5"""

TOP_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY total DESC, order_id) AS rank, * FROM (
  SELECT order_id, count(*) AS num_items, sum(line_total) AS total FROM order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1)
ORDER BY total DESC, order_id LIMIT 10"""

PAYMENT_STATUS_SUMMARY_SQL = """
SELECT coalesce(nullif(lower(trim(payment_status)), ''), 'pending') AS payment_status, count(*) AS orders,
       min(order_date) AS oldest, max(order_date) AS newest
FROM shop_orders GROUP BY 1"""

DASHBOARD_KPIS_SQL = f"""
WITH {LATEST_ARTICLES_SQL}
SELECT
  (SELECT coalesce(sum(total_amount), 0) FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '2024-12-31')
    AS revenue_today,
  (SELECT coalesce(sum(total_amount), 0) FROM shop_orders
    WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31') AS revenue_month,
  (SELECT count(*) FROM shop_orders) AS total_orders,
  (SELECT count(*) FROM customers) AS total_customers,
  (SELECT count(*) FROM latest_articles WHERE stock > 0 AND stock < 25) AS low_stock_articles,
  (SELECT count(*) FROM reviews WHERE created_at >= TIMESTAMP '2024-12-24 00:00:00'
     AND created_at < TIMESTAMP '2025-01-01 00:00:00') AS recent_reviews"""

MONTHLY_GROWTH_SQL = f"""
WITH {TX_SQL},
m AS (SELECT CAST(date_trunc('month', t_dat) AS DATE) AS month, sum(price) AS revenue FROM tx GROUP BY 1),
g AS (SELECT month, revenue,
        CASE WHEN row_number() OVER (ORDER BY month) = 1 THEN 0.0
             WHEN lag(revenue) OVER (ORDER BY month) = 0 THEN NULL
             ELSE round((CAST(revenue AS DOUBLE) - CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE))
                        / CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) * 100, 2) END AS growth_pct
      FROM m)
SELECT * FROM g ORDER BY month DESC LIMIT 18"""

REVENUE_WINDOW_COMPARE_SQL = f"""
WITH {TX_SQL},
d AS (SELECT t_dat, sum(price) AS rev FROM tx GROUP BY 1),
r AS (SELECT rev, row_number() OVER (ORDER BY t_dat DESC) AS rk FROM d),
s AS (SELECT coalesce(sum(rev) FILTER (WHERE rk <= 30), 0) AS recent,
             coalesce(sum(rev) FILTER (WHERE rk > 30 AND rk <= 60), 0) AS previous FROM r)
SELECT recent, previous,
       CASE WHEN previous = 0 THEN NULL
            ELSE (CAST(recent AS DOUBLE) - CAST(previous AS DOUBLE)) / CAST(previous AS DOUBLE) * 100 END
         AS change_pct,
       CAST(recent AS DOUBLE) * 1.05 AS predicted_next FROM s"""

BASKET_TOTALS_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
p AS (SELECT article_id, {SHOP_PRICE_SQL.format(p='price')} AS sp, sale_discount_pct, sale_starts_at,
             sale_ends_at FROM latest_articles),
lp AS (SELECT article_id,
         CASE WHEN coalesce(sale_discount_pct, 0) > 0
                   AND (sale_starts_at IS NULL OR sale_starts_at <= TIMESTAMP '2024-12-01 00:00:00')
                   AND (sale_ends_at IS NULL OR TIMESTAMP '2024-12-01 00:00:00' <= sale_ends_at)
              THEN CAST(round(sp * (100 - sale_discount_pct) / 100, 2) AS DECIMAL(10,2)) ELSE sp END AS line_price
       FROM p WHERE sp IS NOT NULL),
b AS (SELECT c.customer_id, sum(c.quantity) AS items, CAST(sum(c.quantity * lp.line_price) AS DECIMAL(22,2)) AS subtotal
      FROM cart c JOIN lp ON lp.article_id = {canon_sql('c.article_id')} GROUP BY 1)
SELECT customer_id, items, subtotal, CAST(round(subtotal * 0.10, 2) AS DECIMAL(22,2)) AS tax,
       CAST(CASE WHEN subtotal > 25000 THEN 0 ELSE 350 END AS DECIMAL(22,2)) AS shipping,
       subtotal + CAST(round(subtotal * 0.10, 2) AS DECIMAL(22,2))
         + CAST(CASE WHEN subtotal > 25000 THEN 0 ELSE 350 END AS DECIMAL(22,2)) AS total
FROM b"""

CHECKOUT_BATCH_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
p AS (SELECT article_id, {SHOP_PRICE_SQL.format(p='price')} AS sp, coalesce(stock, 0) AS stock FROM latest_articles),
l AS (SELECT c.customer_id, c.quantity, p.article_id AS aid, p.sp, p.stock
      FROM cart c LEFT JOIN p ON p.article_id = {canon_sql('c.article_id')})
SELECT customer_id,
       NOT bool_or(aid IS NULL OR sp IS NULL OR sp = 0 OR quantity > stock) AS accepted,
       count(*) AS n_lines,
       CASE WHEN bool_or(aid IS NULL OR sp IS NULL OR sp = 0 OR quantity > stock) THEN NULL
            ELSE CAST(round(sum(quantity * sp), 2) AS DECIMAL(22,2)) END AS total_amount
FROM l GROUP BY 1"""

STOCK_AFTER_ORDERS_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
o AS (SELECT {canon_sql('article_id')} AS article_id, sum(quantity) AS ordered FROM order_items GROUP BY 1),
s AS (SELECT a.article_id, coalesce(o.ordered, 0) AS ordered,
             CAST(greatest(coalesce(a.stock, 0) - coalesce(o.ordered, 0), 0) AS INTEGER) AS stock
      FROM latest_articles a LEFT JOIN o USING (article_id))
SELECT *, CASE WHEN stock = 0 THEN 'Out of Stock' WHEN stock < 5 THEN 'Low Stock' ELSE 'In Stock' END AS status
FROM s"""

RECOMPUTE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, sum(line_total) AS s FROM order_items GROUP BY 1)
SELECT o.order_id, o.total_amount AS old_total,
       coalesce(CAST(round(l.s, 2) AS DECIMAL(12,2)), o.total_amount) AS total_amount,
       coalesce(CAST(round(l.s, 2) AS DECIMAL(12,2)), o.total_amount) <> o.total_amount AS changed
FROM shop_orders o LEFT JOIN l USING (order_id)"""

ORDERS_FROM_TRANSACTIONS_SQL = f"""
WITH {TX_SQL}
SELECT customer_id, t_dat AS order_date, count(*) AS n_lines,
       CAST(round(sum(coalesce(price, 0)), 2) AS DECIMAL(12,2)) AS total_amount
FROM tx GROUP BY 1, 2"""


def order_status_changes(orders: DataFrame) -> DataFrame:
    """Batch twin of the status-change feed: one record whenever an order's
    normalised status differs (null-safe) from its previous record."""
    w = Window.partitionBy("order_id").orderBy("order_date")
    status = normalized_payment_status()
    prev = F.lag(status).over(w)
    first = F.row_number().over(w) == 1
    return orders.select("order_id", prev.alias("old_status"), status.alias("new_status"),
                         F.col("order_date").alias("changed_at"), first.alias("_first")) \
        .where(F.col("_first") | ~F.col("old_status").eqNullSafe(F.col("new_status"))).drop("_first")


def run_order_status_changes(spark: SparkSession, base: str) -> DataFrame:
    return order_status_changes(Shop(spark, base).shop_orders)


ORDER_STATUS_CHANGES_SQL = """
WITH s AS (SELECT order_id, order_date, coalesce(nullif(lower(trim(payment_status)), ''), 'pending') AS st,
                  lag(coalesce(nullif(lower(trim(payment_status)), ''), 'pending'))
                    OVER (PARTITION BY order_id ORDER BY order_date) AS prev,
                  row_number() OVER (PARTITION BY order_id ORDER BY order_date) AS rn FROM shop_orders)
SELECT order_id, prev AS old_status, st AS new_status, order_date AS changed_at FROM s
WHERE rn = 1 OR prev IS DISTINCT FROM st"""
