"""End-to-end runs that rebuild and write whole families of tables:
marts in dependency order, demand forecasts and the recommendation tables."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.operators.series import gap_fill, observed_daily
from atelier.plans import catalog, customers, events, recommend, sales
from atelier.plans.timeseries import daily_category_sales, top_series
from atelier.sources.conformed import unique_events, unique_transactions
from atelier.sources.streams import workspace
from atelier.sources.tables import Shop
from atelier.functions.events import count_stage


# ---------------------------------------------------------------- marts

def event_aggregates(events_df: DataFrame) -> DataFrame:
    """Per-article event counts by stage: the pre-aggregate other marts read."""
    ev = unique_events(events_df, canonical=True).where(F.col("article_id").isNotNull())
    return ev.groupBy("article_id").agg(
        count_stage("view").alias("total_views"), count_stage("click").alias("total_clicks"),
        count_stage("wishlist").alias("total_wishlists"), count_stage("cart").alias("total_carts"),
        count_stage("purchase").alias("total_purchases"), F.count(F.lit(1)).alias("total_events"))


def refresh_marts(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Rebuild every mart and write it, event aggregates first: the written
    aggregate is read back so later marts reuse it instead of recounting."""
    s = Shop(spark, base)
    out = out_dir.rstrip("/")
    written = []

    def write(name, df):
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written.append(name)
        return spark.read.parquet(f"{out}/{name}")

    agg = write("event_aggregates", event_aggregates(s.site_events))
    arts = s.articles
    perf = sales_perf = catalog.product_performance(arts, s.site_events, s.reviews, s.order_items)
    perf = perf.drop("total_views", "total_carts", "total_purchases").join(
        agg.select("article_id", "total_views", "total_carts", "total_purchases"), "article_id", "left") \
        .fillna(0, ["total_views", "total_carts", "total_purchases"])
    write("product_performance", perf.select(*sales_perf.columns))
    write("funnel_metrics", events.funnel_metrics(s.site_events))
    write("category_sales", catalog.category_sales(s.categories, arts, s.order_items, s.reviews))
    write("customer_clv", customers.customer_clv(s.customers, s.shop_orders))
    write("purchase_frequency", customers.purchase_frequency(s.shop_orders))
    write("rfm", customers.rfm(s.shop_orders))
    write("customer_engagement", customers.customer_engagement(s.customers, s.site_events, s.shop_orders,
                                                               s.reviews))
    write("monthly_sales", sales.monthly_sales(s.shop_orders))
    write("daily_sales", sales.daily_sales(s.shop_orders))
    write("product_demand", sales.product_demand(s.order_items, s.shop_orders))
    write("article_inventory", catalog.article_inventory(arts))
    rows = [(i + 1, n, f"{out}/{n}", spark.read.parquet(f"{out}/{n}").count()) for i, n in enumerate(written)]
    return spark.createDataFrame(rows, "refresh_order int, mart string, path string, rows bigint")


def run_refresh_marts(spark: SparkSession, base: str) -> DataFrame:
    return refresh_marts(spark, base, workspace(spark, "marts"))


# ---------------------------------------------------------------- demand forecasts

FEATURES = ["lag_1", "lag_7", "rolling_7", "rolling_30", "weekday", "month", "series_mean"]


def demand_model(seed: int = 7) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="sales", maxIter=30, maxDepth=5, stepSize=0.1, seed=seed)


def demand_features(series: DataFrame, key: str, known: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lags and means of the days before each day, as they are known when it is forecast.
    The mean of the series covers the days that the column ``known`` marks, by default all."""
    w = Window.partitionBy(key).orderBy("date")
    level = F.when(F.col(known), F.col("sales")) if known else F.col("sales")
    return series.select(
        key, *keep, "date", F.col("sales").cast("double").alias("sales"),
        F.coalesce(F.lag("sales", 1).over(w), F.lit(0)).cast("double").alias("lag_1"),
        F.coalesce(F.lag("sales", 7).over(w), F.lit(0)).cast("double").alias("lag_7"),
        F.coalesce(F.avg("sales").over(w.rowsBetween(-7, -1)), F.lit(0.0)).alias("rolling_7"),
        F.coalesce(F.avg("sales").over(w.rowsBetween(-30, -1)), F.lit(0.0)).alias("rolling_30"),
        F.weekday("date").cast("double").alias("weekday"), F.month("date").cast("double").alias("month"),
        F.avg(level).over(Window.partitionBy(key)).alias("series_mean"))


def recursive_model_forecast(series: DataFrame, key: str, horizon: int = 30, seed: int = 7) -> DataFrame:
    """One gradient-boosted model over all series (the series mean is a feature),
    rolled forward day by day: every prediction is appended to the series state
    and feeds the next day's lags and means. The state is one row per series."""
    feats = demand_features(series, key)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = demand_model(seed).fit(vec.transform(feats))
    w = Window.partitionBy(key).orderBy(F.col("date").desc())
    state = series.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 30) \
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("date", F.col("sales").cast("double").alias("v"))))
                          .alias("_h"), F.max("date").alias("last_date"))
    means = feats.groupBy(key).agg(F.first("series_mean").alias("series_mean"))
    state = state.join(means, key).select(key, "last_date", "series_mean",
                                          F.transform("_h", lambda x: x["v"]).alias("hist"),
                                          F.array().cast("array<double>").alias("pred"))
    for step in range(1, horizon + 1):
        day = F.date_add("last_date", step)
        h = F.col("hist")
        n = F.size(h)
        x = state.select(
            "*", F.element_at(h, -1).alias("lag_1"),
            F.when(n >= 7, F.element_at(h, -7)).otherwise(F.element_at(h, -1)).alias("lag_7"),
            (F.aggregate(F.slice(h, F.greatest(n - 6, F.lit(1)), 7), F.lit(0.0), lambda a, v: a + v)
             / F.least(n, F.lit(7))).alias("rolling_7"),
            (F.aggregate(F.slice(h, F.greatest(n - 29, F.lit(1)), 30), F.lit(0.0), lambda a, v: a + v)
             / F.least(n, F.lit(30))).alias("rolling_30"),
            F.weekday(day).cast("double").alias("weekday"), F.month(day).cast("double").alias("month"))
        p = model.transform(vec.transform(x)).withColumn("_p", F.greatest(F.col("prediction"), F.lit(0.0)))
        state = p.select(key, "last_date", "series_mean", F.concat(F.slice("hist", 2, 29), F.array("_p")).alias("hist"),
                         F.concat("pred", F.array("_p")).alias("pred"))
        if step % 10 == 0:
            state = state.checkpoint()
    return state.select(key, "last_date", F.posexplode("pred").alias("_i", "predicted_sales")) \
        .select(F.date_add("last_date", F.col("_i") + 1).alias("date"), "predicted_sales", key,
                (F.col("_i") + 1).cast("int").alias("step"))


def demand_forecast_run(transactions: DataFrame, articles: DataFrame, out_dir: str | None = None,
                        k: int = 100) -> DataFrame:
    """Forecast 30 days for the top selling articles and for every category and
    write both in the forecast file layout (date, predicted_sales, id)."""
    tx = unique_transactions(transactions)
    top = top_series(transactions, k).select("article_id")
    art_series = gap_fill(observed_daily(tx.join(top, "article_id", "left_semi")))
    art_fc = recursive_model_forecast(art_series, "article_id")
    cat = daily_category_sales(transactions, articles).select("category_id", "date",
                                                              F.col("daily_sales").alias("sales"))
    cat_series = gap_fill(cat.withColumn("price_obs", F.lit(None).cast("double")), "category_id")
    cat_fc = recursive_model_forecast(cat_series, "category_id")
    if out_dir:
        art_fc.drop("step").write.mode("overwrite").option("header", True).csv(f"{out_dir}/article_forecasts")
        cat_fc.drop("step").write.mode("overwrite").option("header", True).csv(f"{out_dir}/category_forecasts")
    return art_fc.select("article_id", "step", "date", "predicted_sales")


def run_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return demand_forecast_run(s.transactions, s.articles, workspace(spark, "forecasts"))


# ---------------------------------------------------------------- recommendation tables

def recommendation_training_run(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Train every recommender on the shop's purchases and events and write the seven
    recommendation tables, each stamped with the run time, for all customers."""
    s = Shop(spark, base)
    tables = {
        "als": recommend.als_recommendations(s.transactions, every_customer=True),
        "item_based": recommend.item_based_recommendations(s.transactions),
        "user_based": recommend.user_based_recommendations(s.transactions),
        "also_bought": recommend.also_bought(s.transactions),
        "popular": recommend.popular_items(s.transactions),
        "personalized_feed": recommend.personalized_feed(s.site_events),
        "hybrid": recommend.hybrid_recommendations(s.transactions, s.site_events, s.articles),
    }
    out = out_dir.rstrip("/")
    rows = []
    for name, df in tables.items():
        recommend.write_recommendations(df, f"{out}/{name}")
        back = spark.read.parquet(f"{out}/{name}")
        who = "customer_id" if "customer_id" in back.columns else "article_id"
        rows.append((name, f"{out}/{name}", back.count(), back.select(who).distinct().count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint, keys bigint")


def run_recommendation_training(spark: SparkSession, base: str) -> DataFrame:
    return recommendation_training_run(spark, base, workspace(spark, "recommendations"))
