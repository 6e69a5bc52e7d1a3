"""Demand series and forecasting: daily/weekly series, gap filling, features,
baseline forecasts with bands, risk flags and back-tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.operators.ranking import global_row_number
from atelier.operators.series import gap_fill, index_series, observed_daily
from atelier.sources.conformed import LATEST_ARTICLES_SQL, TX_SQL, latest_articles, unique_transactions
from atelier.sources.files import write_report
from atelier.sources.tables import Shop
from atelier.sources.writers import output_folder, stored

HORIZON = 30


def _tx(transactions: DataFrame) -> DataFrame:
    return unique_transactions(transactions)


def filled_series(transactions: DataFrame) -> DataFrame:
    return gap_fill(observed_daily(_tx(transactions)))


def calendar(df: DataFrame, date: str = "date") -> DataFrame:
    d = F.col(date)
    return (df.withColumn("is_weekend", F.dayofweek(d).isin(1, 7))
            .withColumn("weekday", F.weekday(d)).withColumn("day", F.dayofmonth(d))
            .withColumn("month", F.month(d)).withColumn("year", F.year(d)))


def daily_sales_dataset(transactions: DataFrame, articles: DataFrame) -> DataFrame:
    """Observed article-day sales with category, calendar and trailing 7/30-row means."""
    tx = _tx(transactions)
    cats = latest_articles(articles).select("article_id", "category_id")
    daily = (tx.groupBy("article_id", F.col("t_dat").alias("date"))
             .agg(F.count(F.lit(1)).alias("daily_sales"),
                  F.sum("price").cast("decimal(20,4)").alias("daily_revenue"),
                  F.avg(F.col("price").cast("double")).alias("avg_price")))
    w = Window.partitionBy("article_id").orderBy("date")
    out = calendar(daily.join(cats, "article_id", "left"))
    out = out.withColumn("rolling_7", F.avg("daily_sales").over(w.rowsBetween(-6, 0))) \
        .withColumn("rolling_30", F.avg("daily_sales").over(w.rowsBetween(-29, 0)))
    return out.select("article_id", "category_id", "date", "daily_sales", "daily_revenue", "avg_price",
                      "is_weekend", "weekday", "day", "month", "year", "rolling_7", "rolling_30")


def daily_category_sales(transactions: DataFrame, articles: DataFrame) -> DataFrame:
    tx = _tx(transactions)
    cats = latest_articles(articles).where(F.col("category_id").isNotNull()).select("article_id", "category_id")
    return (tx.join(cats, "article_id").groupBy("category_id", F.col("t_dat").alias("date"))
            .agg(F.count(F.lit(1)).alias("daily_sales"),
                 F.sum("price").cast("decimal(20,4)").alias("daily_revenue"),
                 F.avg(F.col("price").cast("double")).alias("avg_price")))


def weekly_sales(transactions: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks labelled by their Sunday; empty weeks inside an
    article's span are zero."""
    tx = _tx(transactions).withColumn("week_end", F.date_add(F.date_trunc("week", "t_dat").cast("date"), 6))
    obs = tx.groupBy("article_id", "week_end").agg(F.count(F.lit(1)).alias("_s"),
                                                   F.sum("price").alias("_r"))
    span = obs.groupBy("article_id").agg(F.min("week_end").alias("_lo"), F.max("week_end").alias("_hi"))
    weeks = span.select("article_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS")))
                        .alias("week_end"))
    out = weeks.join(obs, ["article_id", "week_end"], "left")
    return out.select("article_id", "week_end",
                      F.coalesce("_s", F.lit(0)).cast("bigint").alias("weekly_sales"),
                      F.coalesce("_r", F.lit(0)).cast("decimal(20,4)").alias("weekly_revenue"))


def gap_fill_daily(transactions: DataFrame) -> DataFrame:
    return filled_series(transactions)


def sales_profile(transactions: DataFrame, articles: DataFrame) -> DataFrame:
    """Units per article, category and month, and each article's share of days without a
    sale between its first and last one.

    Sales are reduced to article and month once; grouping sets over that small table
    give all three levels. Months without a sale inside an article's span count with zero."""
    catalog = latest_articles(articles).select("article_id", "category_id")
    monthly = (_tx(transactions).join(catalog, "article_id")
               .groupBy("article_id", "category_id", F.trunc("t_dat", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("t_dat").alias("sale_days"),
                    F.min("t_dat").alias("first"), F.max("t_dat").alias("last")))
    span = monthly.groupBy("article_id", "category_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    quiet = span.select("article_id", "category_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    every = monthly.unionByName(quiet, allowMissingColumns=True)
    sets = every.groupingSets([["article_id"], ["category_id"], ["month"]], "article_id", "category_id", "month").agg(
        F.grouping_id().alias("_set"), F.sum("units").alias("units"), F.sum("sale_days").alias("_sold"),
        F.min("first").alias("_lo"), F.max("last").alias("_hi"))
    # Bits of the grouping id name the columns that are not in the set.
    level = F.when(F.col("_set") == 0b011, "article").when(F.col("_set") == 0b101, "category").otherwise("month")
    days = F.datediff("_hi", "_lo") + 1
    return (sets.withColumn("level", level).where("level <> 'category' OR category_id IS NOT NULL").select(
        "level", F.coalesce("article_id", F.col("category_id").cast("string"), F.date_format("month", "yyyy-MM")).alias("item"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.when(F.col("level") == "article", (days - F.col("_sold")) / days).alias("zero_share")))


def series_quality(transactions: DataFrame) -> DataFrame:
    obs = observed_daily(_tx(transactions))
    per = obs.groupBy("article_id").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                                        F.count(F.lit(1)).alias("observed_days"))
    days = F.datediff("end_date", "start_date") + 1
    return per.select("article_id", "start_date", "end_date", days.alias("days"), "observed_days",
                      (days - F.col("observed_days")).cast("bigint").alias("missing_days"),
                      ((days - F.col("observed_days")) / days).alias("zero_ratio"))


def lag_features(transactions: DataFrame) -> DataFrame:
    """Lags 1 and 7 and trailing 7/30-day means on the gap-filled series."""
    s = filled_series(transactions)
    w = Window.partitionBy("article_id").orderBy("date")
    return s.select(
        "article_id", "date", "sales",
        F.coalesce(F.lag("sales", 1).over(w), F.lit(0)).cast("bigint").alias("lag_1"),
        F.coalesce(F.lag("sales", 7).over(w), F.lit(0)).cast("bigint").alias("lag_7"),
        F.avg("sales").over(w.rowsBetween(-6, 0)).alias("rolling_7"),
        F.avg("sales").over(w.rowsBetween(-29, 0)).alias("rolling_30"),
        F.weekday("date").alias("weekday"), F.month("date").alias("month"))


def top_series(transactions: DataFrame, k: int = 100, min_train: int = 60, min_val: int = 7,
               val_days: int = 28) -> DataFrame:
    """Best-selling articles whose gap-filled series are long enough to train on."""
    s = filled_series(transactions)
    per = s.groupBy("article_id").agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("val_days", F.least(F.col("_n"), F.lit(val_days)).cast("int")) \
        .withColumn("train_days", (F.col("_n") - F.col("val_days")).cast("int")) \
        .where((F.col("train_days") >= min_train) & (F.col("val_days") >= min_val))
    top = per.orderBy(F.col("total_sales").desc(), F.col("article_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_sales").desc(), F.col("article_id")))) \
        .select("rank", "article_id", F.col("total_sales").cast("bigint"), "train_days", "val_days")


def baseline_state(transactions: DataFrame, window: int = 14) -> DataFrame:
    """Per article from its observed sale days: recent and previous 14-row means,
    step trend, direction and last sale day."""
    obs = observed_daily(_tx(transactions))
    ranked = index_series(obs, descending=True)
    st = ranked.groupBy("article_id").agg(
        F.avg(F.when(F.col("idx") <= window, F.col("sales"))).alias("recent"),
        F.avg(F.when((F.col("idx") > window) & (F.col("idx") <= 2 * window), F.col("sales"))).alias("_prev"),
        F.max("date").alias("last_date"))
    has_prev = F.col("_prev").isNotNull()
    st = st.withColumn("previous", F.coalesce("_prev", "recent")) \
        .withColumn("trend", F.when(has_prev, (F.col("recent") - F.col("previous")) / window).otherwise(0.0))
    change = F.when(F.col("previous") == 0, F.lit(0.0)) \
        .otherwise((F.col("recent") - F.col("previous")) / F.col("previous") * 100)
    return st.withColumn("direction", F.when(change > 5, "up").when(change < -5, "down").otherwise("stable")) \
        .drop("_prev")


def rolling_baseline_forecast(transactions: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """30-day forecast for every article: recent mean plus linear trend, with bands."""
    st = baseline_state(transactions)
    f = st.select("article_id", "recent", "trend", "last_date", "direction",
                  F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    raw = F.greatest(F.lit(0.0), F.col("recent") + F.col("trend") * F.col("step"))
    return f.select(
        "article_id", F.col("step").cast("int"), F.date_add("last_date", F.col("step")).alias("date"),
        F.round(raw, 2).alias("predicted_sales"), F.round(raw * 1.2 + 1, 2).alias("upper_bound"),
        F.round(F.greatest(F.lit(0.0), raw * 0.8 - 1), 2).alias("lower_bound"), "direction")


def forecast_risk_flags(transactions: DataFrame, cut: float = 0.3, stockout: float = 0.60) -> DataFrame:
    fc = rolling_baseline_forecast(transactions)
    per = fc.groupBy("article_id").agg(
        F.max(F.when(F.col("step") == 1, F.col("predicted_sales"))).alias("_first"),
        F.max(F.when(F.col("step") == HORIZON, F.col("predicted_sales"))).alias("_last"),
        F.avg("predicted_sales").alias("avg_sales"))
    slope = (F.col("_last") - F.col("_first")) / HORIZON
    per = per.withColumn("slope", slope)
    s = F.col("slope")
    trend = F.when(s > cut, "Rising").when(s < -cut, "Declining").otherwise("Stable")
    life = (F.when((F.col("avg_sales") < 2) & (s > cut), "Launch").when(s > cut, "Growth")
            .when((F.abs(s) <= cut) & (F.col("avg_sales") >= 5), "Mature").otherwise("Decline"))
    ratio = F.when(F.col("_first") == 0, F.lit(None)).otherwise(F.col("_last") / F.col("_first"))
    return per.select("article_id", "slope", "avg_sales", trend.alias("trend"), life.alias("lifecycle"),
                      ((F.col("_first") > 0) & F.coalesce(ratio < stockout, F.lit(False))).alias("stockout_risk"),
                      ratio.alias("drop_ratio"))


def forecast_calendar_totals(transactions: DataFrame) -> DataFrame:
    """Weekly (Monday start) and monthly sums of the baseline forecast."""
    fc = rolling_baseline_forecast(transactions)
    wk = fc.groupBy("article_id", F.date_trunc("week", "date").cast("date").alias("period")) \
        .agg(F.sum("predicted_sales").alias("predicted_sales")).withColumn("grain", F.lit("week"))
    mo = fc.groupBy("article_id", F.trunc("date", "month").alias("period")) \
        .agg(F.sum("predicted_sales").alias("predicted_sales")).withColumn("grain", F.lit("month"))
    return wk.unionByName(mo).select("article_id", "grain", "period", "predicted_sales")


def revenue_forecast(transactions: DataFrame, articles: DataFrame) -> DataFrame:
    """Baseline units times the article's earliest known average daily price
    (global mean daily price when it has none)."""
    fc = rolling_baseline_forecast(transactions)
    daily = daily_sales_dataset(transactions, articles).where(F.col("avg_price").isNotNull())
    first_price = daily.groupBy("article_id").agg(
        F.min(F.struct("date", "avg_price"))["avg_price"].alias("_p"))
    fallback = daily.select(F.avg("avg_price")).scalar()
    out = fc.join(first_price, "article_id", "left").withColumn("price", F.coalesce("_p", fallback))
    return out.select("article_id", "step", "date", "predicted_sales", "price",
                      (F.col("predicted_sales") * F.col("price")).alias("predicted_revenue"))


def sales_momentum(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Units in the last ``days`` versus the ``days`` before, per article with recent sales."""
    tx = _tx(transactions)
    d = tx.select(F.max("t_dat")).scalar()
    recent_w = (F.col("t_dat") > F.date_sub(d, days)) & (F.col("t_dat") <= d)
    prev_w = (F.col("t_dat") > F.date_sub(d, 2 * days)) & (F.col("t_dat") <= F.date_sub(d, days))
    per = tx.groupBy("article_id").agg(F.count_if(recent_w).alias("recent"), F.count_if(prev_w).alias("previous"))
    per = per.where(F.col("recent") > 0)
    change = F.when(F.col("previous") == 0, F.lit(0.0)) \
        .otherwise((F.col("recent") - F.col("previous")) / F.col("previous") * 100)
    per = per.withColumn("change_pct", change)
    per = per.withColumn("direction", F.when(change > 5, "up").when(change < -5, "down").otherwise("stable"))
    per = per.withColumn("lifecycle", F.when(F.col("direction") == "up", "growth")
                         .when(F.col("direction") == "down", "decline").otherwise("maturity"))
    ranked = global_row_number(per, [F.col("recent").desc(), F.col("article_id")], "rank")
    return ranked.select("article_id", F.col("rank").cast("int"), "recent", "previous", "change_pct",
                         "direction", "lifecycle")


def demand_risk_level(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Sales of the last ``days`` days per article against the best seller's. Days are
    chosen before copies are dropped, so that the scan skips older ones."""
    d = transactions.select(F.max("t_dat")).scalar()
    recent = _tx(transactions.where(F.col("t_dat") > F.date_sub(d, days)))
    per = recent.groupBy("article_id").agg(F.count(F.lit(1)).alias("sales"))
    top = per.select(F.max("sales")).scalar()
    ratio = F.col("sales") / top
    return per.select("article_id", "sales", ratio.alias("ratio"), F.round(ratio, 2).alias("risk_score"),
                      F.when(ratio >= 0.65, "high").when(ratio >= 0.35, "medium").otherwise("low").alias("level"))


def resample_totals(transactions: DataFrame, weeks: int = 26, months: int = 18) -> DataFrame:
    """Shop-wide weekly (weeks ending Monday) and monthly totals with empty periods."""
    tx = _tx(transactions)
    wk_end = F.next_day(F.date_sub("t_dat", 1), "Mon")
    zero = F.lit(0).cast("decimal(20,4)")

    def totals(period, step, grain, last):
        obs = tx.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("_s"), F.sum("price").alias("_r"))
        span = obs.agg(F.sequence(F.min("period"), F.max("period"), step).alias("_all"))
        allp = span.select(F.explode("_all").alias("period"))
        out = allp.join(obs, "period", "left").select(
            F.lit(grain).alias("grain"), "period", F.coalesce("_s", F.lit(0)).cast("bigint").alias("sales"),
            F.coalesce("_r", zero).cast("decimal(20,4)").alias("revenue"))
        return out.orderBy(F.col("period").desc()).limit(last)
    return totals(wk_end, F.expr("INTERVAL 7 DAYS"), "week", weeks).unionByName(
        totals(F.trunc("t_dat", "month"), F.expr("INTERVAL 1 MONTH"), "month", months))


def _holdout(transactions: DataFrame, holdout: int = 28, min_days: int = 35) -> DataFrame:
    s = gap_fill(observed_daily(_tx(transactions)), indexed=True).where(F.col("n") >= min_days)
    return s.withColumn("n_train", F.col("n") - holdout)


def forecast_backtest(transactions: DataFrame, holdout: int = 28) -> DataFrame:
    """Naive, same-weekday and 14-day-mean forecasters on each article's last 28 days;
    the lowest RMSE wins (ties in that order)."""
    s = _holdout(transactions, holdout)
    series, trained = Window.partitionBy("article_id"), F.col("idx") <= F.col("n_train")
    known = s.where(F.col("idx") > F.col("n_train") - 14).select(
        "article_id", "idx", "n_train", "sales",
        F.max(F.when(F.col("idx") == F.col("n_train"), F.col("sales"))).over(series).alias("naive"),
        F.avg(F.when(trained, F.col("sales"))).over(series).alias("roll14"),
        F.collect_list(F.when(trained & (F.col("idx") > F.col("n_train") - 7), F.struct("idx", "sales"))).over(series)
        .alias("_week"))
    test = known.where(F.col("idx") > F.col("n_train"))
    j = (F.col("idx") - F.col("n_train") - 1) % 7
    seasonal = F.element_at(F.sort_array("_week"), (j + 1).cast("int"))["sales"]
    e = test.select("article_id", (F.col("sales") - F.col("naive")).alias("en"),
                    (F.col("sales") - seasonal).alias("es"), (F.col("sales") - F.col("roll14")).alias("er"))
    per = e.groupBy("article_id").agg(
        F.sqrt(F.avg(F.col("en") * F.col("en"))).alias("rmse_naive"),
        F.sqrt(F.avg(F.col("es") * F.col("es"))).alias("rmse_seasonal_7"),
        F.sqrt(F.avg(F.col("er") * F.col("er"))).alias("rmse_rolling_14"))
    n, se, r = F.col("rmse_naive"), F.col("rmse_seasonal_7"), F.col("rmse_rolling_14")
    best = F.when((n <= se) & (n <= r), "naive").when(se <= r, "seasonal_7").otherwise("rolling_14")
    return per.withColumn("best_model", best)


def forecast_metrics(transactions: DataFrame, holdout: int = 28) -> DataFrame:
    """Errors of the 14-day-mean forecaster on each article's last 28 days."""
    s = _holdout(transactions, holdout)
    mean14 = F.avg(F.when(F.col("idx") <= F.col("n_train"), F.col("sales"))).over(Window.partitionBy("article_id"))
    test = s.where(F.col("idx") > F.col("n_train") - 14).select("article_id", "idx", "n_train", "sales", mean14.alias("_f")) \
        .where(F.col("idx") > F.col("n_train"))
    err = F.col("sales") - F.col("_f")
    ape = F.abs(err / F.col("sales"))
    per = test.groupBy("article_id").agg(
        F.avg(err * err).alias("mse"), F.count_if(F.col("sales") == 0).alias("_zeros"),
        F.avg(F.when(F.col("sales") != 0, ape)).alias("safe_mape"))
    return per.select("article_id", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_zeros") == 0, F.col("safe_mape")).alias("mape"), "safe_mape")


def recursive_forecast(transactions: DataFrame, horizon: int = HORIZON, min_days: int = 7) -> DataFrame:
    """Roll a fixed demand rule forward day by day; each prediction feeds the next
    step's lags and mean. The recursion runs inside one SQL ``aggregate`` per
    article over its last seven values, so it stays on the JVM."""
    s = index_series(filled_series(transactions), descending=True).where(F.col("n") >= min_days)
    last7 = s.where(F.col("idx") <= 7).groupBy("article_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("date"), F.col("sales").cast("double").alias("v"))))
        .alias("_h"), F.max("date").alias("last_date"))
    hist = F.transform("_h", lambda x: x["v"])
    init = F.struct(hist.alias("w"), F.array().cast("array<double>").alias("p"))

    def step(acc, _):
        w = acc["w"]
        mean7 = F.aggregate(w, F.lit(0.0), lambda a, x: a + x) / F.size(w)
        pred = F.greatest(F.lit(0.0), F.lit(0.5) * F.element_at(w, -1) + F.lit(0.2) * F.element_at(w, 1)
                          + F.lit(0.3) * mean7)
        return F.struct(F.concat(F.slice(w, 2, 6), F.array(pred)).alias("w"),
                        F.concat(acc["p"], F.array(pred)).alias("p"))
    preds = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["p"]
    out = last7.select("article_id", "last_date", F.posexplode(preds).alias("_i", "predicted_sales"))
    return out.select("article_id", (F.col("_i") + 1).cast("int").alias("step"),
                      F.date_add("last_date", F.col("_i") + 1).alias("date"), "predicted_sales")


def write_forecast_files(forecasts: DataFrame, path: str, key: str = "article_id") -> None:
    """Forecast file layout: date, predicted_sales, id (CSV with header)."""
    forecasts.select("date", "predicted_sales", key).write.mode("overwrite").option("header", True).csv(path)


# ---------------------------------------------------------------- runners

def _run(fn, *tables):
    def runner(spark: SparkSession, base: str) -> DataFrame:
        s = Shop(spark, base)
        return fn(*[getattr(s, t) for t in tables])
    runner.__name__ = f"run_{fn.__name__}"
    runner.__doc__ = fn.__doc__
    return runner


run_daily_category_sales = _run(daily_category_sales, "transactions", "articles")
run_weekly_sales = _run(weekly_sales, "transactions")
run_gap_fill_daily = _run(gap_fill_daily, "transactions")
run_series_quality = _run(series_quality, "transactions")
run_lag_features = _run(lag_features, "transactions")
run_top_series = _run(top_series, "transactions")
run_rolling_baseline_forecast = _run(rolling_baseline_forecast, "transactions")
run_forecast_risk_flags = _run(forecast_risk_flags, "transactions")
run_forecast_calendar_totals = _run(forecast_calendar_totals, "transactions")
run_revenue_forecast = _run(revenue_forecast, "transactions", "articles")
run_sales_momentum = _run(sales_momentum, "transactions")
run_demand_risk_level = _run(demand_risk_level, "transactions")
run_resample_totals = _run(resample_totals, "transactions")
run_forecast_backtest = _run(forecast_backtest, "transactions")
run_forecast_metrics = _run(forecast_metrics, "transactions")


def run_daily_sales_dataset(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    s = Shop(spark, base)
    return stored(daily_sales_dataset(s.transactions, s.articles), "daily_sales", out, ["year", "month"])


def run_recursive_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the forecasts as a table and as forecast files."""
    path = output_folder(spark, out)
    forecasts = stored(recursive_forecast(Shop(spark, base).transactions), "article_forecasts", path)
    write_report(forecasts.select("date", "predicted_sales", "article_id"), f"{path}/article_forecast_files")
    return forecasts


def run_sales_profile(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the profile as one table with a folder for each level."""
    s = Shop(spark, base)
    return stored(sales_profile(s.transactions, s.articles), "sales_profile", out, ["level"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

OBSERVED_SQL = f"""{TX_SQL},
obs AS (SELECT article_id, t_dat AS date, count(*) AS sales, sum(price) AS revenue_obs,
               avg(CAST(price AS DOUBLE)) AS price_obs FROM tx GROUP BY 1, 2)"""

FILLED_SQL = f"""{OBSERVED_SQL},
span AS (SELECT article_id, min(date) AS lo, max(date) AS hi FROM obs GROUP BY 1),
days AS (SELECT article_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
f0 AS (SELECT d.article_id, d.date, coalesce(o.sales, 0) AS sales, o.price_obs FROM days d
       LEFT JOIN obs o USING (article_id, date)),
filled AS (SELECT article_id, date, sales,
  coalesce(last_value(price_obs IGNORE NULLS) OVER (PARTITION BY article_id ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(price_obs IGNORE NULLS) OVER (PARTITION BY article_id ORDER BY date
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0) AS price FROM f0)"""

DAILY_SALES_DATASET_SQL = f"""
WITH {OBSERVED_SQL}, {LATEST_ARTICLES_SQL}
SELECT o.article_id, a.category_id, o.date, o.sales AS daily_sales, CAST(o.revenue_obs AS DECIMAL(20,4)) AS daily_revenue,
       o.price_obs AS avg_price, dayofweek(o.date) IN (0, 6) AS is_weekend, isodow(o.date) - 1 AS weekday,
       day(o.date) AS day, month(o.date) AS month, year(o.date) AS year,
       avg(o.sales) OVER (PARTITION BY o.article_id ORDER BY o.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7,
       avg(o.sales) OVER (PARTITION BY o.article_id ORDER BY o.date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
         AS rolling_30
FROM obs o LEFT JOIN latest_articles a USING (article_id)"""

DAILY_CATEGORY_SALES_SQL = f"""
WITH {TX_SQL}, {LATEST_ARTICLES_SQL}
SELECT a.category_id, t.t_dat AS date, count(*) AS daily_sales, CAST(sum(t.price) AS DECIMAL(20,4)) AS daily_revenue,
       avg(CAST(t.price AS DOUBLE)) AS avg_price
FROM tx t JOIN latest_articles a USING (article_id) WHERE a.category_id IS NOT NULL GROUP BY 1, 2"""

WEEKLY_SALES_SQL = f"""
WITH {TX_SQL},
o AS (SELECT article_id, CAST(date_trunc('week', t_dat) AS DATE) + 6 AS week_end, count(*) AS s, sum(price) AS r
      FROM tx GROUP BY 1, 2),
span AS (SELECT article_id, min(week_end) AS lo, max(week_end) AS hi FROM o GROUP BY 1),
w AS (SELECT article_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM span)
SELECT w.article_id, w.week_end, coalesce(o.s, 0) AS weekly_sales,
       CAST(coalesce(o.r, 0) AS DECIMAL(20,4)) AS weekly_revenue
FROM w LEFT JOIN o USING (article_id, week_end)"""

GAP_FILL_DAILY_SQL = f"""
WITH {FILLED_SQL}
SELECT article_id, date, sales, price, sales * price AS revenue FROM filled"""

SERIES_QUALITY_SQL = f"""
WITH {OBSERVED_SQL}
SELECT article_id, min(date) AS start_date, max(date) AS end_date, date_diff('day', min(date), max(date)) + 1 AS days,
       count(*) AS observed_days, date_diff('day', min(date), max(date)) + 1 - count(*) AS missing_days,
       (date_diff('day', min(date), max(date)) + 1 - count(*)) / (date_diff('day', min(date), max(date)) + 1)
         AS zero_ratio
FROM obs GROUP BY 1"""

LAG_FEATURES_SQL = f"""
WITH {FILLED_SQL}
SELECT article_id, date, sales,
       coalesce(lag(sales, 1) OVER w, 0) AS lag_1, coalesce(lag(sales, 7) OVER w, 0) AS lag_7,
       avg(sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7,
       avg(sales) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30,
       isodow(date) - 1 AS weekday, month(date) AS month
FROM filled WINDOW w AS (PARTITION BY article_id ORDER BY date)"""

TOP_SERIES_SQL = f"""
WITH {FILLED_SQL},
p AS (SELECT article_id, sum(sales) AS total_sales, count(*) AS n FROM filled GROUP BY 1),
e AS (SELECT article_id, total_sales, CAST(n - least(n, 28) AS INTEGER) AS train_days,
             CAST(least(n, 28) AS INTEGER) AS val_days FROM p)
SELECT row_number() OVER (ORDER BY total_sales DESC, article_id) AS rank, * FROM e
WHERE train_days >= 60 AND val_days >= 7 ORDER BY total_sales DESC, article_id LIMIT 100"""

BASELINE_SQL = f"""{OBSERVED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY date DESC) AS rk FROM obs),
st AS (SELECT article_id, avg(sales) FILTER (WHERE rk <= 14) AS recent,
              avg(sales) FILTER (WHERE rk > 14 AND rk <= 28) AS prev, max(date) AS last_date FROM r GROUP BY 1),
st2 AS (SELECT *, coalesce(prev, recent) AS previous,
               CASE WHEN prev IS NULL THEN 0.0 ELSE (recent - prev) / 14 END AS trend FROM st),
fc AS (SELECT article_id, CAST(step AS INTEGER) AS step, CAST(last_date + CAST(step AS INTEGER) AS DATE) AS date,
              greatest(0.0, recent + trend * step) AS raw,
              CASE WHEN CASE WHEN previous = 0 THEN 0.0 ELSE (recent - previous) / previous * 100 END > 5 THEN 'up'
                   WHEN CASE WHEN previous = 0 THEN 0.0 ELSE (recent - previous) / previous * 100 END < -5 THEN 'down'
                   ELSE 'stable' END AS direction
       FROM st2, range(1, 31) t(step))"""

ROLLING_BASELINE_FORECAST_SQL = f"""
WITH {BASELINE_SQL}
SELECT article_id, step, date, round(raw, 2) AS predicted_sales, round(raw * 1.2 + 1, 2) AS upper_bound,
       round(greatest(0.0, raw * 0.8 - 1), 2) AS lower_bound, direction FROM fc"""

FORECAST_RISK_FLAGS_SQL = f"""
WITH {BASELINE_SQL},
p AS (SELECT article_id, max(round(raw, 2)) FILTER (WHERE step = 1) AS f, max(round(raw, 2)) FILTER (WHERE step = 30) AS l,
             avg(round(raw, 2)) AS avg_sales FROM fc GROUP BY 1)
SELECT article_id, (l - f) / 30 AS slope, avg_sales,
       CASE WHEN (l - f) / 30 > 0.3 THEN 'Rising' WHEN (l - f) / 30 < -0.3 THEN 'Declining' ELSE 'Stable' END AS trend,
       CASE WHEN avg_sales < 2 AND (l - f) / 30 > 0.3 THEN 'Launch' WHEN (l - f) / 30 > 0.3 THEN 'Growth'
            WHEN abs((l - f) / 30) <= 0.3 AND avg_sales >= 5 THEN 'Mature' ELSE 'Decline' END AS lifecycle,
       f > 0 AND coalesce(l / nullif(f, 0) < 0.6, false) AS stockout_risk,
       CASE WHEN f = 0 THEN NULL ELSE l / f END AS drop_ratio
FROM p"""

FORECAST_CALENDAR_TOTALS_SQL = f"""
WITH {BASELINE_SQL}
SELECT article_id, 'week' AS grain, CAST(date_trunc('week', date) AS DATE) AS period, sum(round(raw, 2)) AS predicted_sales
FROM fc GROUP BY 1, 3
UNION ALL
SELECT article_id, 'month', CAST(date_trunc('month', date) AS DATE), sum(round(raw, 2)) FROM fc GROUP BY 1, 3"""

REVENUE_FORECAST_SQL = f"""
WITH {BASELINE_SQL},
fp AS (SELECT article_id, arg_min(price_obs, date) AS p FROM obs WHERE price_obs IS NOT NULL GROUP BY 1),
g AS (SELECT avg(price_obs) AS gp FROM obs WHERE price_obs IS NOT NULL)
SELECT fc.article_id, step, date, round(raw, 2) AS predicted_sales, coalesce(fp.p, g.gp) AS price,
       round(raw, 2) * coalesce(fp.p, g.gp) AS predicted_revenue
FROM fc LEFT JOIN fp USING (article_id), g"""

SALES_MOMENTUM_SQL = f"""
WITH {TX_SQL},
p AS (SELECT article_id,
             count(*) FILTER (WHERE t_dat > (SELECT max(t_dat) FROM tx) - 30) AS recent,
             count(*) FILTER (WHERE t_dat > (SELECT max(t_dat) FROM tx) - 60
                                AND t_dat <= (SELECT max(t_dat) FROM tx) - 30) AS previous FROM tx GROUP BY 1),
c AS (SELECT *, CASE WHEN previous = 0 THEN 0.0 ELSE (recent - previous) / previous * 100 END AS change_pct
      FROM p WHERE recent > 0)
SELECT article_id, CAST(row_number() OVER (ORDER BY recent DESC, article_id) AS INTEGER) AS rank, recent, previous,
       change_pct, CASE WHEN change_pct > 5 THEN 'up' WHEN change_pct < -5 THEN 'down' ELSE 'stable' END AS direction,
       CASE WHEN change_pct > 5 THEN 'growth' WHEN change_pct < -5 THEN 'decline' ELSE 'maturity' END AS lifecycle
FROM c"""

DEMAND_RISK_LEVEL_SQL = f"""
WITH {TX_SQL},
p AS (SELECT article_id, count(*) AS sales FROM tx WHERE t_dat > (SELECT max(t_dat) FROM tx) - 30 GROUP BY 1)
SELECT article_id, sales, sales / (SELECT max(sales) FROM p) AS ratio,
       round(sales / (SELECT max(sales) FROM p), 2) AS risk_score,
       CASE WHEN sales / (SELECT max(sales) FROM p) >= 0.65 THEN 'high'
            WHEN sales / (SELECT max(sales) FROM p) >= 0.35 THEN 'medium' ELSE 'low' END AS level FROM p"""

RESAMPLE_TOTALS_SQL = f"""
WITH {TX_SQL},
w AS (SELECT t_dat + CAST((8 - isodow(t_dat)) % 7 AS INTEGER) AS period, count(*) AS s, sum(price) AS r FROM tx GROUP BY 1),
wa AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM w),
m AS (SELECT CAST(date_trunc('month', t_dat) AS DATE) AS period, count(*) AS s, sum(price) AS r FROM tx GROUP BY 1),
ma AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM m)
SELECT * FROM (SELECT 'week' AS grain, wa.period, coalesce(w.s, 0) AS sales, CAST(coalesce(w.r, 0) AS DECIMAL(20,4)) AS revenue
               FROM wa LEFT JOIN w USING (period) ORDER BY period DESC LIMIT 26)
UNION ALL
SELECT * FROM (SELECT 'month', ma.period, coalesce(m.s, 0), CAST(coalesce(m.r, 0) AS DECIMAL(20,4))
               FROM ma LEFT JOIN m USING (period) ORDER BY period DESC LIMIT 18)"""

HOLDOUT_SQL = f"""{FILLED_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY date) AS idx,
             count(*) OVER (PARTITION BY article_id) AS n FROM filled),
h AS (SELECT *, n - 28 AS n_train FROM s WHERE n >= 35),
st AS (SELECT article_id, max(sales) FILTER (WHERE idx = n_train) AS naive,
              avg(sales) FILTER (WHERE idx > n_train - 14 AND idx <= n_train) AS roll14 FROM h GROUP BY 1),
t AS (SELECT h.article_id, h.idx, h.sales, st.naive, st.roll14,
             (SELECT s2.sales FROM h s2 WHERE s2.article_id = h.article_id
                AND s2.idx = h.n_train - 6 + (h.idx - h.n_train - 1) % 7) AS seasonal
      FROM h JOIN st USING (article_id) WHERE h.idx > h.n_train)"""

FORECAST_BACKTEST_SQL = f"""
WITH {HOLDOUT_SQL},
r AS (SELECT article_id, sqrt(avg((sales - naive) ^ 2)) AS rmse_naive, sqrt(avg((sales - seasonal) ^ 2)) AS rmse_seasonal_7,
             sqrt(avg((sales - roll14) ^ 2)) AS rmse_rolling_14 FROM t GROUP BY 1)
SELECT *, CASE WHEN rmse_naive <= rmse_seasonal_7 AND rmse_naive <= rmse_rolling_14 THEN 'naive'
               WHEN rmse_seasonal_7 <= rmse_rolling_14 THEN 'seasonal_7' ELSE 'rolling_14' END AS best_model FROM r"""

FORECAST_METRICS_SQL = f"""
WITH {HOLDOUT_SQL}
SELECT article_id, avg((sales - roll14) ^ 2) AS mse, sqrt(avg((sales - roll14) ^ 2)) AS rmse,
       CASE WHEN count(*) FILTER (WHERE sales = 0) = 0 THEN avg(abs((sales - roll14) / sales)) END AS mape,
       avg(abs((sales - roll14) / sales)) FILTER (WHERE sales <> 0) AS safe_mape
FROM t GROUP BY 1"""

RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {FILLED_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY date DESC) AS rk,
             count(*) OVER (PARTITION BY article_id) AS n FROM filled),
h AS (SELECT article_id, list(CAST(sales AS DOUBLE) ORDER BY date) AS w, max(date) AS last_date
      FROM s WHERE n >= 7 AND rk <= 7 GROUP BY 1),
rec AS (
  SELECT article_id, 0 AS step, w, CAST(NULL AS DOUBLE) AS pred, last_date FROM h
  UNION ALL
  SELECT article_id, step + 1,
         list_append(w[2:7], greatest(0.0, 0.5 * w[7] + 0.2 * w[1] + 0.3 * list_avg(w))),
         greatest(0.0, 0.5 * w[7] + 0.2 * w[1] + 0.3 * list_avg(w)), last_date
  FROM rec WHERE step < 30)
SELECT article_id, CAST(step AS INTEGER) AS step, CAST(last_date + step AS DATE) AS date, pred AS predicted_sales
FROM rec WHERE step >= 1"""


def forecast_slice(transactions: DataFrame, start_step: int = 1, end_step: int = 7,
                   article_ids: list[str] | None = None) -> DataFrame:
    """Summary of the baseline forecast over a step range (and optional articles):
    total demand, the article with most demand, and how many articles trend up,
    down or stay stable."""
    fc = rolling_baseline_forecast(transactions).where(F.col("step").between(start_step, end_step))
    if article_ids:
        fc = fc.where(F.col("article_id").isin(article_ids))
    per = fc.groupBy("article_id").agg(F.sum("predicted_sales").alias("demand"), F.first("direction").alias("d"))
    return per.agg(F.sum("demand").alias("total_demand"),
                   F.max_by("article_id", F.struct("demand", F.col("article_id"))).alias("top_article"),
                   F.max("demand").alias("top_demand"), F.count_if(F.col("d") == "up").alias("rising"),
                   F.count_if(F.col("d") == "down").alias("falling"),
                   F.count_if(F.col("d") == "stable").alias("stable"))


run_forecast_slice = _run(forecast_slice, "transactions")

SALES_PROFILE_SQL = f"""
WITH {FILLED_SQL}, {LATEST_ARTICLES_SQL},
d AS (SELECT f.*, a.category_id FROM filled f JOIN latest_articles a USING (article_id))
SELECT 'article' AS level, article_id AS item, CAST(sum(sales) AS BIGINT) AS units,
       count(*) FILTER (WHERE sales = 0) / count(*) AS zero_share FROM d GROUP BY 2
UNION ALL
SELECT 'category', CAST(category_id AS VARCHAR), CAST(sum(sales) AS BIGINT), NULL FROM d
WHERE category_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', strftime(date, '%Y-%m'), CAST(sum(sales) AS BIGINT), NULL FROM d GROUP BY 2"""
