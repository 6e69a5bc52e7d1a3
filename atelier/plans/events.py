"""Click-stream marts: event profiles, funnels, sessions and activity feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.events import DEFAULT_STAGES, count_stage, is_stage
from atelier.functions.ids import canonical_article_id
from atelier.operators.ranking import global_row_number, top_n_per_group
from atelier.operators import sessions as sessions_op
from atelier.plans.sales import top_n_global
from atelier.sources.conformed import EVENTS_SQL, LATEST_ARTICLES_SQL, canon_sql, latest_articles, unique_events
from atelier.sources.tables import Shop

#: Funnel stage numbers used for the furthest stage of a session.
STAGE_ORDER = {"view": 1, "click": 2, "cart": 3, "purchase": 4}


def events_enriched(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Each distinct event with its article's category, hour and day of week (Sunday 0)."""
    arts = latest_articles(articles).select(F.col("article_id").alias("_aid"), "category_id")
    ev = unique_events(events)
    return (ev.join(arts, canonical_article_id(ev["article_id"]) == F.col("_aid"), "left")
            .select("event_id", "customer_id", "session_id", "article_id",
                    F.col("etype").alias("event_type"), "created_at", "category_id",
                    F.hour("created_at").alias("event_hour"),
                    (F.dayofweek("created_at") - 1).alias("event_day")))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events per normalised type and the type's share of all events."""
    ev = unique_events(events)
    total = ev.select(F.count(F.lit(1))).scalar()
    return (ev.groupBy(F.col("etype").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("total"))
            .withColumn("percentage", F.round(F.col("total") / total * 100, 2).cast("decimal(6,2)")))


def events_per_hour(events: DataFrame) -> DataFrame:
    """Distinct events per hour of day and per calendar day, as one long table."""
    ev = unique_events(events)
    hours = ev.groupBy(F.hour("created_at").cast("string").alias("period")) \
        .agg(F.count(F.lit(1)).alias("events")).withColumn("kind", F.lit("hour"))
    days = ev.groupBy(F.date_format("created_at", "yyyy-MM-dd").alias("period")) \
        .agg(F.count(F.lit(1)).alias("events")).withColumn("kind", F.lit("day"))
    return hours.unionByName(days).select("kind", "period", "events")


def event_stats(events: DataFrame) -> DataFrame:
    return events.agg(F.count_distinct("event_id").alias("total_events"),
                      F.count_distinct("customer_id").alias("unique_customers"),
                      F.count_distinct("article_id").alias("unique_articles"),
                      F.count_distinct("session_id").alias("unique_sessions"))


def _pct(num: str, den: str):
    return F.when(F.col(den) == 0, F.lit(None)) \
        .otherwise(F.round(F.col(num) / F.col(den) * 100, 2)).cast("decimal(12,2)")


def funnel_metrics(events: DataFrame, stages=None) -> DataFrame:
    """Shop-wide stage totals and step conversion rates in percent."""
    ev = unique_events(events)
    t = ev.agg(count_stage("view", stages).alias("views"),
               count_stage("click", stages).alias("clicks"),
               count_stage("wishlist", stages).alias("wishlists"),
               count_stage("cart", stages).alias("carts"),
               count_stage("purchase", stages).alias("purchases"))
    return t.select("*", _pct("clicks", "views").alias("click_rate"),
                    _pct("carts", "clicks").alias("cart_rate"),
                    _pct("purchases", "carts").alias("purchase_rate"),
                    _pct("purchases", "views").alias("overall_rate"))


def _rate(num: str, den: str):
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(F.col(num) / F.col(den))


def funnel_by_article_users(events: DataFrame, stages=None) -> DataFrame:
    """Distinct users reaching each stage per article, and stage-to-stage rates."""
    stages = stages or DEFAULT_STAGES
    ev = unique_events(events, canonical=True) \
        .where(F.col("customer_id").isNotNull() & F.col("article_id").isNotNull())
    staged = ev.where(F.col("etype").isin(
        stages["view"] + stages["click"] + stages["cart"] + stages["purchase"]))

    def users(stage):
        return F.count_distinct(F.when(is_stage(stage, stages), F.col("customer_id")))
    per = staged.groupBy("article_id").agg(
        users("view").alias("viewers"), users("click").alias("clickers"),
        users("cart").alias("carters"), users("purchase").alias("buyers"))
    return per.select("*", _rate("clickers", "viewers").alias("click_rate"),
                      _rate("carters", "clickers").alias("cart_rate"),
                      _rate("buyers", "carters").alias("purchase_rate"))


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per customer closed by ``gap_minutes`` of inactivity (stored
    session ids are ignored)."""
    ev = unique_events(events).where(F.col("customer_id").isNotNull())
    s = sessions_op.sessionize(ev, gap_seconds=gap_minutes * 60)
    return s.select("event_id", "customer_id", "session_no", "session_start")


def session_paths(events: DataFrame, gap_minutes: int = 30, stages=None) -> DataFrame:
    """Event-type path of each derived session, its furthest funnel stage and how
    many sessions share the path."""
    stages = stages or DEFAULT_STAGES
    ev = unique_events(events).where(F.col("customer_id").isNotNull())
    s = sessions_op.sessionize(ev, gap_seconds=gap_minutes * 60)
    stage_no = F.lit(0)
    for name, num in STAGE_ORDER.items():
        stage_no = F.when(F.col("etype").isin(stages[name]), F.lit(num)).otherwise(stage_no)
    per = (s.groupBy("customer_id", "session_no")
           .agg(F.sort_array(F.collect_list(F.struct(
               "created_at", "event_id", F.coalesce("etype", F.lit("unknown")).alias("t")))).alias("_e"),
                F.max(stage_no).alias("furthest_stage"))
           .select(F.array_join(F.transform("_e", lambda x: x["t"]), ">").alias("path"),
                   "furthest_stage"))
    return per.groupBy("path").agg(F.max("furthest_stage").cast("int").alias("furthest_stage"),
                                   F.count(F.lit(1)).alias("sessions"))


def session_counts(events: DataFrame) -> DataFrame:
    ev = unique_events(events).where(F.col("customer_id").isNotNull())
    return ev.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.count(F.lit(1)).alias("events"))


def latest_events(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest events of every article (partial limit before the shuffle)."""
    ev = unique_events(events).where(F.col("article_id").isNotNull())
    top = top_n_per_group(ev, ["article_id"], [F.col("created_at").desc(), F.col("event_id").desc()],
                          n, "position")
    return top.select("article_id", F.col("position").cast("int"), "event_id", "event_type",
                      "customer_id", "created_at")


def event_search(events: DataFrame, q: str = "cart", n: int = 200) -> DataFrame:
    """The ``n`` newest events whose type, ids or session contain ``q`` (any case)."""
    needle = q.lower()
    ev = unique_events(events)
    fields = [F.col("event_type"), F.col("session_id"), F.col("customer_id"),
              F.col("article_id"), F.col("event_id").cast("string")]
    hit = None
    for f in fields:
        h = F.coalesce(F.lower(f).contains(needle), F.lit(False))
        hit = h if hit is None else (hit | h)
    found = ev.where(hit)
    top = top_n_global(found, [F.col("created_at").desc(), F.col("event_id").desc()], n, "position")
    return top.select(F.col("position").cast("int"), "event_id", "event_type", "customer_id",
                      "article_id", "created_at")


#: Feeds that keep the whole history of each key, by the column that is the key.
FULL_FEEDS = {"customer": "customer_id", "session": "session_id"}


def event_feeds(events: DataFrame, n: int = 50) -> DataFrame:
    """Activity feeds, newest event first: the full history of every customer and session,
    the ``n`` newest events of each type and of all.

    Full histories are numbered by one range-partitioned sort over all keys, less the number
    at which a key begins. So a customer with a third of all events spans many tasks."""
    ev = unique_events(events)
    newest = [F.col("created_at").desc(), F.col("event_id").desc()]
    columns = ["event_id", "event_type", "customer_id", "article_id", "created_at"]
    kinds = F.array(*[F.struct(F.lit(feed).alias("feed"), F.col(key).alias("feed_key")) for feed, key in FULL_FEEDS.items()])
    keyed = ev.select(*columns, F.inline(kinds)).where(F.col("feed_key").isNotNull())
    numbered = global_row_number(keyed, [F.col("feed"), F.col("feed_key"), *newest], "_rn")
    begins = numbered.groupBy("feed", "feed_key").agg(F.min("_rn").alias("_first"))
    full = numbered.join(begins, ["feed", "feed_key"]).withColumn("position", F.col("_rn") - F.col("_first") + 1)
    by_type = top_n_per_group(ev.where(F.col("event_type").isNotNull()), ["event_type"], newest, n, "position") \
        .withColumns({"feed": F.lit("type"), "feed_key": F.col("event_type")})
    recent = top_n_global(ev, newest, n, "position").withColumns({"feed": F.lit("recent"), "feed_key": F.lit("all")})
    out = ["feed", "feed_key", F.col("position").cast("int").alias("position"), *columns]
    return full.select(*out).union(by_type.select(*out)).union(recent.select(*out))


# ---------------------------------------------------------------- runners

def run_events_enriched(spark: SparkSession, base: str) -> DataFrame:
    s = Shop(spark, base)
    return events_enriched(s.site_events, s.articles)


def run_event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return event_type_counts(Shop(spark, base).site_events)


def run_events_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return events_per_hour(Shop(spark, base).site_events)


def run_event_stats(spark: SparkSession, base: str) -> DataFrame:
    return event_stats(Shop(spark, base).site_events)


def run_funnel_metrics(spark: SparkSession, base: str) -> DataFrame:
    return funnel_metrics(Shop(spark, base).site_events)


def run_funnel_by_article_users(spark: SparkSession, base: str) -> DataFrame:
    return funnel_by_article_users(Shop(spark, base).site_events)


def run_sessionize(spark: SparkSession, base: str) -> DataFrame:
    return sessionize(Shop(spark, base).site_events)


def run_session_paths(spark: SparkSession, base: str) -> DataFrame:
    return session_paths(Shop(spark, base).site_events)


def run_session_counts(spark: SparkSession, base: str) -> DataFrame:
    return session_counts(Shop(spark, base).site_events)


def run_latest_events(spark: SparkSession, base: str) -> DataFrame:
    return latest_events(Shop(spark, base).site_events)


def run_event_search(spark: SparkSession, base: str) -> DataFrame:
    return event_search(Shop(spark, base).site_events)


def run_event_feeds(spark: SparkSession, base: str) -> DataFrame:
    return event_feeds(Shop(spark, base).site_events)


# ---------------------------------------------------------------- reference SQL (DuckDB)

EVENTS_ENRICHED_SQL = f"""
WITH {EVENTS_SQL}, {LATEST_ARTICLES_SQL}
SELECT e.event_id, e.customer_id, e.session_id, e.article_id, e.etype AS event_type, e.created_at, a.category_id,
       hour(e.created_at) AS event_hour, dayofweek(e.created_at) AS event_day
FROM ev e LEFT JOIN latest_articles a ON a.article_id = {canon_sql('e.article_id')}"""

EVENT_TYPE_COUNTS_SQL = f"""
WITH {EVENTS_SQL}
SELECT etype AS event_type, count(*) AS total,
       CAST(round(count(*) / (SELECT count(*) FROM ev) * 100, 2) AS DECIMAL(6,2)) AS percentage
FROM ev GROUP BY 1"""

EVENTS_PER_HOUR_SQL = f"""
WITH {EVENTS_SQL}
SELECT 'hour' AS kind, CAST(hour(created_at) AS VARCHAR) AS period, count(*) AS events FROM ev GROUP BY 2
UNION ALL
SELECT 'day', strftime(created_at, '%Y-%m-%d'), count(*) FROM ev GROUP BY 2"""

EVENT_STATS_SQL = """
SELECT count(DISTINCT event_id) AS total_events, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT article_id) AS unique_articles, count(DISTINCT session_id) AS unique_sessions
FROM site_events"""

FUNNEL_METRICS_SQL = f"""
WITH {EVENTS_SQL},
t AS (SELECT count(*) FILTER (WHERE etype = 'view') AS views, count(*) FILTER (WHERE etype = 'click') AS clicks,
             count(*) FILTER (WHERE etype = 'wishlist') AS wishlists,
             count(*) FILTER (WHERE etype IN ('add_to_cart', 'cart')) AS carts,
             count(*) FILTER (WHERE etype IN ('purchase', 'buy')) AS purchases FROM ev)
SELECT *,
  CASE WHEN views = 0 THEN NULL ELSE CAST(round(clicks / views * 100, 2) AS DECIMAL(12,2)) END AS click_rate,
  CASE WHEN clicks = 0 THEN NULL ELSE CAST(round(carts / clicks * 100, 2) AS DECIMAL(12,2)) END AS cart_rate,
  CASE WHEN carts = 0 THEN NULL ELSE CAST(round(purchases / carts * 100, 2) AS DECIMAL(12,2)) END AS purchase_rate,
  CASE WHEN views = 0 THEN NULL ELSE CAST(round(purchases / views * 100, 2) AS DECIMAL(12,2)) END AS overall_rate
FROM t"""

FUNNEL_BY_ARTICLE_USERS_SQL = f"""
WITH {EVENTS_SQL},
s AS (SELECT {canon_sql('article_id')} AS article_id, customer_id, etype FROM ev
      WHERE customer_id IS NOT NULL AND article_id IS NOT NULL
        AND etype IN ('view', 'click', 'add_to_cart', 'cart', 'purchase', 'buy')),
p AS (SELECT article_id, count(DISTINCT customer_id) FILTER (WHERE etype = 'view') AS viewers,
             count(DISTINCT customer_id) FILTER (WHERE etype = 'click') AS clickers,
             count(DISTINCT customer_id) FILTER (WHERE etype IN ('add_to_cart', 'cart')) AS carters,
             count(DISTINCT customer_id) FILTER (WHERE etype IN ('purchase', 'buy')) AS buyers FROM s GROUP BY 1)
SELECT *, CASE WHEN viewers = 0 THEN 0.0 ELSE clickers / viewers END AS click_rate,
       CASE WHEN clickers = 0 THEN 0.0 ELSE carters / clickers END AS cart_rate,
       CASE WHEN carters = 0 THEN 0.0 ELSE buyers / carters END AS purchase_rate FROM p"""

SESSIONIZE_SQL = f"""
WITH {EVENTS_SQL},
f AS (SELECT event_id, customer_id, created_at, etype,
             CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS s
      FROM ev WHERE customer_id IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY created_at, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT event_id, customer_id, CAST(session_no AS INTEGER) AS session_no,
       min(created_at) OVER (PARTITION BY customer_id, session_no) AS session_start FROM n"""

SESSION_PATHS_SQL = f"""
WITH s AS ({SESSIONIZE_SQL.replace('SELECT event_id, customer_id, CAST(session_no', 'SELECT event_id, customer_id, etype, created_at, CAST(session_no')}),
p AS (SELECT string_agg(coalesce(etype, 'unknown'), '>' ORDER BY created_at, event_id) AS path,
             max(CASE WHEN etype IN ('purchase', 'buy') THEN 4 WHEN etype IN ('add_to_cart', 'cart') THEN 3
                      WHEN etype = 'click' THEN 2 WHEN etype = 'view' THEN 1 ELSE 0 END) AS furthest_stage
      FROM s GROUP BY customer_id, session_no)
SELECT path, CAST(max(furthest_stage) AS INTEGER) AS furthest_stage, count(*) AS sessions FROM p GROUP BY 1"""

SESSION_COUNTS_SQL = f"""
WITH {EVENTS_SQL}
SELECT customer_id, count(DISTINCT session_id) AS sessions, count(DISTINCT CAST(created_at AS DATE)) AS active_days,
       count(*) AS events FROM ev WHERE customer_id IS NOT NULL GROUP BY 1"""

LATEST_EVENTS_SQL = f"""
WITH {EVENTS_SQL}
SELECT article_id, position, event_id, event_type, customer_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY created_at DESC, event_id DESC) AS position
  FROM ev WHERE article_id IS NOT NULL) WHERE position <= 5"""

EVENT_SEARCH_SQL = f"""
WITH {EVENTS_SQL},
m AS (SELECT * FROM ev WHERE coalesce(contains(lower(event_type), 'cart'), false)
        OR coalesce(contains(lower(session_id), 'cart'), false) OR coalesce(contains(lower(customer_id), 'cart'), false)
        OR coalesce(contains(lower(article_id), 'cart'), false)
        OR contains(CAST(event_id AS VARCHAR), 'cart'))
SELECT row_number() OVER (ORDER BY created_at DESC, event_id DESC) AS position, event_id, event_type, customer_id,
       article_id, created_at FROM m ORDER BY created_at DESC, event_id DESC LIMIT 200"""

EVENT_FEEDS_SQL = f"""
WITH {EVENTS_SQL},
f AS (SELECT 'customer' AS feed, customer_id AS feed_key, * FROM ev UNION ALL
      SELECT 'session', session_id, * FROM ev UNION ALL
      SELECT 'type', event_type, * FROM ev UNION ALL
      SELECT 'recent', 'all', * FROM ev),
p AS (SELECT *, row_number() OVER (PARTITION BY feed, feed_key ORDER BY created_at DESC, event_id DESC) AS position
      FROM f WHERE feed_key IS NOT NULL)
SELECT feed, feed_key, position, event_id, event_type, customer_id, article_id, created_at
FROM p WHERE feed IN ('customer', 'session') OR position <= 50"""
