"""Streaming jobs over the shop feeds.

Every job is ``transform`` + ``start``: the transformation is a streaming
DataFrame, the sink is either an append-only parquet table or a versioned
mart merged in ``foreachBatch``. Checkpoints make restarts resume where the
last committed batch ended. ``run_*`` helpers drain a source with
``availableNow`` and return the resulting table for inspection.
"""

from __future__ import annotations

import pandas as pd
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from atelier.functions.events import DEFAULT_STAGES, is_stage, norm_type
from atelier.functions.ids import canonical_article_id
from atelier.functions.pricing import stock_status
from atelier.sources.conformed import EVENTS_SQL, LATEST_ARTICLES_SQL, canon_sql, latest_articles
from atelier.sources.streams import read_latest, read_stream, workspace, write_version
from atelier.sources.tables import SCHEMAS, Shop

# The stateful status tracker runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUPE_DELAY = "1 hour"


# ---------------------------------------------------------------- clean events

def event_time(col: str) -> F.Column:
    """Watermarks need zone-aware timestamps; the feeds store UTC wall-clock times
    (the session time zone is expected to be UTC)."""
    return F.col(col).cast("timestamp")


def ntz(col) -> F.Column:
    return (F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz")


def dedupe_events(events: DataFrame, delay: str = DEDUPE_DELAY) -> DataFrame:
    """One row per event_id: redeliveries arrive within minutes, so keys are kept in
    state until the arrival-time watermark passes them."""
    cols = events.columns
    return events.withColumn("_arrival", event_time("received_at")).withWatermark("_arrival", delay) \
        .dropDuplicatesWithinWatermark(["event_id"]).select(*cols)


def start_append(df: DataFrame, out: str, checkpoint: str, once: bool = True):
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def clean_events(spark: SparkSession, base: str, ws: str) -> str:
    """Drain the click-stream into the de-duplicated event table; returns its path."""
    out = f"{ws}/events_clean"
    q = start_append(dedupe_events(read_stream(spark, base, "site_events")), out, f"{ws}/ck_clean")
    q.awaitTermination()
    return out


def clean_event_table(spark: SparkSession, ws: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["site_events"]).parquet(f"{ws}/events_clean")


def clean_event_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS["site_events"]).parquet(path)


# ---------------------------------------------------------------- merge helpers

def replace_by_key(path: str, keys: list[str], schema: T.StructType):
    """foreachBatch sink: rows of the batch replace the mart rows with the same key."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_latest(spark, path, schema, before=batch_id)
        rows = batch.select(*schema.fieldNames())
        merged = current.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
        write_version(merged, path, batch_id)
    return sink


def run_update(df: DataFrame, sink, checkpoint: str) -> None:
    q = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- jobs

AGG_SCHEMA = T.StructType([T.StructField("article_id", T.StringType())] +
                          [T.StructField(c, T.LongType()) for c in
                           ("total_views", "total_clicks", "total_wishlists", "total_carts", "total_purchases",
                            "total_events")])


def event_aggregates(clean: DataFrame, stages=None) -> DataFrame:
    """Running per-article funnel counts (stateful aggregation, update mode)."""
    ev = clean.where(F.col("article_id").isNotNull()) \
        .withColumn("article_id", canonical_article_id("article_id")).withColumn("etype", norm_type())

    def cnt(stage):
        return F.sum(F.when(is_stage(stage, stages), 1).otherwise(0)).cast("bigint")
    return ev.groupBy("article_id").agg(
        cnt("view").alias("total_views"), cnt("click").alias("total_clicks"),
        cnt("wishlist").alias("total_wishlists"), cnt("cart").alias("total_carts"),
        cnt("purchase").alias("total_purchases"), F.count(F.lit(1)).alias("total_events"))


HOUR_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                            T.StructField("window_end", T.TimestampNTZType()),
                            T.StructField("events", T.LongType())])


def events_tumbling(clean: DataFrame, width: str = "1 hour", lateness: str = "1 hour") -> DataFrame:
    """Events per tumbling event-time window; rows later than the allowance are dropped."""
    return clean.withColumn("_t", event_time("created_at")).withWatermark("_t", lateness) \
        .groupBy(F.window("_t", width).alias("w")).agg(F.count(F.lit(1)).alias("events")) \
        .select(ntz("w.start").alias("window_start"), ntz("w.end").alias("window_end"), "events")


def with_open_windows(closed: DataFrame, events: DataFrame, width: str = "1 hour") -> DataFrame:
    """The appended table of closed windows, and the windows after its end as they stand now,
    counted from the few newest events."""
    since = closed.select(F.max("window_end")).scalar()
    newer = events.where(since.isNull() | (F.col("created_at") >= since))
    open_now = newer.groupBy(F.window(event_time("created_at"), width).alias("w")).agg(F.count(F.lit(1)).alias("events"))
    return closed.unionByName(open_now.select(ntz("w.start").alias("window_start"), ntz("w.end").alias("window_end"), "events"))


DAY_CUSTOMER_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                    T.StructField("customer_id", T.StringType()),
                                    T.StructField("events", T.LongType())])


def events_daily(clean: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Events per (event-time day, customer); summing per day gives events and exact
    distinct customers without a distinct count in streaming state."""
    return clean.withColumn("_t", event_time("created_at")).withWatermark("_t", lateness) \
        .groupBy(F.window("_t", "1 day").alias("w"), F.col("customer_id")) \
        .agg(F.count(F.lit(1)).alias("events")) \
        .select(F.to_date(ntz("w.start")).alias("day"), "customer_id", "events")


TREND_SCHEMA = T.StructType([T.StructField("article_id", T.StringType()),
                             T.StructField("window_start", T.TimestampNTZType()),
                             T.StructField("window_end", T.TimestampNTZType()),
                             T.StructField("score", T.LongType()), T.StructField("events", T.LongType())])

TREND_WEIGHTS = {"view": 1, "click": 2, "cart": 3}


def trending_window(clean: DataFrame, lateness: str = "4 days", stages=None) -> DataFrame:
    """Event score per article over 7-day windows sliding by a day (midnight UTC starts)."""
    stages = stages or DEFAULT_STAGES
    ev = clean.where(F.col("article_id").isNotNull()) \
        .withColumn("article_id", canonical_article_id("article_id")).withColumn("etype", norm_type())
    w = F.lit(0)
    for stage, weight in TREND_WEIGHTS.items():
        w = F.when(F.col("etype").isin(stages[stage]), F.lit(weight)).otherwise(w)
    return ev.withColumn("_t", event_time("created_at")).withWatermark("_t", lateness) \
        .groupBy("article_id", F.window("_t", "7 days", "1 day").alias("win")) \
        .agg(F.sum(w).cast("bigint").alias("score"), F.count(F.lit(1)).alias("events")) \
        .select("article_id", ntz("win.start").alias("window_start"), ntz("win.end").alias("window_end"),
                "score", "events")


SESSION_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                               T.StructField("session_start", T.TimestampNTZType()),
                               T.StructField("session_end", T.TimestampNTZType()),
                               T.StructField("events", T.LongType())])


#: An event exactly this long after the last one still belongs to its session.
SESSION_GAP = "30 minutes"



def customer_sessions(events: DataFrame) -> DataFrame:
    """Sessions of known customers closed by SESSION_GAP without an event, from a stream or a table."""
    # Session windows end before their gap is over, so the gap is one microsecond longer.
    window = F.session_window("_t", f"{SESSION_GAP} 1 microsecond").alias("w")
    return (events.where(F.col("customer_id").isNotNull()).groupBy("customer_id", window).agg(F.count(F.lit(1)).alias("events"))
            .select("customer_id", ntz("w.start").alias("session_start"), ntz(F.col("w.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
                    "events"))


def closed_sessions(clean: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Sessions that no event within the lateness allowance can change any more."""
    return customer_sessions(clean.withColumn("_t", event_time("created_at")).withWatermark("_t", lateness))


def with_open_sessions(closed: DataFrame, events: DataFrame) -> DataFrame:
    """The appended table of closed sessions, and each customer's sessions after these as they stand now."""
    last = closed.groupBy("customer_id").agg(F.max("session_end").alias("_last"))
    newer = events.join(last, "customer_id", "left").where(F.col("_last").isNull() | (F.col("created_at") > F.col("_last")))
    return closed.unionByName(customer_sessions(newer.withColumn("_t", event_time("created_at"))))


def sum_merge(path: str, keys: list[str], schema: T.StructType, id_col: str | None = None):
    """foreachBatch sink adding the batch's sums to the stored ones. With ``id_col``
    source rows are applied at most once: ids applied by earlier batches are
    stored beside the mart and skipped."""
    value_cols = [f for f in schema.fieldNames() if f not in keys]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        if id_col:
            rows = rows.dropDuplicates([id_col])
            seen = read_latest(spark, f"{path}_ids", T.StructType([T.StructField(id_col, batch.schema[id_col].dataType)]),
                               before=batch_id)
            rows = rows.join(seen, id_col, "left_anti")
        add = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])
        current = read_latest(spark, path, schema, before=batch_id)
        merged = current.unionByName(add.select(*schema.fieldNames())).groupBy(*keys) \
            .agg(*[F.sum(c).cast(schema[c].dataType).alias(c) for c in value_cols])
        write_version(merged, path, batch_id)
        if id_col:
            ids = seen.unionByName(rows.select(id_col))
            write_version(ids, f"{path}_ids", batch_id)
    return sink


LOYALTY_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                               T.StructField("purchase_points", T.DecimalType(22, 2)),
                               T.StructField("review_points", T.LongType()),
                               T.StructField("wishlist_points", T.DecimalType(22, 1))])


def loyalty_points(orders: DataFrame, reviews: DataFrame, wishlist: DataFrame) -> DataFrame:
    """One stream of point rows: order spend, 5/3/1 points for 5/4/3-star reviews and
    half a point per wishlist item, keyed by source and id for exactly-once use."""
    zero2 = F.lit(0).cast("decimal(22,2)")
    zero1 = F.lit(0).cast("decimal(22,1)")
    o = orders.select(F.concat(F.lit("order:"), F.col("order_id").cast("string")).alias("_src"), "customer_id",
                      F.col("total_amount").cast("decimal(22,2)").alias("purchase_points"),
                      F.lit(0).cast("bigint").alias("review_points"), zero1.alias("wishlist_points"))
    pts = F.when(F.col("rating") == 5, 5).when(F.col("rating") == 4, 3).when(F.col("rating") == 3, 1).otherwise(0)
    r = reviews.select(F.concat(F.lit("review:"), F.col("review_id").cast("string")).alias("_src"), "customer_id",
                       zero2.alias("purchase_points"), pts.cast("bigint").alias("review_points"),
                       zero1.alias("wishlist_points"))
    w = wishlist.select(F.concat(F.lit("wishlist:"), F.col("wishlist_id").cast("string")).alias("_src"),
                        "customer_id", zero2.alias("purchase_points"), F.lit(0).cast("bigint").alias("review_points"),
                        F.lit(0.5).cast("decimal(22,1)").alias("wishlist_points"))
    return o.unionByName(r).unionByName(w)


STOCK_SCHEMA = T.StructType([T.StructField("article_id", T.StringType()), T.StructField("stock", T.IntegerType()),
                             T.StructField("status", T.StringType())])
ALERT_SCHEMA = T.StructType([T.StructField("article_id", T.StringType()),
                             T.StructField("old_status", T.StringType()),
                             T.StructField("new_status", T.StringType()), T.StructField("stock", T.IntegerType()),
                             T.StructField("batch_id", T.LongType())])


def stock_sink(path: str, initial: DataFrame):
    """Take each streamed order line off its article's stock once, floor at 0 after
    the batch, and append an alert for every status change."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids_schema = T.StructType([T.StructField("order_item_id", T.LongType())])
        seen = read_latest(spark, f"{path}_ids", ids_schema, before=batch_id)
        lines = batch.dropDuplicates(["order_item_id"]).join(seen, "order_item_id", "left_anti")
        taken = lines.groupBy(canonical_article_id("article_id").alias("article_id")) \
            .agg(F.sum("quantity").alias("_q"))
        current = read_latest(spark, path, STOCK_SCHEMA, before=batch_id)
        if current.isEmpty():
            current = initial
        new = current.join(taken, "article_id", "left") \
            .withColumn("_ns", F.greatest(F.col("stock") - F.coalesce("_q", F.lit(0)), F.lit(0)).cast("int"))
        new = new.select("article_id", F.col("_ns").alias("stock"), stock_status("_ns").alias("status"),
                         F.col("status").alias("_old"))
        alerts = new.where(F.col("status") != F.col("_old")).select(
            "article_id", F.col("_old").alias("old_status"), F.col("status").alias("new_status"), "stock",
            F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_version(new.select("article_id", "stock", "status"), path, batch_id)
        write_version(alerts, f"{path}_alerts", batch_id)
        write_version(seen.unionByName(lines.select("order_item_id")), f"{path}_ids", batch_id)
    return sink


def initial_stock(articles: DataFrame) -> DataFrame:
    a = latest_articles(articles).select("article_id", F.coalesce("stock", F.lit(0)).cast("int").alias("stock"))
    return a.withColumn("status", stock_status("stock"))


STATUS_OUT = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("old_status", T.StringType()),
                           T.StructField("new_status", T.StringType()),
                           T.StructField("changed_at", T.TimestampNTZType())])
#: The orders of a group with their newest status and its time in milliseconds, as three lists.
STATUS_STATE = T.StructType([T.StructField("order_ids", T.ArrayType(T.LongType())),
                             T.StructField("statuses", T.ArrayType(T.StringType())),
                             T.StructField("seen", T.ArrayType(T.LongType()))])
STATUS_GROUPS = 1024


#: An order without news for so long, by order dates, is forgotten, so that state does not pile up.
STATUS_MEMORY = "180 days"


def _status_changes(key, frames, state):
    """Per order of a group: a change whenever the status differs from the one before, spelling
    aside, and the first status. A missing status is a status of its own."""
    known = pd.DataFrame(dict(zip(("order_id", "payment_status", "seen"), state.get if state.exists else ([], [], []))))
    known = known.astype({"order_id": "int64", "payment_status": object, "seen": "int64"}).assign(old=True)
    watermark = state.getCurrentWatermarkMs()
    if not state.hasTimedOut:
        rows = pd.concat(list(frames))
        # Orders without an id have a group of their own.
        rows["order_id"] = rows["order_id"].fillna(0).astype("int64")
        rows["payment_status"] = rows["payment_status"].astype(object).where(rows["payment_status"].notna(), None)
        rows["seen"] = rows["order_date"].astype("datetime64[ms]").fillna(pd.Timestamp(watermark, unit="ms")).astype("int64")
        rows = rows.sort_values(["order_id", "order_date"], kind="stable").assign(old=False)
        every = pd.concat([known, rows]) if len(known) else rows
        every = every.sort_values("order_id", kind="stable", ignore_index=True)
        first = every["order_id"] != every["order_id"].shift(1)
        before = every["payment_status"].shift(1).astype(object).where(~first, None)

        def plain(values):
            return values.map(lambda v: "" if pd.isna(v) else v.strip().lower())
        changed = ~every["old"] & (first | (plain(every["payment_status"]) != plain(before)))
        found = every[changed]
        yield pd.DataFrame({"order_id": found["order_id"] if key[0] >= 0 else None, "old_status": before[changed],
                            "new_status": found["payment_status"], "changed_at": found["order_date"]})
        known = every.drop_duplicates("order_id", keep="last")
    # The watermark stays STATUS_MEMORY behind the newest order.
    known = known[known["seen"] >= watermark]
    if known.empty:
        state.remove()
        return
    statuses = known["payment_status"].astype(object).where(known["payment_status"].notna(), None)
    state.update((known["order_id"].tolist(), statuses.tolist(), known["seen"].tolist()))
    state.setTimeoutTimestamp(int(known["seen"].min()) + 1)


def status_changes(orders: DataFrame) -> DataFrame:
    """Changes of each order's payment status. Orders are followed in groups, as a call for
    every single order would take longer than its work."""
    group = F.when(F.col("order_id").isNull(), -1).otherwise(F.pmod(F.xxhash64("order_id"), F.lit(STATUS_GROUPS)).cast("int"))
    timed = orders.select("order_id", "payment_status", "order_date", event_time("order_date").alias("_t"), group.alias("_group"))
    return timed.withWatermark("_t", STATUS_MEMORY).groupBy("_group").applyInPandasWithState(
        _status_changes, STATUS_OUT, STATUS_STATE, "append", GroupStateTimeout.EventTimeTimeout)


#: Keyword classes of the automatic rating, first matching class wins.
AUTO_RATING_KEYWORDS = [
    (5, ["amazing", "excellent", "perfect", "love", "great", "awesome"]),
    (4, ["good", "nice", "satisfied", "fine", "ok"]),
    (2, ["bad", "poor", "disappointed", "not good", "cheap"]),
    (1, ["terrible", "awful", "worst", "hate", "broken"]),
]


def auto_rating(col: str = "review_text"):
    """Case-insensitive substring match of the keyword classes; 3 when none matches."""
    t = F.lower(F.coalesce(F.col(col), F.lit("")))
    expr = F.lit(3)
    for stars, words in reversed(AUTO_RATING_KEYWORDS):
        hit = None
        for w in words:
            h = F.instr(t, w) > 0
            hit = h if hit is None else (hit | h)
        expr = F.when(hit, F.lit(stars)).otherwise(expr)
    return expr.cast("int")


CART_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                            T.StructField("article_id", T.StringType()), T.StructField("quantity", T.LongType())])
WISH_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()),
                            T.StructField("article_id", T.StringType())])


def cart_sink(path: str, initial: DataFrame, stages=None):
    """Add one unit per add-to-cart event to the cart line (creating it), and insert
    each wishlisted (customer, article) once."""
    stages = stages or DEFAULT_STAGES

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ev = batch.where(F.col("customer_id").isNotNull() & F.col("article_id").isNotNull()) \
            .withColumn("article_id", canonical_article_id("article_id")).withColumn("etype", norm_type())
        adds = ev.where(F.col("etype").isin(stages["cart"])).groupBy("customer_id", "article_id") \
            .agg(F.count(F.lit(1)).alias("quantity"))
        current = read_latest(spark, f"{path}/cart", CART_SCHEMA, before=batch_id)
        if current.isEmpty():
            current = initial
        merged = current.unionByName(adds).groupBy("customer_id", "article_id") \
            .agg(F.sum("quantity").cast("bigint").alias("quantity"))
        write_version(merged, f"{path}/cart", batch_id)
        wish = read_latest(spark, f"{path}/wishlist", WISH_SCHEMA, before=batch_id)
        new_wish = ev.where(F.col("etype").isin(stages["wishlist"])).select("customer_id", "article_id")
        write_version(wish.unionByName(new_wish).distinct(), f"{path}/wishlist", batch_id)
    return sink


EVENT_LOG_COLUMNS = ["event_type", "source_id", "customer_id", "article_id", "created_at", "order_id"]


def event_log(order_items: DataFrame, orders_static: DataFrame, reviews: DataFrame, wishlist: DataFrame,
              cart: DataFrame) -> DataFrame:
    """One customer event feed from order lines (customer looked up from the order),
    reviews, wishlist and cart additions."""
    o = orders_static.select("order_id", "customer_id", "order_date")
    lines = order_items.join(o, "order_id").select(
        F.lit("order_item").alias("event_type"), F.col("order_item_id").alias("source_id"), "customer_id",
        "article_id", F.col("order_date").alias("created_at"), "order_id")
    rv = reviews.select(F.lit("review").alias("event_type"), F.col("review_id").alias("source_id"), "customer_id",
                        "article_id", "created_at", F.lit(None).cast("bigint").alias("order_id"))
    wl = wishlist.select(F.lit("wishlist").alias("event_type"), F.col("wishlist_id").alias("source_id"),
                         "customer_id", "article_id", F.col("added_at").alias("created_at"),
                         F.lit(None).cast("bigint").alias("order_id"))
    ct = cart.select(F.lit("add_to_cart").alias("event_type"), F.col("cart_id").alias("source_id"), "customer_id",
                     "article_id", F.col("added_at").alias("created_at"), F.lit(None).cast("bigint").alias("order_id"))
    return lines.unionByName(rv).unionByName(wl).unionByName(ct)


# ---------------------------------------------------------------- runners (drain and read back)

def run_stream_dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    ws = workspace(spark, "dedupe")
    return spark.read.schema(SCHEMAS["site_events"]).parquet(clean_events(spark, base, ws))


def _clean(spark, base, name):
    ws = workspace(spark, name)
    return ws, clean_event_stream(spark, clean_events(spark, base, ws))


def run_stream_event_aggregates(spark: SparkSession, base: str) -> DataFrame:
    ws, clean = _clean(spark, base, "event-aggregates")
    run_update(event_aggregates(clean), replace_by_key(f"{ws}/mart", ["article_id"], AGG_SCHEMA), f"{ws}/ck_mart")
    return read_latest(spark, f"{ws}/mart", AGG_SCHEMA)


def run_stream_events_tumbling(spark: SparkSession, base: str) -> DataFrame:
    ws, clean = _clean(spark, base, "hourly")
    start_append(events_tumbling(clean), f"{ws}/hourly", f"{ws}/ck_h").awaitTermination()
    return with_open_windows(spark.read.schema(HOUR_SCHEMA).parquet(f"{ws}/hourly"), clean_event_table(spark, ws))


def run_stream_events_daily(spark: SparkSession, base: str) -> DataFrame:
    ws, clean = _clean(spark, base, "daily")
    run_update(events_daily(clean), replace_by_key(f"{ws}/daily", ["day", "customer_id"], DAY_CUSTOMER_SCHEMA),
               f"{ws}/ck_d")
    t = read_latest(spark, f"{ws}/daily", DAY_CUSTOMER_SCHEMA)
    return t.groupBy("day").agg(F.sum("events").cast("bigint").alias("events"),
                                F.count("customer_id").alias("customers"))


def run_stream_trending_window(spark: SparkSession, base: str) -> DataFrame:
    ws, clean = _clean(spark, base, "trending")
    run_update(trending_window(clean), replace_by_key(f"{ws}/trend", ["article_id", "window_start"], TREND_SCHEMA),
               f"{ws}/ck_t")
    return read_latest(spark, f"{ws}/trend", TREND_SCHEMA)


def run_stream_sessions(spark: SparkSession, base: str) -> DataFrame:
    ws, clean = _clean(spark, base, "sessions")
    start_append(closed_sessions(clean), f"{ws}/sessions", f"{ws}/ck_s").awaitTermination()
    return with_open_sessions(spark.read.schema(SESSION_SCHEMA).parquet(f"{ws}/sessions"), clean_event_table(spark, ws))


def run_stream_loyalty(spark: SparkSession, base: str) -> DataFrame:
    ws = workspace(spark, "loyalty")
    pts = loyalty_points(read_stream(spark, base, "shop_orders"), read_stream(spark, base, "reviews"),
                         read_stream(spark, base, "wishlist"))
    q = pts.writeStream.foreachBatch(sum_merge(f"{ws}/loyalty", ["customer_id"], LOYALTY_SCHEMA, "_src")) \
        .option("checkpointLocation", f"{ws}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    t = read_latest(spark, f"{ws}/loyalty", LOYALTY_SCHEMA)
    return t.withColumn("loyalty_score", (F.col("purchase_points") + F.col("review_points")
                                          + F.col("wishlist_points")).cast("decimal(24,2)"))


def run_stream_stock_levels(spark: SparkSession, base: str) -> DataFrame:
    ws = workspace(spark, "stock")
    init = initial_stock(Shop(spark, base).articles)
    q = read_stream(spark, base, "order_items").writeStream.foreachBatch(stock_sink(f"{ws}/stock", init)) \
        .option("checkpointLocation", f"{ws}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    out = read_latest(spark, f"{ws}/stock", STOCK_SCHEMA)
    return out if not out.isEmpty() else init


def run_stream_status_changes(spark: SparkSession, base: str) -> DataFrame:
    ws = workspace(spark, "status")
    q = start_append(status_changes(read_stream(spark, base, "shop_orders")), f"{ws}/changes", f"{ws}/ck")
    q.awaitTermination()
    return spark.read.schema(STATUS_OUT).parquet(f"{ws}/changes")


def run_stream_auto_rating(spark: SparkSession, base: str) -> DataFrame:
    ws = workspace(spark, "auto-rating")
    rated = read_stream(spark, base, "reviews").select("review_id", auto_rating().alias("auto_rating"))
    start_append(rated, f"{ws}/rated", f"{ws}/ck").awaitTermination()
    return spark.read.schema("review_id bigint, auto_rating int").parquet(f"{ws}/rated")


def run_upsert_cart(spark: SparkSession, base: str) -> DataFrame:
    ws, clean = _clean(spark, base, "cart")
    start = Shop(spark, base).cart.select("customer_id", canonical_article_id("article_id").alias("article_id"),
                                          F.col("quantity").cast("bigint").alias("quantity")) \
        .groupBy("customer_id", "article_id").agg(F.sum("quantity").alias("quantity"))
    q = clean.writeStream.foreachBatch(cart_sink(ws, start)).option("checkpointLocation", f"{ws}/ck") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    out = read_latest(spark, f"{ws}/cart", CART_SCHEMA)
    return out if not out.isEmpty() else start


def run_stream_event_log(spark: SparkSession, base: str) -> DataFrame:
    ws = workspace(spark, "event-log")
    feed = event_log(read_stream(spark, base, "order_items"), Shop(spark, base).shop_orders,
                     read_stream(spark, base, "reviews"), read_stream(spark, base, "wishlist"),
                     read_stream(spark, base, "cart"))
    start_append(feed, f"{ws}/events", f"{ws}/ck").awaitTermination()
    schema = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("source_id", T.LongType()),
                           T.StructField("customer_id", T.StringType()), T.StructField("article_id", T.StringType()),
                           T.StructField("created_at", T.TimestampNTZType()), T.StructField("order_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{ws}/events")


# ---------------------------------------------------------------- reference SQL (DuckDB), batch twins

STREAM_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM site_events"

STREAM_EVENT_AGGREGATES_SQL = f"""
WITH {EVENTS_SQL}
SELECT {canon_sql('article_id')} AS article_id, count(*) FILTER (WHERE etype = 'view') AS total_views,
       count(*) FILTER (WHERE etype = 'click') AS total_clicks, count(*) FILTER (WHERE etype = 'wishlist') AS total_wishlists,
       count(*) FILTER (WHERE etype IN ('add_to_cart', 'cart')) AS total_carts,
       count(*) FILTER (WHERE etype IN ('purchase', 'buy')) AS total_purchases, count(*) AS total_events
FROM ev WHERE article_id IS NOT NULL GROUP BY 1"""

STREAM_EVENTS_TUMBLING_SQL = f"""
WITH {EVENTS_SQL}
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events FROM ev GROUP BY 1, 2"""

STREAM_EVENTS_DAILY_SQL = f"""
WITH {EVENTS_SQL}
SELECT CAST(created_at AS DATE) AS day, count(*) AS events, count(DISTINCT customer_id) AS customers FROM ev GROUP BY 1"""

STREAM_TRENDING_WINDOW_SQL = f"""
WITH {EVENTS_SQL},
e AS (SELECT {canon_sql('article_id')} AS article_id, created_at,
             CASE WHEN etype = 'view' THEN 1 WHEN etype = 'click' THEN 2 WHEN etype IN ('add_to_cart', 'cart') THEN 3
                  ELSE 0 END AS w FROM ev WHERE article_id IS NOT NULL),
x AS (SELECT article_id, w, CAST(CAST(created_at AS DATE) - CAST(k AS INTEGER) AS TIMESTAMP) AS window_start
      FROM e, range(0, 7) r(k))
SELECT article_id, window_start, window_start + INTERVAL 7 DAY AS window_end, sum(w) AS score, count(*) AS events
FROM x GROUP BY 1, 2"""

STREAM_SESSIONS_SQL = f"""
WITH {EVENTS_SQL},
f AS (SELECT customer_id, created_at,
             CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS s
      FROM ev WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sn FROM f)
SELECT customer_id, min(created_at) AS session_start, max(created_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events FROM n GROUP BY customer_id, sn"""

STREAM_LOYALTY_SQL = """
WITH p AS (
  SELECT customer_id, total_amount AS pp, 0 AS rp, 0.0 AS wp FROM shop_orders
  UNION ALL SELECT customer_id, 0, CASE rating WHEN 5 THEN 5 WHEN 4 THEN 3 WHEN 3 THEN 1 ELSE 0 END, 0.0 FROM reviews
  UNION ALL SELECT customer_id, 0, 0, 0.5 FROM wishlist)
SELECT customer_id, CAST(sum(pp) AS DECIMAL(22,2)) AS purchase_points, sum(rp) AS review_points,
       CAST(sum(wp) AS DECIMAL(22,1)) AS wishlist_points,
       CAST(sum(pp) + sum(rp) + sum(wp) AS DECIMAL(24,2)) AS loyalty_score FROM p GROUP BY 1"""

STREAM_STOCK_LEVELS_SQL = f"""
WITH {LATEST_ARTICLES_SQL},
o AS (SELECT {canon_sql('article_id')} AS article_id, sum(quantity) AS q FROM order_items GROUP BY 1),
s AS (SELECT a.article_id, CAST(greatest(coalesce(a.stock, 0) - coalesce(o.q, 0), 0) AS INTEGER) AS stock
      FROM latest_articles a LEFT JOIN o USING (article_id))
SELECT *, CASE WHEN stock = 0 THEN 'Out of Stock' WHEN stock < 5 THEN 'Low Stock' ELSE 'In Stock' END AS status FROM s"""

STREAM_AUTO_RATING_SQL = """
SELECT review_id, CASE
  WHEN regexp_matches(lower(coalesce(review_text, '')), 'amazing|excellent|perfect|love|great|awesome') THEN 5
  WHEN regexp_matches(lower(coalesce(review_text, '')), 'good|nice|satisfied|fine|ok') THEN 4
  WHEN regexp_matches(lower(coalesce(review_text, '')), 'bad|poor|disappointed|not good|cheap') THEN 2
  WHEN regexp_matches(lower(coalesce(review_text, '')), 'terrible|awful|worst|hate|broken') THEN 1
  ELSE 3 END AS auto_rating FROM reviews"""

UPSERT_CART_SQL = f"""
WITH {EVENTS_SQL},
start AS (SELECT customer_id, {canon_sql('article_id')} AS article_id, quantity FROM cart),
adds AS (SELECT customer_id, {canon_sql('article_id')} AS article_id, 1 AS quantity FROM ev
         WHERE customer_id IS NOT NULL AND article_id IS NOT NULL AND etype IN ('add_to_cart', 'cart'))
SELECT customer_id, article_id, sum(quantity) AS quantity FROM (SELECT * FROM start UNION ALL SELECT * FROM adds)
GROUP BY 1, 2"""

STREAM_EVENT_LOG_SQL = """
SELECT 'order_item' AS event_type, i.order_item_id AS source_id, o.customer_id, i.article_id, o.order_date AS created_at,
       i.order_id FROM order_items i JOIN shop_orders o USING (order_id)
UNION ALL SELECT 'review', review_id, customer_id, article_id, created_at, NULL FROM reviews
UNION ALL SELECT 'wishlist', wishlist_id, customer_id, article_id, added_at, NULL FROM wishlist
UNION ALL SELECT 'add_to_cart', cart_id, customer_id, article_id, added_at, NULL FROM cart"""
