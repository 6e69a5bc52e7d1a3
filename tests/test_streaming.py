"""Streaming jobs drained to the end equal their batch twins; restarts add nothing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from atelier.sources.streams import read_stream
from atelier.streaming import jobs
from tests.oracle import assert_matches, duck

CASES = [
    ("stream_dedupe_events", jobs.run_stream_dedupe_events, jobs.STREAM_DEDUPE_EVENTS_SQL),
    ("stream_event_aggregates", jobs.run_stream_event_aggregates, jobs.STREAM_EVENT_AGGREGATES_SQL),
    ("stream_events_tumbling", jobs.run_stream_events_tumbling, jobs.STREAM_EVENTS_TUMBLING_SQL),
    ("stream_events_daily", jobs.run_stream_events_daily, jobs.STREAM_EVENTS_DAILY_SQL),
    ("stream_trending_window", jobs.run_stream_trending_window, jobs.STREAM_TRENDING_WINDOW_SQL),
    ("stream_sessions", jobs.run_stream_sessions, jobs.STREAM_SESSIONS_SQL),
    ("stream_loyalty", jobs.run_stream_loyalty, jobs.STREAM_LOYALTY_SQL),
    ("stream_stock_levels", jobs.run_stream_stock_levels, jobs.STREAM_STOCK_LEVELS_SQL),
    ("stream_auto_rating", jobs.run_stream_auto_rating, jobs.STREAM_AUTO_RATING_SQL),
    ("upsert_cart", jobs.run_upsert_cart, jobs.UPSERT_CART_SQL),
    ("stream_event_log", jobs.run_stream_event_log, jobs.STREAM_EVENT_LOG_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_twin(spark, odd_dir, name, run, sql):
    assert_matches(run(spark, odd_dir), duck(odd_dir), sql, rel=1e-9, abs_=1e-9)


def test_dedupe_restart_adds_nothing(spark, odd_dir, tmp_path):
    out, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    for _ in range(2):
        jobs.start_append(jobs.dedupe_events(read_stream(spark, odd_dir, "site_events")), out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("event_id").distinct().count() == \
        duck(odd_dir).execute("SELECT count(DISTINCT event_id) FROM site_events").fetchone()[0]


def test_status_changes_emit_first_and_changed_statuses(spark, odd_dir):
    out = jobs.run_stream_status_changes(spark, odd_dir)
    n_orders = duck(odd_dir).execute("SELECT count(DISTINCT order_id) FROM shop_orders").fetchone()[0]
    assert out.select("order_id").distinct().count() == n_orders
    assert out.where(F.col("old_status").isNotNull()).count() == 0


def _split_source(spark, odd_dir, tmp_path, table, key):
    """Two arrival files of one table; the second repeats one row of the first
    to stand for a redelivery after a restart."""
    df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    first = df.where(F.col(key) % 2 == 0)
    second = df.where(F.col(key) % 2 == 1).unionByName(first.orderBy(key).limit(1))
    src = tmp_path / f"{table}_src"
    first.coalesce(1).write.parquet(str(src / "part1"))
    return df, second, src


def test_event_aggregates_resume_without_double_counting(spark, odd_dir, tmp_path):
    # The click-stream arrives in received_at order: split it there, and let the
    # newest row of the first file arrive again at the start of the second.
    full = spark.read.parquet(f"{odd_dir}/site_events.parquet")
    ordered = full.withColumn("_r", F.percent_rank().over(Window.orderBy("received_at", "event_id")))
    first = ordered.where(F.col("_r") < 0.5).drop("_r")
    last_of_first = first.orderBy(F.col("received_at").desc(), F.col("event_id").desc()).limit(1)
    second = ordered.where(F.col("_r") >= 0.5).drop("_r").unionByName(last_of_first)
    src = tmp_path / "site_events_src"
    first.coalesce(1).write.parquet(str(src / "part1"))
    clean_out, mart = str(tmp_path / "clean"), str(tmp_path / "mart")

    def drain():
        raw = spark.readStream.schema(full.schema).option("recursiveFileLookup", True).parquet(str(src))
        jobs.start_append(jobs.dedupe_events(raw), clean_out, str(tmp_path / "ck_clean")).awaitTermination()
        jobs.run_update(jobs.event_aggregates(jobs.clean_event_stream(spark, clean_out)),
                        jobs.replace_by_key(mart, ["article_id"], jobs.AGG_SCHEMA), str(tmp_path / "ck_mart"))
    drain()
    second.coalesce(1).write.parquet(str(src / "part2"))
    drain()
    got = jobs.read_latest(spark, mart, jobs.AGG_SCHEMA)
    assert_matches(got, duck(odd_dir), jobs.STREAM_EVENT_AGGREGATES_SQL)


def test_stock_levels_take_each_line_once_across_restarts(spark, odd_dir, tmp_path):
    full, second, src = _split_source(spark, odd_dir, tmp_path, "order_items", "order_item_id")
    out = str(tmp_path / "stock")
    init = jobs.initial_stock(spark.read.parquet(f"{odd_dir}/articles.parquet"))

    def drain():
        raw = spark.readStream.schema(full.schema).option("recursiveFileLookup", True).parquet(str(src))
        raw.writeStream.foreachBatch(jobs.stock_sink(out, init)).option("checkpointLocation", str(tmp_path / "ck")) \
            .trigger(availableNow=True).start().awaitTermination()
    drain()
    second.coalesce(1).write.parquet(str(src / "part2"))
    drain()
    got = jobs.read_latest(spark, out, jobs.STOCK_SCHEMA)
    assert_matches(got, duck(odd_dir), jobs.STREAM_STOCK_LEVELS_SQL)
