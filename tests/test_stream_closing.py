"""Closed windows and sessions are appended once; statuses change only when their meaning does."""

import datetime as dt

import pandas as pd

from atelier.streaming import jobs

START = dt.datetime(2024, 7, 1)
EVENTS = "event_id long, customer_id string, created_at timestamp_ntz"


def event(i: int, customer: str | None, minutes: float) -> tuple:
    return i, customer, START + dt.timedelta(minutes=minutes)


#: Two arrivals of made-up events; the second ends days after the first.
ARRIVALS = [
    [event(1, "a", 0), event(2, "a", 30), event(3, "a", 61), event(4, "b", 5), event(5, None, 7), event(6, "a", 9000)],
    [event(7, "a", 9030), event(8, "b", 9001), event(9, "a", 9500), event(10, "b", 30_000)],
]


def drain_in_steps(spark, tmp_path, transform, schema):
    """The appended table after each arrival and after a restart without news."""
    src, tables = tmp_path / "events", []
    for step, rows in enumerate([*ARRIVALS, None]):
        if rows:
            spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(str(src / f"part{step}"))
        stream = spark.readStream.schema(EVENTS).option("recursiveFileLookup", True).parquet(str(src))
        jobs.start_append(transform(stream), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
        tables.append(spark.read.schema(schema).parquet(str(tmp_path / "out")).collect())
    return tables, spark.read.schema(EVENTS).option("recursiveFileLookup", True).parquet(str(src))


def test_closed_sessions_are_appended_once(spark, tmp_path):
    tables, events = drain_in_steps(spark, tmp_path, jobs.closed_sessions, jobs.SESSION_SCHEMA)
    first, second, again = [[(r.customer_id, (r.session_start - START).seconds // 60 + (r.session_start - START).days * 1440,
                              r.events) for r in t] for t in tables]
    assert sorted(first) == [("a", 0, 2), ("a", 61, 1), ("b", 5, 1)]
    assert sorted(second) == sorted(again) == sorted([*first, ("a", 9000, 2), ("a", 9500, 1), ("b", 9001, 1)])
    closed = spark.createDataFrame(tables[0], jobs.SESSION_SCHEMA)
    whole = jobs.with_open_sessions(closed, events).collect()
    assert len(whole) == 7 and sum(r.events for r in whole) == 9
    assert all((r.session_end - r.session_start).seconds >= 1800 for r in whole)


def test_closed_hours_are_appended_once(spark, tmp_path):
    tables, events = drain_in_steps(spark, tmp_path, jobs.events_tumbling, jobs.HOUR_SCHEMA)
    assert sorted(r.events for r in tables[0]) == [1, 4]
    assert len(tables[1]) == len(tables[2]) == len({r.window_start for r in tables[2]}) == 4
    for table in tables:
        whole = jobs.with_open_windows(spark.createDataFrame(table, jobs.HOUR_SCHEMA), events).collect()
        assert sum(r.events for r in whole) == 10 and len(whole) == 5


def test_status_changes_ignore_spelling_and_survive_a_restart(spark, tmp_path):
    schema = "order_id long, payment_status string, order_date timestamp_ntz"
    feeds = [[(1, "pending", 0), (1, "Paid", 2), (2, None, 0), (3, "paid", 0)],
             [(1, "paid ", 3), (1, "refunded", 5), (2, "paid", 4), (3, "PAID", 9)]]
    for step, rows in enumerate(feeds):
        made = [(i, s, START + dt.timedelta(hours=h)) for i, s, h in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"part{step}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(str(tmp_path / "in"))
        jobs.start_append(jobs.status_changes(stream), str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    found = {(r.order_id, r.old_status, r.new_status) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert found == {(1, None, "pending"), (1, "pending", "Paid"), (2, None, None), (3, None, "paid"),
                     (1, "paid ", "refunded"), (2, None, "paid")}


class HeldState:
    """Stands in for the state of one group; keeps what it is given."""

    hasTimedOut, exists, get, watermark = False, False, None, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get, self.exists = value, True

    def remove(self):
        self.get, self.exists = None, False

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.timeout = at


def test_one_call_follows_many_orders_and_forgets_old_ones():
    state = HeldState()

    def feed(*rows):
        frame = pd.DataFrame([(i, s, START + dt.timedelta(days=d)) for i, s, d in rows],
                             columns=["order_id", "payment_status", "order_date"])
        out = pd.concat(jobs._status_changes((0,), iter([frame]), state))
        return [(r.order_id, r.old_status, r.new_status) for r in out.itertuples()]
    assert feed((8, "paid", 1), (7, "pending", 0), (8, "pending", 0)) == [
        (7, None, "pending"), (8, None, "pending"), (8, "pending", "paid")]
    assert feed((7, "Pending ", 2), (9, None, 2)) == [(9, None, None)]
    state.watermark = int(pd.Timestamp(START + dt.timedelta(days=1, hours=1)).timestamp() * 1000)
    state.hasTimedOut = True
    assert list(jobs._status_changes((0,), iter([]), state)) == [] and sorted(state.get[0]) == [7, 9]
    state.hasTimedOut = False
    assert feed((8, "paid", 3), (7, "paid", 3)) == [(7, "Pending ", "paid"), (8, None, "paid")]
