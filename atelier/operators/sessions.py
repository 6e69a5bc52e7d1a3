"""Gap-based sessionization that splits hot keys.

A per-customer window would put every event of a heavy customer (a reseller
account may hold a third of the click-stream) into one task. Events are
instead windowed per (customer, day bucket); what crosses a bucket border —
the previous event's time, the running session count and the start of a
session still open — comes from a per-bucket summary with one row per
customer and day, which is small even for the heaviest customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str = "customer_id", ts: str = "created_at",
               tiebreak: str = "event_id", gap_seconds: int = 1800,
               bucket: str = "day") -> DataFrame:
    """Add ``session_no`` (1-based per key) and ``session_start``.

    An event starts a session when it is the key's first or comes more than
    ``gap_seconds`` after the previous event in (ts, tiebreak) order.
    """
    e = events.withColumn("_b", F.date_trunc(bucket, F.col(ts)))
    w_in = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    w_b = Window.partitionBy(key).orderBy("_b")
    run = Window.unboundedPreceding
    bstats = (e.groupBy(key, "_b").agg(F.max(ts).alias("_bmax"))
              .withColumn("_prev_max", F.lag("_bmax").over(w_b)).drop("_bmax"))
    e = e.join(bstats, [key, "_b"])
    prev = F.coalesce(F.lag(ts).over(w_in), F.col("_prev_max"))
    gap = F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(prev.cast("timestamp"))
    e = e.withColumn("_start", prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
    e = e.withColumn("_starts_in", F.sum(F.col("_start").cast("int")).over(w_in.rowsBetween(run, 0))) \
        .withColumn("_last_start_in", F.last(F.when(F.col("_start"), F.col(ts)), ignorenulls=True)
                    .over(w_in.rowsBetween(run, 0)))
    carry = (e.groupBy(key, "_b")
             .agg(F.sum(F.col("_start").cast("int")).alias("_bstarts"),
                  F.max(F.when(F.col("_start"), F.col(ts))).alias("_blast"))
             .withColumn("_offset", F.coalesce(F.sum("_bstarts").over(w_b.rowsBetween(run, -1)), F.lit(0)))
             .withColumn("_carry", F.last("_blast", ignorenulls=True).over(w_b.rowsBetween(run, -1)))
             .drop("_bstarts", "_blast"))
    out = e.join(carry, [key, "_b"]) \
        .withColumn("session_no", (F.col("_offset") + F.col("_starts_in")).cast("int")) \
        .withColumn("session_start", F.coalesce("_last_start_in", "_carry"))
    return out.drop("_b", "_prev_max", "_start", "_starts_in", "_last_start_in", "_offset", "_carry")
