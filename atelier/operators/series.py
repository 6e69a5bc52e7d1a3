"""Daily series helpers: observed daily aggregates, gap filling and indexing.

Every series is reduced to one row per (entity, day) by a partial aggregate
before any window runs, so a window partition holds at most one row per
calendar day of one entity, however many sales the entity has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observed_daily(tx: DataFrame, key: str = "article_id", date: str = "t_dat") -> DataFrame:
    """(key, date, sales = rows, revenue = sum of price, price = mean of non-null price)."""
    return (tx.groupBy(key, F.col(date).alias("date"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.sum("price").alias("revenue_obs"),
                 F.avg(F.col("price").cast("double")).alias("price_obs")))


def gap_fill(daily: DataFrame, key: str = "article_id", indexed: bool = False) -> DataFrame:
    """Every day from each key's first to last observed day; sales 0 on missing days;
    price carried forward, then backward, else 0; revenue = sales * price. With
    ``indexed`` also ``idx`` and ``n`` as of ``index_series``.

    Each observed day expands to itself plus the empty days before the next observed
    day (``lead``), which have its price. All windows run over the observed days, so
    the full series, which may be many times longer, is never sorted.
    """
    w = Window.partitionBy(key).orderBy("date")
    # Both fills are running frames (a frame ending at an unbounded following row
    # is re-evaluated for every row); the backward fill runs over reversed order.
    w_rev = Window.partitionBy(key).orderBy(F.col("date").desc())
    fwd = F.last("price_obs", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.last("price_obs", ignorenulls=True).over(w_rev.rowsBetween(Window.unboundedPreceding, 0))
    observed = daily.select(key, "sales", F.col("date").alias("_obs"), F.lead("date").over(w).alias("_next"),
                            F.coalesce(fwd, bwd, F.lit(0.0)).alias("price"),
                            F.first("date").over(w).alias("_first"), F.first("date").over(w_rev).alias("_last"))
    span = F.sequence(F.col("_obs"), F.coalesce(F.date_sub("_next", 1), F.col("_obs")))
    days = observed.select("*", F.explode(span).alias("date")) \
        .withColumn("sales", F.when(F.col("date") == F.col("_obs"), F.col("sales")).otherwise(0).cast("bigint"))
    place = [(F.datediff("date", "_first") + 1).alias("idx"), (F.datediff("_last", "_first") + 1).cast("bigint").alias("n")]
    return days.select(key, "date", "sales", "price", (F.col("sales") * F.col("price")).alias("revenue"),
                       *place if indexed else [])


def index_series(df: DataFrame, key: str = "article_id", order: str = "date",
                 descending: bool = False) -> DataFrame:
    """Attach ``idx`` (1-based position in the key's series) and ``n`` (series length)."""
    o = F.col(order).desc() if descending else F.col(order)
    return df.withColumn("idx", F.row_number().over(Window.partitionBy(key).orderBy(o))) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key)))
