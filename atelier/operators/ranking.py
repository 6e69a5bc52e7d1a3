"""Ranking at scale.

``top_n_per_group`` relies on Spark's window group limit: a ``row_number() <=
n`` filter is planned as a partial limit before the shuffle and a final one
after it, so a group holding a third of all rows ships only ``n`` rows per map
task.

``global_row_number`` numbers rows in a total order without an unpartitioned
window (which would sort everything in one task): the data is range
partitioned and sorted, checkpointed so every later read sees the same
partitions, and each row's number is its partition's offset plus its position
inside the partition. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import ensure_checkpoint_dir


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; number them 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      total_col: str | None = None) -> DataFrame:
    """Attach a 1-based row number in the total order ``order`` (ties must be broken).

    With ``total_col`` the row count of the whole frame is attached as well.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    if not offsets:
        out = ordered.withColumn(name, F.lit(None).cast("long"))
        return out.withColumn(total_col, F.lit(0).cast("long")) if total_col else out
    # One row per partition: a bounded broadcast.
    off_df = spark.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = (tagged.join(F.broadcast(off_df), "_pid")
           .withColumn(name, F.col("_off") + local + 1)
           .drop("_pid", "_pos", "_off"))
    if total_col:
        out = out.withColumn(total_col, F.lit(running).cast("long"))
    return out


def equal_groups_from_rank(rank: Column, total: Column, groups: int) -> Column:
    """Group 1..``groups`` of a 1-based rank among ``total`` rows, sizes differing by
    at most one and larger groups first (the SQL ``ntile`` rule)."""
    q = F.floor(total / groups)
    r = total - q * groups
    i = rank - 1
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1)) + 1) \
        .otherwise(r + F.floor((i - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def exact_ntile(df: DataFrame, order: list[Column], groups: int, name: str) -> DataFrame:
    """Scalable ``ntile(groups) over (order by ...)``."""
    numbered = global_row_number(df, order, "_rn", total_col="_total")
    return (numbered
            .withColumn(name, equal_groups_from_rank(F.col("_rn"), F.col("_total"), groups))
            .drop("_rn", "_total"))


def exact_ntiles(df: DataFrame, key: str, measures: dict[str, str], groups: int) -> DataFrame:
    """Several ``ntile(groups) over (order by measure, key)`` columns from one sort.

    The measures are stacked as (name, exact decimal value, key) rows, numbered in
    a single range-partitioned sort, and each name's numbers are shifted by the
    name's first row number before the groups are cut; the tiles are then
    pivoted back per key.
    """
    parts = F.array(*[F.struct(F.lit(name).alias("_k"), F.col(col).cast("decimal(38,6)").alias("_v"))
                      for name, col in measures.items()])
    stacked = df.select(key, F.inline(parts))
    numbered = global_row_number(stacked, [F.col("_k"), F.col("_v"), F.col(key)], "_rn")
    bounds = {r["_k"]: (r["_s"], r["_n"]) for r in
              numbered.groupBy("_k").agg(F.min("_rn").alias("_s"), F.count(F.lit(1)).alias("_n")).collect()}
    tile = None
    for name in measures:
        start, n = bounds.get(name, (1, 0))
        t = equal_groups_from_rank(F.col("_rn") - start + 1, F.lit(n), groups)
        tile = F.when(F.col("_k") == name, t) if tile is None else tile.when(F.col("_k") == name, t)
    tiles = numbered.withColumn("_t", tile).groupBy(key).agg(
        *[F.max(F.when(F.col("_k") == name, F.col("_t"))).alias(name) for name in measures])
    return df.join(tiles, key)
