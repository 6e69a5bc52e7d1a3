"""As-of join: for every row, the latest row of another table up to its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, by: str, at: str, when: str, columns: list[str]) -> DataFrame:
    """``left`` with a struct ``latest``: ``when`` and ``columns`` of the row of ``right`` with
    the same ``by`` and the highest ``when`` at or before ``at``; equal times go to the highest
    values in ``columns``. Null where there is none, or where ``by`` or ``at`` is null.

    Both tables are sorted together by key and day, so a key with very many rows spans many
    tasks. What earlier days left behind is carried over in a summary of one row per key and day.
    """
    found = F.struct(when, *columns)
    events = right.where(F.col(by).isNotNull() & F.col(when).isNotNull()).select(
        by, F.col(when).alias("_at"), F.lit(False).alias("_asks"), found.alias("_event"))
    both = (left.withColumns({"_at": F.col(at), "_asks": F.lit(True)}).unionByName(events, allowMissingColumns=True)
            .withColumn("_day", F.to_date("_at")))
    up_to_now = Window.partitionBy(by, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = both.withColumn("_today", F.max("_event").over(up_to_now)).where("_asks")
    earlier = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (both.where(F.col(by).isNotNull() & F.col("_day").isNotNull()).groupBy(by, "_day")
            .agg(F.max("_event").alias("_last")).select(by, "_day", F.max("_last").over(earlier).alias("_before")))
    return (asked.join(days, [by, "_day"], "left").withColumn("latest", F.coalesce("_today", "_before"))
            .select(*left.columns, "latest"))
