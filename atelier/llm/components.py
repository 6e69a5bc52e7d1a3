"""Connected components of a large graph by alternating star contractions.

Each round replaces links by links to the smallest neighbour, first for larger
neighbours, then for smaller ones, until every node points at the smallest node
of its component. Both steps are a partial minimum per node and a join; every
round is written to the shared folder, so the plan stays short and lost
executors cost only their own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.storage import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if large:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) between whole numbers to (node, root): every linked node
    except the roots themselves, with the smallest node it can reach."""
    current = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    state = None
    while True:
        current = saved(_star(_star(current, large=True), large=False), "links")
        # The links no longer change exactly when these sums no longer change.
        new = current.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")),
                          F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
