"""Exact quantiles with linear interpolation, computed by a distributed sort.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer; over hundreds of millions of customers that is one task
holding the whole column. Here the values of all requested columns are
stacked into (key, value) rows, numbered in one range-partitioned sort, and
only the two order statistics around each requested position are fetched.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.ranking import global_row_number


def stack_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form (k, v) of numeric columns, nulls dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v"))
                      for c in cols])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list]:
    """{column: [quantile at p for p in probs]} with linear interpolation
    between order statistics (None for a column without values)."""
    long = stack_columns(df, cols)
    numbered = global_row_number(long, [F.col("k"), F.col("v")], "rn")
    bounds = {r["k"]: (r["start"], r["n"]) for r in
              numbered.groupBy("k").agg(F.min("rn").alias("start"),
                                        F.count(F.lit(1)).alias("n")).collect()}
    wanted = set()
    plan = {}
    for c in cols:
        if c not in bounds:
            continue
        start, n = bounds[c]
        for p in probs:
            h = (n - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            plan[(c, p)] = (start + lo, start + hi, h - lo)
            wanted.update((start + lo, start + hi))
    values = {}
    if wanted:
        values = {r["rn"]: r["v"] for r in
                  numbered.where(F.col("rn").isin(sorted(wanted))).select("rn", "v").collect()}
    out = {}
    for c in cols:
        if c not in bounds:
            out[c] = [None] * len(probs)
            continue
        row = []
        for p in probs:
            lo, hi, frac = plan[(c, p)]
            a, b = values[lo], values[hi]
            row.append(a + (b - a) * frac)
        out[c] = row
    return out
