"""Distributed operators against brute force on small hand-made frames with edge rows."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.functions.ids import canonical_article_id
from atelier.functions.pricing import shop_price
from atelier.operators.knn import exact_top_k
from atelier.operators.quantiles import exact_quantiles
from atelier.operators.ranking import exact_ntile, global_row_number, top_n_per_group
from atelier.operators.series import gap_fill
from atelier.operators.sessions import sessionize


def _ntile(n, groups):
    """SQL ntile: sizes differ by at most one, larger groups first."""
    q, r = divmod(n, groups)
    out = []
    for g in range(groups):
        out += [g + 1] * (q + (1 if g < r else 0))
    return out


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 13])
def test_exact_ntile_matches_sql_rule(spark, n):
    rnd = random.Random(n)
    rows = [(f"c{i:03d}", rnd.randint(0, 3)) for i in range(n)]  # many ties on the value
    df = spark.createDataFrame(rows, "customer_id string, v int")
    got = {r["customer_id"]: r["g"] for r in exact_ntile(df, [F.col("v"), F.col("customer_id")], 4, "g").collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {cid: g for (cid, _), g in zip(order, _ntile(n, 4))}


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 257).select((F.col("id") % 17).alias("k"), F.col("id"))
    out = global_row_number(df.repartition(5), [F.col("k"), F.col("id")], "rn", total_col="n").collect()
    assert sorted(r["rn"] for r in out) == list(range(1, 258))
    assert {r["n"] for r in out} == {257}
    expected = sorted(((r["k"], r["id"]) for r in out))
    assert [(r["k"], r["id"]) for r in sorted(out, key=lambda r: r["rn"])] == expected


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = np.random.default_rng(3)
    a = rnd.normal(size=101)
    b = rnd.integers(0, 5, size=101).astype(float)
    rows = [(float(x), float(y) if i % 10 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0, 0.01, 0.2, 0.5, 0.75, 0.99, 1]
    got = exact_quantiles(df, ["a", "b"], probs)
    bb = np.array([y for _, y in rows if y is not None])
    assert np.allclose(got["a"], np.percentile(a, [p * 100 for p in probs]))
    assert np.allclose(got["b"], np.percentile(bb, [p * 100 for p in probs]))


def test_sessions_cross_midnight_and_respect_the_gap(spark):
    t0 = dt.datetime(2024, 7, 1, 23, 50)
    rows = [(1, "a", t0), (2, "a", t0 + dt.timedelta(minutes=20)),           # crosses midnight, same session
            (3, "a", t0 + dt.timedelta(minutes=50)),                          # exactly 30 min later: same
            (4, "a", t0 + dt.timedelta(minutes=81)),                          # 31 min later: new session
            (5, "a", t0 + dt.timedelta(minutes=81)),                          # same time, next id: same
            (6, "b", t0 + dt.timedelta(days=3)), (7, "a", t0 + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, "event_id long, customer_id string, created_at timestamp_ntz")
    got = {r["event_id"]: (r["session_no"], r["session_start"]) for r in sessionize(df).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 7)] == [1, 1, 1, 2, 2, 3] and got[6][0] == 1
    assert got[3][1] == t0 and got[5][1] == t0 + dt.timedelta(minutes=81)


def test_gap_fill_edge_series(spark):
    d = dt.date(2024, 1, 1)
    rows = [("a", d, 2, None), ("a", d + dt.timedelta(days=3), 1, None),        # price never known -> 0
            ("b", d, 1, None), ("b", d + dt.timedelta(days=2), 1, 5.0),         # backward fill from the end
            ("c", d, 4, 2.0)]                                                    # one day
    df = spark.createDataFrame(rows, "article_id string, date date, sales long, price_obs double")
    got = {(r["article_id"], r["date"]): (r["sales"], r["price"]) for r in gap_fill(df).collect()}
    assert len(got) == 4 + 3 + 1
    assert got[("a", d + dt.timedelta(days=1))] == (0, 0.0)
    assert got[("b", d)] == (1, 5.0) and got[("b", d + dt.timedelta(days=1))] == (0, 5.0)
    assert got[("c", d)] == (4, 2.0)


def test_top_n_per_group_breaks_ties_by_order(spark):
    rows = [("x", 3, "b"), ("x", 3, "a"), ("x", 1, "c"), ("y", 2, "z")]
    df = spark.createDataFrame(rows, "g string, v int, id string")
    got = [(r["g"], r["rank"], r["id"]) for r in
           top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 2).orderBy("g", "rank").collect()]
    assert got == [("x", 1, "a"), ("x", 2, "b"), ("y", 1, "z")]


def test_exact_top_k_matches_numpy(spark):
    rnd = np.random.default_rng(9)
    vecs = rnd.normal(size=(30, 5))
    vecs[7] = vecs[3]                                                         # a duplicate direction
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, v array<double>")
    got = {(r["id"], r["rank"]): r["other_id"] for r in exact_top_k(df, "id", "v", 4, block_rows=8).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i in range(30):
        order = [j for j in sorted(range(30), key=lambda j: (-round(sims[i, j], 12), j)) if j != i][:4]
        assert [got[(i, r)] for r in range(1, 5)] == order


def test_id_repair_and_shop_price_boundaries(spark):
    rows = [("0123456789", Decimal("0.04")), ("123456789 ", Decimal("0.0345")), (" 42", Decimal("0")),
            ("01234567890", Decimal("100")), (None, None)]
    df = spark.createDataFrame(rows, "article_id string, price decimal(10,4)")
    got = [(r[0], None if r[1] is None else float(r[1])) for r in
           df.select(canonical_article_id("article_id"), shop_price("price")).collect()]
    assert got == [("0123456789", 3990.0), ("0123456789", 3490.0), ("0000000042", 0.0),
                   ("01234567890", 100.0), (None, None)]
    assert math.isclose(got[1][1], 990 + 2500)
