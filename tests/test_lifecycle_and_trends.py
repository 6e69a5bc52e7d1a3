"""Attribution, cohorts, returns, baskets, elasticity, seasonality, stock and opinion trends."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from atelier.operators.asof import latest_before
from atelier.plans import lifecycle


def test_latest_before_carries_over_days_and_breaks_ties(spark):
    day = dt.datetime(2024, 3, 1, 12)
    asks = [(1, "a", day), (2, "a", day + dt.timedelta(days=9)), (3, "b", day), (4, None, day), (5, "a", None),
            (6, "a", day - dt.timedelta(days=1))]
    events = [("a", day, 7), ("a", day, 8), ("a", day + dt.timedelta(seconds=1), 9), ("b", day + dt.timedelta(seconds=1), 1),
              (None, day, 5), ("a", None, 99)]
    found = latest_before(spark.createDataFrame(asks, "id int, who string, at timestamp_ntz"),
                          spark.createDataFrame(events, "who string, seen timestamp_ntz, n int"), "who", "at", "seen", ["n"])
    assert {r.id: r.latest and r.latest.n for r in found.collect()} == {1: 8, 2: 9, 3: None, 4: None, 5: None, 6: None}


def test_campaign_revenue_keeps_every_order(spark, odd_dir, tmp_path):
    lifecycle.run_campaign_attribution(spark, odd_dir, str(tmp_path))
    total = spark.read.parquet(f"{tmp_path}/campaign_revenue").selectExpr("sum(orders) n", "sum(revenue) r").first()
    expected = spark.read.parquet(f"{odd_dir}/shop_orders.parquet").selectExpr("count(*) n", "sum(total_amount) r").first()
    assert (total.n, total.r) == (expected.n, expected.r)


def test_basket_rules_of_every_size(spark):
    baskets = [["a", "b", "c"]] * 3 + [["a", "b"]] * 2 + [["a"]] * 2 + [["c", "d"]] + [[]]
    lines = [(n, f" {i} ") for n, items in enumerate(baskets) for i in items * 2]
    held = Counter(s for b in baskets for k in range(1, 4) for s in combinations(sorted(b), k))
    expected = {}
    for items, n in held.items():
        for last in items if n >= 3 and len(items) > 1 else ():
            rest = tuple(i for i in items if i != last)
            confidence = n / held[rest]
            expected[",".join(i.rjust(10, "0") for i in rest), last.rjust(10, "0")] = (
                n, round(confidence, 9), round(confidence / (held[(last,)] / 8), 9))
    rules = lifecycle.basket_rules(spark.createDataFrame(lines, "order_id long, article_id string"), 3).collect()
    assert {(r.antecedent, r.consequent): (r.orders, round(r.confidence, 9), round(r.lift, 9)) for r in rules} == expected
