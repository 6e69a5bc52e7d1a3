"""Nearest neighbours of sets and vectors against direct computation on made-up data."""

import numpy as np
import pytest

from atelier.operators import knn
from atelier.plans import recommend


@pytest.mark.parametrize("tile", [3, 4096])
def test_set_neighbours_match_plain_sets(spark, monkeypatch, tile):
    monkeypatch.setattr(knn, "TILE_MEMBERS", tile)
    rng = np.random.default_rng(2)
    sets = {i: sorted(set(rng.integers(0, 10**9 if i % 9 == 0 else 40, rng.integers(1, 12)).tolist())) for i in range(90)}
    frame = spark.createDataFrame(list(sets.items()), "id long, members array<long>")
    found = {}
    for r in knn.exact_top_k(frame, "id", "members", 5, block_rows=32, binary=True).collect():
        found.setdefault(r.id, {})[r.rank] = (r.other_id, r.common)
    for i, own in sets.items():
        both = {j: len(set(own) & set(other)) for j, other in sets.items() if j != i}
        best = sorted((-c / np.sqrt(len(own) * len(sets[j])), j) for j, c in both.items() if c)[:5]
        assert [found.get(i, {})[n + 1] for n in range(len(best))] == [(j, both[j]) for _, j in best]


@pytest.mark.parametrize("groups", [0, 300])
def test_approximate_neighbours_are_mostly_the_true_ones(spark, groups):
    """20,000 vectors, either without any structure or around 300 centres."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((20_000, 24))
    if groups:
        vectors += 3 * rng.standard_normal((groups, 24))[rng.integers(0, groups, len(vectors))]
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "id long, v array<float>").repartition(8)
    found = knn.approx_top_k(frame, "id", "v", 10).toPandas()
    assert found.groupby("id").size().eq(10).all() and found.id.nunique() == len(unit)
    near = {(i, j) for i, j in zip(found.id, found.other_id)}
    hits = 0
    for i in range(0, len(unit), 40):
        sims = unit @ unit[i]
        sims[i] = -2
        hits += sum((i, int(j)) in near for j in np.argsort(-sims)[:10])
    assert hits >= 0.9 * 10 * len(unit) / 40


def test_few_vectors_and_none(spark):
    one = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "id long, v array<float>")
    assert {(r.id, r.rank) for r in knn.approx_top_k(one, "id", "v", 5).collect()} == {(i, r) for i in (1, 2, 3) for r in (1, 2)}
    assert knn.approx_top_k(one.limit(0), "id", "v", 5).count() == 0


def test_rows_travel_to_few_blocks():
    """Twice the blocks would mean twice the rows to send."""
    assert knn.block_count(0, 0, 4096) == 1
    assert knn.block_count(20_000, 640_000, 4096) == 5
    assert knn.block_count(700_000, 700_000 * 32, 4096) == 12


def test_sets_with_most_common_members_come_first(spark):
    """A large set shares most members with all others, though its cosine with them is low."""
    sets = {1: [1, 2, 3], 2: [1, 2], 3: [3], 4: list(range(1, 200)), 5: [500]}
    frame = spark.createDataFrame(list(sets.items()), "id long, members array<long>")
    found = {(r.id, r.rank): (r.other_id, r.common)
             for r in knn.exact_top_k(frame, "id", "members", 2, binary=True, by_common=True).collect()}
    assert found == {(1, 1): (4, 3), (1, 2): (2, 2), (2, 1): (1, 2), (2, 2): (4, 2), (3, 1): (1, 1), (3, 2): (4, 1),
                     (4, 1): (1, 3), (4, 2): (2, 2)}


def test_offers_are_summed_and_owned_articles_left_out(spark):
    offers = spark.createDataFrame([(1, [10, 11, 12], [None, 0.5, 0.25]), (1, [11, 12, 10], [None, 0.5, 2.0]), (2, [11], [1.0])],
                                   "_u long, _cs array<long>, _ss array<double>")
    assert sorted(tuple(r) for r in recommend.unseen_scores(offers).collect()) == [(1, 12, 0.75), (2, 11, 1.0)]
    plan = recommend.unseen_scores(offers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_rows_meet_each_block_once(spark):
    """A row sent as a query and again as a candidate would travel twice as far."""
    frame = spark.range(640).selectExpr("id", "array(cast(id as double), 1.0D) AS v")
    sent = knn.exact_top_k(frame, "id", "v", 3, block_rows=64)._jdf.queryExecution().optimizedPlan().toString()
    assert sent.count("Generate explode") == 1 and "Union" not in sent
    some = knn.exact_top_k(frame, "id", "v", 3, block_rows=64, queries=frame.where("id < 20"))
    whole = {(r.id, r.rank): r.other_id for r in knn.exact_top_k(frame, "id", "v", 3, block_rows=64).collect()}
    assert len(whole) == 3 * 640 and all(whole[r.id, r.rank] == r.other_id for r in some.collect())
