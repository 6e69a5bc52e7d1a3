"""The similarity join against a comparison of all pairs of small made-up texts."""

import random

import pytest

from atelier.llm.components import components
from atelier.llm.jaccard_join import set_links, similar_documents
from atelier.llm.storage import saved

SCHEMA = "doc_id long, text string, region long, number string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in random.Random(seed).choices(range(400), k=n)]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng, texts = random.Random(1), []
    for family in range(6):
        base = words(family, 30 + 40 * family)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 4 + family)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    shared = words(77, 60)
    texts += [" ".join(shared + words(100 + i, 8 + 5 * i)) for i in range(12)]
    texts += [texts[3], texts[3].upper() + " \n", "", None, " \t", "one", "ONE", "one two", "one two three four", "a b c d e"]
    rng.shuffle(texts)
    return [(None if i % 17 == 5 else i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[9])]


def expected(docs):
    sets = []
    for _, text in docs:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(docs, group) if h == g and d is not None), default=None) for g in group}
    return [(d, len(s), least[g]) for (d, _), s, g in zip(docs, sets, group)]


@pytest.mark.parametrize("region_sets", [1000, 5])
def test_links_match_all_pairs(spark, region_sets):
    docs = made_up_texts()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA).repartition(4)
    found = [tuple(r) for r in similar_documents(frame, region_sets).collect()]
    assert sorted(found, key=repr) == sorted(expected(docs), key=repr)


def test_a_region_spread_over_partitions_is_joined_as_one(spark):
    """Joins planned by sorting and run as broadcasts leave rows where they were read."""
    rows = [(i % 3, i, [1000 * (i % 3) + s for s in range(40)] + [-i - 1]) for i in range(120)]
    members = saved(spark.createDataFrame(rows, "region long, number long, shingles array<long>")
                    .selectExpr("region", "region AS set", "number", "shingles").repartition(8), "test-members")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "2KB", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.files.openCostInBytes": "128MB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        roots = {r.node: r.root for r in components(set_links(members)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert roots == {i: i % 3 for i in range(3, 120)}


def test_empty_tables(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert similar_documents(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).collect() == [(1, 0, 1)]
