"""Audits, datasets and embeddings against reference SQL, plus split and sample properties."""

import pytest
from pyspark.sql import functions as F

from atelier.plans import datasets, quality, vectors
from tests.oracle import assert_matches, duck

CASES = [
    ("null_audit", quality.run_null_audit, quality.NULL_AUDIT_SQL),
    ("duplicate_key_audit", quality.run_duplicate_key_audit, quality.DUPLICATE_KEY_AUDIT_SQL),
    ("constraint_audit", quality.run_constraint_audit, quality.CONSTRAINT_AUDIT_SQL),
    ("orphan_audit", quality.run_orphan_audit, quality.ORPHAN_AUDIT_SQL),
    ("distinct_profile", quality.run_distinct_profile, quality.DISTINCT_PROFILE_SQL),
    ("top_active_users", quality.run_top_active_users, quality.TOP_ACTIVE_USERS_SQL),
    ("interactions_dataset", datasets.run_interactions_dataset, datasets.INTERACTIONS_DATASET_SQL),
    ("event_features_dataset", datasets.run_event_features_dataset, datasets.EVENT_FEATURES_DATASET_SQL),
    ("embedding_neighbors", vectors.run_embedding_neighbors, vectors.EMBEDDING_NEIGHBORS_SQL),
    ("product_embeddings", vectors.run_product_embeddings, vectors.PRODUCT_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-6, abs_=1e-6)


def test_stratified_split_sizes(spark, odd_dir):
    out = quality.run_stratified_split(spark, odd_dir)
    con = duck(odd_dir)
    sizes = dict(con.execute("SELECT lower(trim(sentiment_label)), count(*) FROM reviews "
                             "WHERE sentiment_label IS NOT NULL GROUP BY 1").fetchall())
    total = sum(sizes.values())
    got = {(r["label"], r["split"]): r["n"] for r in out.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    for label, n in sizes.items():
        train, val = int(0.70 * n), int(0.85 * n)
        assert got.get((label, "train"), 0) == train
        assert got.get((label, "validation"), 0) == val - train
        assert got.get((label, "test"), 0) == n - val
    weights = {r["label"]: r["class_weight"] for r in out.select("label", "class_weight").distinct().collect()}
    assert all(abs(weights[k] - total / (3 * n)) < 1e-12 for k, n in sizes.items())
    assert out.select("review_id").distinct().count() == out.count() == total


def test_uniform_sample_is_exact_and_repeatable(spark, odd_dir):
    a = quality.run_uniform_sample(spark, odd_dir)
    b = quality.run_uniform_sample(spark, odd_dir)
    ids_a = sorted(r[0] for r in a.select("transaction_id").collect())
    assert len(ids_a) == 1000 == len(set(ids_a))
    assert ids_a == sorted(r[0] for r in b.select("transaction_id").collect())
    src = duck(odd_dir).execute("SELECT DISTINCT transaction_id FROM transactions").fetchall()
    assert set(ids_a) <= {r[0] for r in src}


def test_approx_neighbours_recall(spark, data_root):
    base = f"{data_root}/sf0.1"
    exact = vectors.run_embedding_neighbors(spark, base).select("review_id", "other_id")
    approx = vectors.run_approx_embedding_neighbors(spark, base)
    counts = approx.groupBy("review_id").count()
    assert counts.where("count <> 10").count() == 0
    hit = exact.join(approx.select("review_id", "other_id"), ["review_id", "other_id"]).count()
    assert hit / exact.count() >= 0.9
