"""Whitened embeddings against a dense eigendecomposition of small made-up vectors."""

import numpy as np

from atelier.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, vector string"


def test_whitening_matches_a_dense_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    values = (rng.standard_normal((400, 60)) * np.linspace(3, 1, 60) ** 2).astype(np.float32)
    made = [(i, v.tolist(), 1, "x") for i, v in enumerate(values)]
    made += [(900, made[0][1], 1, "x"), (None, made[1][1], 1, "x"), (901, None, 1, "x"), (902, [], 1, "x"),
             (903, [None] * 60, 1, "x"), (904, [float("nan")] * 60, 1, "x"), (905, [float("-inf")] + [0.0] * 59, 1, "x"),
             (906, [1.0, 2.0], 1, "x")]
    found = whiten(spark.createDataFrame(made, SCHEMA).repartition(5)).toPandas()
    x = np.floor(values.astype(float) * 64).astype(np.int64) + 1_000_000
    e, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    e, vectors = e[::-1], vectors[:, ::-1]
    assert len(found) == 402 * 16 and found.vec_id.isna().sum() == 16
    assert set(found.n) == {400} and found.identity_error.max() < 1e-9
    table = found[found.vec_id < 400].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    right = (x - x.mean(0)) @ vectors[:, :16] / np.sqrt(e[:16])
    assert np.allclose(table * np.sign((table * right).sum(0)), right, atol=1e-8)
    first = found[found.component == 1].set_index("vec_id")
    assert [first.deviation[i] for i in range(5)] == [int(((400 * r - x.sum(0)) ** 2).sum()) for r in x[:5]]
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, e[:16] / e.sum())


def test_flat_and_empty_tables(spark):
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, "x") for i in range(3)], SCHEMA)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in same)
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0], 1, "x") for i in range(3)], SCHEMA)).collect()
    assert {r.component for r in line if r.whitened is not None} == {1}
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.linspace(70, 40, 300)
    found, vectors = leading_eigenvectors(lambda q: turn @ (values[:, None] * (turn.T @ q)), 300, 16)
    assert np.allclose(found, values[:16]) and np.allclose(np.abs(turn[:, :16].T @ vectors), np.eye(16), atol=1e-9)
