"""Whitened embeddings: the leading principal components, each scaled to unit variance.

Entries are first put on a fixed grid, whole numbers floor(64 * entry) + 1,000,000,
so counts, sums and deviations are exact. The covariance is never built. Its leading
eigenvectors come from subspace iteration: every pass over the vectors multiplies a
narrow block Q by the centred XᵀX, and a Chebyshev recurrence over a few passes damps
everything below the block's own spectrum. QR and a Rayleigh-Ritz step then give
eigenvalue estimates; this goes on until their residuals certify them.

A pass reads the stored distinct vectors once. Each task returns one small matrix,
and a few tasks add these up, so nothing that grows with the table reaches the driver.

Defined cases: rows whose vector is null, or holds null, infinite, not-a-number or
entries beyond MAX_ENTRY, are left out, and so are vectors of any but the most common
length; repeated rows each get their result, but count once in the fit; a direction
without variance has a null whitened value; a deviation beyond the range of a long is
null; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.storage import read_table, saved

COMPONENTS = 16
GUARD_VECTORS = 32
SCALE, SHIFT = 64, 1_000_000
MAX_ENTRY = 1 << 24
MAX_GROWTH = 1e8
MAX_FILTERS = 200
ADDING_TASKS = 4
BLOCK_CELLS = 1 << 20


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and the whole-number vector of every usable row."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) <= MAX_ENTRY, F.lit(False)))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("int") + SHIFT)
    return embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", grid.alias("vector"))


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of limited size."""
    width = len(column[0]) if len(column) else 1
    step = max(1, BLOCK_CELLS // max(1, width))
    for at in range(0, len(column), step):
        part = column.slice(at, step)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1).astype(np.int64)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of part(block) over all blocks of vectors, flattened."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch.column(0)):
                new = part(block)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()])], ["part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(p.as_py(), kind) for batch in batches for p in batch.column(0))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    parts = vectors.select("vector").mapInArrow(partial, "part binary").repartition(ADDING_TASKS).mapInArrow(add, "part binary")
    return sum(np.frombuffer(r.part, kind) for r in parts.collect())


@dataclass
class Whitening:
    """What a fit found: counts and sums on the grid, eigenvectors as columns."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def projection(self) -> np.ndarray:
        """Maps centred vectors to whitened ones; columns without variance are not numbers."""
        flat = self.values <= 1e-12 * max(self.values[0], 1e-300)
        return self.vectors / np.sqrt(np.where(flat, np.nan, self.values))


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                         guard: int = GUARD_VECTORS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, known only
    by its products with narrow blocks, and their eigenvectors."""
    width = min(size, count + guard)
    q = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    best = np.inf
    for _ in range(MAX_FILTERS):
        y = times(q)
        small = q.T @ y
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, y = q @ turn, y @ turn
        worst = np.abs(y - q * values)[:, :count].max(initial=0)
        # Certified at the precision of the sums, or as near to it as they allow.
        if worst <= 1e-14 * values[0] or width == size or (worst <= 1e-11 * values[0] and worst > best / 2):
            q = q * np.where(np.take_along_axis(q, np.abs(q).argmax(0)[None], 0) < 0, -1, 1)
            return values[:count], q[:, :count]
        best = min(best, worst)
        cut = max(values[-1], 1e-12 * values[0])
        degree = max(1, min(20, int(np.arccosh(MAX_GROWTH) / np.arccosh(max(2 * values[0] / cut - 1, 1 + 1e-9)))))
        before, now = q, y * (2 / cut) - q
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) * (2 / cut) - now) - before
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise ArithmeticError(f"no certified eigenvectors after {MAX_FILTERS} filters")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the given whole-number vectors, all of one length."""
    head = vectors.select(F.size("vector").alias("size")).first()
    if head is None or not head["size"]:
        return None
    moments = _added(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)]), np.int64)
    n, sums = int(moments[0]), moments[1:]

    def times(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = (x * n - sums) / n
            return centred.T @ (centred @ q)
        return _added(vectors, product, np.float64).reshape(q.shape) / n

    variance = _added(vectors, lambda x: (((x * n - sums) / n) ** 2).sum(0), np.float64).sum() / n
    values, columns = leading_eigenvectors(times, len(sums), min(components, len(sums)))
    fit = Whitening(n, sums, columns, np.maximum(values, 0), float(variance))
    used = fit.projection()
    used = used[:, np.isfinite(used).all(0)]
    if used.shape[1]:
        def covariance(x: np.ndarray) -> np.ndarray:
            white = ((x * n - sums) / n) @ used
            return white.T @ white
        found = _added(vectors, covariance, np.float64).reshape(used.shape[1], -1) / n
        fit.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return fit


def _deviations(scaled: np.ndarray) -> pa.Array:
    """Exact sums of squares; null beyond the range of a long."""
    if (scaled.astype(float) ** 2).sum(1).max(initial=0) < 2.0**62:
        return pa.array((scaled**2).sum(1))
    exact = [sum(int(v) ** 2 for v in row) for row in scaled]
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row and component: the whitened value, the component's share
    of all variance, the vector's exact deviation from the mean, and the fit's error."""
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = on_grid(embeddings).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    distinct = saved(rows.select("vector").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    fit = fit_whitening(distinct.where(F.size("vector") == common["size"]), components) if common else None
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    project, k = fit.projection(), len(fit.values)
    share = fit.values / fit.total_variance if fit.total_variance else np.zeros(k)
    names = [field.split()[0] for field in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in _blocks(batch.column(1)):
                scaled = x * fit.n - fit.sums
                ids = batch.column(0).slice(at, len(x))
                at += len(x)
                each = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_arrays([
                    ids.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fit.n)), _deviations(scaled).take(each),
                    pa.array((scaled / fit.n @ project).ravel(), from_pandas=True),
                    pa.array(np.tile(share, len(x))), pa.array(np.full(len(each), fit.identity_error))], names)

    return rows.where(F.size("vector") == common["size"]).mapInArrow(apply, schema)


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return whiten(read_table(spark, folder, "embeddings"))
