"""Nearest neighbours by cosine similarity over dense vectors.

``exact_top_k`` compares every vector with every other one, block against
block: the rows are hashed into blocks, each pair of blocks becomes one group, and
a grouped pandas function multiplies the two normalised blocks with numpy, some rows
at a time, and keeps the best ``k`` of each row of either block.
Every row travels once per block, so blocks are as large as a task can hold. A final
partial-then-final window limit merges the per-block winners. Work is
quadratic by nature; the approximate variant is the one to use on very
large tables.

``approx_top_k`` divides the vectors into cells around centres and compares each
vector with the cells whose centres are nearest to it. Centres are learned from a
bounded sample, on which the number of cells to search is measured as well: as many as
it takes to find the wanted share of the true neighbours. Every row is indexed.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators.ranking import top_n_per_group

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Members of sets that a matrix product counts, at most, and pairs compared at a time.
TILE_MEMBERS, TILE_CELLS = 4096, 1 << 22
#: Size of a block of vectors or sets, and blocks that keep a cluster busy.
BLOCK_ROWS, BLOCK_BYTES, BUSY_BLOCKS = 1 << 16, 1 << 26, 12
#: Vectors from which cells are learned, and how many of them try the search.
SAMPLE_ROWS, TRIED_QUERIES = 20_000, 500
MAX_CELLS, LEARNING_STEPS = 1024, 8
TARGET_RECALL = 0.95


def _schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("id", id_type), T.StructField("other_id", id_type),
                         T.StructField("similarity", T.DoubleType()), T.StructField("common", T.DoubleType())])


class _Sets:
    """Counts of common members with a block of sets. Members found in many of the sets are
    counted by a matrix product; every other one adds to the few sets that hold it."""

    def __init__(self, sets: pd.Series):
        self.n = len(sets)
        flat = np.concatenate([np.asarray(m, dtype=np.int64) for m in sets])
        order = np.argsort(flat, kind="stable")
        self.holders = np.repeat(np.arange(self.n), sets.map(len))[order]
        self.ids, self.start, self.size = np.unique(flat[order], return_index=True, return_counts=True)
        common = np.argsort(-self.size, kind="stable")[: max(1, min(TILE_MEMBERS, 4 * TILE_CELLS // self.n))]
        common = common[self.size[common] > self.n / 64]
        self.column = np.full(len(self.ids), -1)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), self.n), np.float32)
        for i, c in enumerate(common):
            self.dense[i, self.holders[self.start[c] : self.start[c] + self.size[c]]] = 1

    def common_counts(self, sets: pd.Series, room: np.ndarray) -> np.ndarray:
        members = np.concatenate([np.asarray(m, dtype=np.int64) for m in sets])
        rows = np.repeat(np.arange(len(sets)), sets.map(len))
        at = np.searchsorted(self.ids, members)
        known = at < len(self.ids)
        known[known] = self.ids[at[known]] == members[known]
        at, rows = at[known], rows[known]
        column = self.column[at]
        held = np.zeros((len(sets), len(self.dense)), np.float32)
        held[rows[column >= 0], column[column >= 0]] = 1
        counts = np.matmul(held, self.dense, out=room[: len(sets)])
        at, rows = at[column < 0], rows[column < 0]
        size, flat = self.size[at], counts.reshape(-1)
        ends = np.cumsum(size)
        # A few million pairs at a time.
        cuts = np.searchsorted(ends, np.arange(TILE_CELLS, ends[-1] if len(ends) else 0, TILE_CELLS))
        for low, high in zip([0, *cuts], [*cuts, len(at)]):
            n = size[low:high]
            first = np.cumsum(n) - n
            holder = np.arange(n.sum()) + np.repeat(self.start[at[low:high]] - first, n)
            np.add.at(flat, self.holders[holder] + np.repeat(rows[low:high] * self.n, n), np.float32(1))
        return counts


def block_count(rows: int, values: int, tile_rows: int, busy: int | None = None) -> int:
    """Blocks to cut ``rows`` rows of so many numbers in all into; none is smaller than a tile.
    There are ``busy`` blocks at least where there are rows enough, by default ``BUSY_BLOCKS``."""
    needed = max(busy or BUSY_BLOCKS, math.ceil(rows / BLOCK_ROWS), math.ceil(8 * values / BLOCK_BYTES))
    return max(1, min(math.ceil(rows / tile_rows), needed))


def _may_be_best(rough: np.ndarray, k: int, slack: float, lowest: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all scores from ``lowest`` on that may be among the ``k`` highest of their row. The
    ``k``-th highest of the maxima of separate columns is never above the ``k``-th highest score."""
    n = rough.shape[1]
    if n <= k:
        return np.nonzero(rough >= lowest)
    deep = max(1, min(32, n // (4 * k)))
    highest = rough[:, : n // deep * deep].reshape(len(rough), deep, -1).max(1)
    least = np.partition(highest, -k, axis=1)[:, -k]
    least = np.maximum(least - slack, lowest)
    return np.divmod(np.flatnonzero(rough >= least[:, None]), n)


def _block_top_k(k: int, binary: bool = False, by_common: bool = False):
    """Per query row of the block (role 0), its best ``k`` corpus rows (role 1), ties by id. Where
    blocks meet only once (role 2), the rows of each are searched for in the other. With ``binary`` each
    row is a set of member ids, only pairs with common members count, and the similarity is
    |A ∩ B| / sqrt(|A| * |B|) computed in exactly that form; with ``by_common`` the best are
    those with most common members.

    Some queries at a time are compared with the whole corpus block in single precision; only
    pairs that may be among the best get an exact score."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        if (pdf["_role"] < 2).all():
            return best(pdf[pdf["_role"] == 0], pdf[pdf["_role"] == 1])
        if pdf["_qb"].iat[0] == pdf["_cb"].iat[0]:
            return best(pdf, pdf)
        one, other = (pdf[pdf["_b"] == pdf[side]] for side in ("_qb", "_cb"))
        return pd.concat([best(one, other), best(other, one)], ignore_index=True)

    def best(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        c = c.sort_values("_id", kind="stable")
        if q.empty or c.empty:
            return pd.DataFrame({"id": [], "other_id": [], "similarity": [], "common": []})
        qid, cid = q["_id"].to_numpy(), c["_id"].to_numpy()
        own = pd.Index(cid).get_indexer_for(qid) if c["_id"].is_unique else None
        if binary:
            sets, sizes = _Sets(c["_v"]), c["_v"].map(len).to_numpy()
            weight = (1 / np.sqrt(np.maximum(sizes, 1))).astype(np.float32)
            slack, lowest = 1e-6 * np.sqrt(q["_v"].map(len).max()), np.finfo(np.float32).tiny
        else:
            qv, cv = (_unit(np.vstack(side["_v"].to_numpy()).astype(np.float64), np.float64) for side in (q, c))
            narrow = np.ascontiguousarray(cv.T, dtype=np.float32)
            slack, lowest = 1.2e-7 * (cv.shape[1] + 3), np.finfo(np.float32).min
        tile, found = min(len(q), max(1, TILE_CELLS // len(c))), []
        # Memory is used again for every tile; fresh pages would cost more than the comparison.
        counted, room = np.empty((2, tile, len(c)), np.float32)
        for at in range(0, len(q), tile):
            if binary:
                part = q["_v"].iloc[at : at + tile]
                common = sets.common_counts(part, counted)
            else:
                rough = np.matmul(qv[at : at + tile].astype(np.float32), narrow, out=room[: len(q) - at])
            scores, never = (common, 0) if binary else (rough, -np.inf)
            if own is None:
                scores[qid[at : at + tile, None] == cid[None, :]] = never
            else:
                mine = np.flatnonzero(own[at : at + tile] >= 0)
                scores[mine, own[at : at + tile][mine]] = never
            if binary:
                rough = common if by_common else np.multiply(common, weight, out=room[: len(common)])
            row, col = _may_be_best(rough, k, slack, lowest)
            if binary:
                both = common[row, col].astype(np.float64)
                sims = both / np.sqrt(part.map(len).to_numpy()[row] * sizes[col])
            else:
                both, sims = None, np.einsum("ij,ij->i", qv[at + row], cv[col])
            order = np.lexsort((col, -(both if by_common else sims), row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row[order]) < k]
            found.append(pd.DataFrame({"id": qid[at + row[order]], "other_id": cid[col[order]], "similarity": sims[order],
                                       "common": both[order] if binary else None}))
        return pd.concat(found, ignore_index=True)
    return fn


def exact_top_k(df: DataFrame, id_col: str, vec_col: str, k: int = 10, block_rows: int = 4096,
                queries: DataFrame | None = None, binary: bool = False, by_common: bool = False) -> DataFrame:
    """(id, rank, other_id, similarity): the ``k`` most cosine-similar other rows.

    ``queries`` (same columns) limits the rows searched for; the corpus is ``df``. With
    ``binary`` the rows are sets of ids, and ``by_common`` ranks by common members alone.
    """
    id_type = df.schema[id_col].dataType
    n, values = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(vec_col)), F.lit(0))).first()
    # Blocks that meet once make half as many groups, but each has twice the work.
    blocks = block_count(n, values, block_rows, BUSY_BLOCKS * 2 // 3 if queries is None else None)

    def blocked(frame):
        return frame.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_v"),
                            F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int").alias("_b"))
    base = blocked(df)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    if queries is None:
        met = base.select("_id", "_v", "_b", every.alias("_o")).select(
            "_id", "_v", "_b", F.least("_b", "_o").alias("_qb"), F.greatest("_b", "_o").alias("_cb"), F.lit(2).alias("_role"))
    else:
        asking = blocked(queries).select("_id", "_v", F.col("_b").alias("_qb"), every.alias("_cb"), F.lit(0).alias("_role"))
        corpus = base.select("_id", "_v", every.alias("_qb"), F.col("_b").alias("_cb"), F.lit(1).alias("_role"))
        met = asking.unionByName(corpus)
    partial = met.groupBy("_qb", "_cb").applyInPandas(
        _block_top_k(k, binary, by_common), _schema(id_type))
    top = top_n_per_group(partial, ["id"], [F.col("common" if by_common else "similarity").desc(), F.col("other_id")], k)
    cols = [F.col("id").alias(id_col), F.col("rank").cast("int"), "other_id", "similarity"]
    return top.select(*cols, F.col("common").cast("long").alias("common")) if binary else top.select(*cols)


def learn_cells(sample: np.ndarray, cells: int, k: int = 10, recall: float = TARGET_RECALL,
                seed: int = 17) -> tuple[np.ndarray, int]:
    """Centres of ``cells`` groups of directions, and how many of the nearest ones hold the
    wanted share of the ``k`` true neighbours of sampled vectors."""
    rng = np.random.default_rng(seed)
    unit = _unit(sample)
    centres = unit[rng.choice(len(unit), min(cells, len(unit)), replace=False)]
    for _ in range(LEARNING_STEPS):
        home = (unit @ centres.T).argmax(1)
        order = np.argsort(home, kind="stable")
        used, first = np.unique(home[order], return_index=True)
        centres = centres.copy()
        centres[used] = _unit(np.add.reduceat(unit[order], first, axis=0))
    home = (unit @ centres.T).argmax(1)
    asked = rng.choice(len(unit), min(TRIED_QUERIES, len(unit)), replace=False)
    near = unit[asked] @ unit.T
    near[np.arange(len(asked)), asked] = -np.inf
    k = min(k, len(unit) - 1)
    if k < 1:
        return centres, 1
    found = home[np.argpartition(-near, k - 1, axis=1)[:, :k]]
    place = np.argsort(np.argsort(-(unit[asked] @ centres.T), axis=1), axis=1)
    places = np.sort(np.take_along_axis(place, found, 1).ravel())
    return centres, int(places[min(len(places) - 1, int(np.ceil(recall * len(places))) - 1)]) + 1


def _unit(vectors: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length == 0, 1, length)).astype(dtype)


def approx_top_k(df: DataFrame, id_col: str, vec_col: str, k: int = 10, block_rows: int = 2048,
                 recall: float = TARGET_RECALL) -> DataFrame:
    """Approximate top-``k`` cosine neighbours, with exact scores of the pairs found. Each
    vector searches enough cells to find ``k`` others, if there are that many."""
    id_type, vec_type = df.schema[id_col].dataType, df.schema[vec_col].dataType
    base = df.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_v"))
    sample = base.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS).select("_v").toPandas()["_v"]
    if sample.empty:
        return df.sparkSession.createDataFrame([], _schema(id_type)).select(
            F.col("id").alias(id_col), F.lit(1).alias("rank"), "other_id", "similarity")
    cells = int(np.clip(np.sqrt(df.count()), 1, MAX_CELLS))
    centres, probes = learn_cells(np.vstack(sample.to_numpy()), cells, k, recall)

    def place(frames):
        for pdf in frames:
            pdf["_home"] = (_unit(np.vstack(pdf["_v"].to_numpy())) @ centres.T).argmax(1).astype(np.int32)
            yield pdf

    placed = base.mapInPandas(place, T.StructType([
        T.StructField("_id", id_type), T.StructField("_v", vec_type), T.StructField("_home", T.IntegerType())])).checkpoint()
    # One count for each cell: MAX_CELLS rows at most.
    sizes = np.zeros(len(centres), np.int64)
    for row in placed.groupBy("_home").count().collect():
        sizes[row["_home"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // block_rows))

    def search(frames):
        for pdf in frames:
            order = np.argsort(-(_unit(np.vstack(pdf["_v"].to_numpy())) @ centres.T), axis=1)
            enough = (np.cumsum(sizes[order], axis=1) <= k).sum(1) + 1
            pdf["_cells"] = [o[: max(probes, n)].astype(np.int32) for o, n in zip(order, enough)]
            yield pdf[["_id", "_v", "_cells"]]

    asking = placed.mapInPandas(search, T.StructType([
        T.StructField("_id", id_type), T.StructField("_v", vec_type), T.StructField("_cells", T.ArrayType(T.IntegerType()))]))
    # Large cells are cut into blocks, and what asks them into as many parts.
    parts = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("_cell") + 1)
    own = F.pmod(F.xxhash64("_id"), parts).cast("int")
    every = F.explode(F.sequence(F.lit(0), parts - 1))
    queries = (asking.select("_id", "_v", F.explode("_cells").alias("_cell"))
               .select("_id", "_v", "_cell", own.alias("_qb"), every.alias("_cb"), F.lit(0).alias("_role")))
    corpus = (placed.withColumnRenamed("_home", "_cell")
              .select("_id", "_v", "_cell", every.alias("_qb"), own.alias("_cb"), F.lit(1).alias("_role")))
    partial = queries.unionByName(corpus).groupBy("_cell", "_qb", "_cb").applyInPandas(_block_top_k(k), _schema(id_type))
    top = top_n_per_group(partial, ["id"], [F.col("similarity").desc(), F.col("other_id")], k)
    return top.select(F.col("id").alias(id_col), F.col("rank").cast("int"), "other_id", "similarity")
