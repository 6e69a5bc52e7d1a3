"""Removing byte passages that an earlier document already holds.

A byte goes if it lies in a run of MATCH_BYTES bytes that also starts in a
document with a smaller id. This asks which suffixes agree in their first
MATCH_BYTES bytes, so suffixes are sorted no further than that.

Long copies are settled first. Texts are cut into chunks where their content says
so, hence at the same points in every copy. A chunk reaches MATCH_BYTES - 1 further,
so that all runs starting in it lie within it: if an earlier document holds the
whole chunk, it holds them all. The first document with a run never loses it in
this way, so what is left of all documents still shows every other repeat.

The rest is sorted by the difference-cover scheme. Offsets are taken modulo 21, and
five residues form a cover: any two offsets have a common shift below 21 that
takes both to covered offsets. So if two runs of 50 bytes are equal, then two
covered blocks of 30 bytes within them are equal too. First the covered blocks are
named and sorted; blocks whose name occurs once cannot be part of a repeat. Only
suffixes next to a repeated name go into the second sort, where neighbours are
compared over the full length. Names are hashes. What travels are 32 bits for blocks, where
a clash only sends more suffixes to the second sort, 56 for full runs and 64 for chunks; the bucket,
dealt by other bits, tells the rest, and buckets become more as the corpus grows.

Texts and parts of texts travel compressed, one by one. Names travel as packed arrays, one row per slice of text and bucket, and buckets
are even whatever repeats. Equal texts take part once: for all but the smallest
id, the whole text is a repeat.

Defined cases: null and empty texts have no bytes; texts shorter than MATCH_BYTES
stay whole; rows that share id and text stand for one document; a null doc_id
comes after all others; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.bytescan import Slice, mixed, repeats, text_slices
from atelier.llm.storage import read_table, saved

MATCH_BYTES = 50
PERIOD = 21
COVER = np.isin(np.arange(PERIOD), [3, 6, 7, 12, 14])
BLOCK_BYTES = MATCH_BYTES - PERIOD + 1
CHUNK_BYTES = 64
LAST_ID = 2**63 - 1
PARTS_SCHEMA = "part long, row long, owner long, start long, piece binary"

NAMES_SCHEMA = "bucket int, slice long, names binary, places binary, owners binary, counts binary, texts binary, bounds binary"
_NAMES = [f.split()[0] for f in NAMES_SCHEMA.split(", ")]


def _shrunk(texts: list[bytes]) -> pa.Array:
    """Each text compressed for itself; Spark's own codec hardly shrinks prose."""
    return pa.array(map(zstandard.ZstdCompressor(level=5).compress, texts), pa.binary())


def _plain(column: pa.Array) -> pa.Array:
    """Texts as they are read from the table, or what `_shrunk` made of them."""
    if not pa.types.is_binary(column.type):
        return column
    return pa.array(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()), pa.large_binary())


def _shrunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.encode("utf-8", "surrogatepass") if t else b"" for t in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], _shrunk(texts)], ["row", "owner", "version", "text"])


def _name_bytes(names: np.ndarray, width: int) -> bytes:
    """The low bytes of 64-bit names. A name's bucket tells more bits of it."""
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _names_from(values: list, width: int) -> np.ndarray:
    size = 4 if width <= 4 else 8
    found = np.concatenate([np.frombuffer(v.as_buffer(), np.uint8) for v in values]).reshape(-1, width)
    return np.pad(found, ((0, 0), (0, size - width))).view(f"<u{size}").ravel()


def _hashes(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of data[at:at + size] for every start; size is at least 8."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = np.full(len(at), size, np.uint64)
    for k in [*range(0, size - 7, 8), *([size - 8] if size % 8 else [])]:
        out = mixed(out ^ words[at + k]) + np.uint64(0x9E3779B97F4A7C15)
    return out


def _planes(numbers: np.ndarray, kind: str) -> bytes:
    """All lowest bytes first, then the next ones, so that Spark's codec shrinks the empty high bytes."""
    return np.ascontiguousarray(numbers, kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(value: pa.BinaryScalar, kind: str) -> np.ndarray:
    planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _squeezed(places: np.ndarray) -> bytes:
    """Ascending places as differences."""
    return _planes(np.diff(places, prepend=0), "<u4")


def _places(value: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_numbers(value, "<u4"), dtype=np.int64)


def _chunks(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Chunks [start, end) that hold every run of MATCH_BYTES, each within one text."""
    sizes = np.diff(part.bounds)
    at, text_end = np.arange(len(part.data)), np.repeat(part.bounds[1:], sizes)
    cut = (_hashes(part.data, at, 8) % np.uint64(CHUNK_BYTES) == 0) & (at + 8 <= text_end)
    cut[part.bounds[:-1][sizes > 0]] = True
    start = np.flatnonzero(cut)
    end = np.minimum(np.append(start[1:], len(part.data)) + MATCH_BYTES - 1, text_end[start])
    whole = end - start >= MATCH_BYTES
    return start[whole], end[whole]


def _packed(part: Slice, slice_no: int, texts: np.ndarray, at: np.ndarray, names: np.ndarray, n_buckets: int,
            width: int, owners: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket with the names and places of a slice, and one with its texts."""
    bucket = ((names >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    rows = []
    row_of = np.searchsorted(part.bounds, at, side="right") - 1 if owners is not None else None
    for b in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[b] : cuts[b + 1]]
        who = count = None
        if owners is not None:
            docs, n = np.unique(row_of[own], return_counts=True)
            who, count = _planes(owners[docs], "<i8"), _planes(n, "<u4")
        rows.append((int(b), slice_no, _name_bytes(names[own], width), _squeezed(at[own]), who, count, None, None))
    rows.append((slice_no % n_buckets, slice_no, None, None, None, None, texts.tobytes(), part.bounds.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 6))], _NAMES)


def _names_of(n_buckets: int, width: int, find: Callable[[Slice], tuple[np.ndarray, np.ndarray]], owned: bool):
    """Names of the places that `find` gives for the texts of (row, owner, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_no = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, owners = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for part in text_slices(_plain(batch.column(2))):
                rows = slice(part.first, part.first + part.rows)
                at, names = find(part)
                yield _packed(part, slice_no, ids[rows], at, names, n_buckets, width, owners[rows] if owned else None)
                slice_no += 1
    return scan


def _chunk_names(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    start, end = _chunks(part)
    return start, part.byte_hash().of(start, end)


def _block_names(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(part.bounds)
    offset = np.arange(len(part.data)) - np.repeat(part.bounds[:-1], sizes)
    at = np.flatnonzero(COVER[offset % PERIOD] & (offset + BLOCK_BYTES <= np.repeat(sizes, sizes)))
    return at, _hashes(part.data, at, BLOCK_BYTES)


def _run_names(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    left = np.repeat(part.bounds[1:], np.diff(part.bounds)) - np.arange(len(part.data))
    at = np.flatnonzero(left >= MATCH_BYTES)
    return at, _hashes(part.data, at, MATCH_BYTES)


def _in_slice(part: Slice, places: pa.Array) -> np.ndarray:
    """Places counted from the start of each text, as places of the slice."""
    found = [_places(p) + part.bounds[i] for i, p in enumerate(places.slice(part.first, part.rows)) if p.is_valid]
    return np.concatenate([np.zeros(0, np.int64), *found])


def _unsettled(part: Slice, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Chunks that no earlier document holds."""
    start, end = _chunks(part)
    left = ~np.isin(start, _in_slice(part, places))
    return start[left], end[left]


def _near_blocks(part: Slice, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The surroundings in which a run can hold a repeated block."""
    at = _in_slice(part, places)
    text = np.searchsorted(part.bounds, at, side="right") - 1
    return np.maximum(at - PERIOD + 1, part.bounds[text]), np.minimum(at + MATCH_BYTES, part.bounds[text + 1])


def _parts(ranges: Callable[[Slice, pa.Array], tuple[np.ndarray, np.ndarray]]):
    """The given ranges of the texts of (row, owner, start, text, places), overlapping ones joined."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, owners, starts = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            for part in text_slices(_plain(batch.column(3))):
                first, last = ranges(part, batch.column(4))
                if not len(first):
                    continue
                apart = first[1:] >= last[:-1]
                first, last = first[np.append(True, apart)], last[np.append(apart, True)]
                text = np.searchsorted(part.bounds, first, side="right") - 1
                row = text + part.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(done, done + len(first))), pa.array(ids[row]), pa.array(owners[row]),
                     pa.array(starts[row] + first - part.bounds[text]),
                     _shrunk([part.data[a:b].tobytes() for a, b in zip(first, last)])],
                    ["part", "row", "owner", "start", "piece"])
                done += len(first)
    return cut


def _groups(batches: Iterator[pa.RecordBatch], key: int) -> Iterator[list[tuple]]:
    """Rows of sorted batches that share a key, together."""
    group: list[tuple] = []
    for batch in batches:
        for row in zip(*(column for column in batch.columns)):
            if group and group[0][key].as_py() != row[key].as_py():
                yield group
                group = []
            group.append(row)
    if group:
        yield group


def _compare(width: int, chosen: Callable[[np.ndarray, np.ndarray | None], np.ndarray]):
    """Per bucket: keep the places whose name is chosen; rows with texts pass through."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 0):
            out = [(r[1].as_py(), None, r[6].as_py(), r[7].as_py()) for r in group if r[6].is_valid]
            group = [r for r in group if r[2].is_valid]
            if group:
                names, owners = _names_from([r[2] for r in group], width), None
                if group[0][4].is_valid:
                    owners = np.concatenate([np.repeat(_numbers(r[4], "<i8"), _numbers(r[5], "<u4")) for r in group])
                hit, at = chosen(names, owners), 0
                for row in group:
                    places = _places(row[3])
                    own = places[hit[at : at + len(places)]]
                    at += len(places)
                    if len(own):
                        out.append((row[1].as_py(), _squeezed(own), None, None))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), *[pa.binary()] * 3))],
                    ["slice", "places", "texts", "bounds"])
    return compare


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice: hand the kept places to the texts they lie in, counted from the text's start."""
    for group in _groups(batches, 0):
        texts = next(r for r in group if r[2].is_valid)
        places = [r[1] for r in group if r[1].is_valid]
        if not places:
            continue
        ids, bounds = np.frombuffer(texts[2].as_buffer(), "<i8"), np.frombuffer(texts[3].as_buffer(), "<i8")
        at = np.sort(np.concatenate([_places(p) for p in places]))
        cuts = np.searchsorted(at, bounds)
        rows = np.flatnonzero(np.diff(cuts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]),
             pa.array([_squeezed(at[cuts[r] : cuts[r + 1]] - bounds[r]) for r in rows], pa.binary())],
            ["row", "places"])


def _sorted_places(names: DataFrame, width: int, chosen) -> DataFrame:
    """(row, places) of the chosen names."""
    kept = names.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _compare(width, chosen), "slice long, places binary, texts binary, bounds binary")
    return kept.repartition("slice").sortWithinPartitions("slice").mapInArrow(_by_text, "row long, places binary")


def _repeated(names: np.ndarray, owners: None) -> np.ndarray:
    return repeats(names)[0]


def _held_earlier(names: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Compare neighbours in sorted order: does a smaller id hold the same run?"""
    order = np.argsort(names, kind="stable")
    ranked = names[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    least = np.repeat(np.minimum.reduceat(owners[order], first), np.diff(np.concatenate([first, [len(names)]])))
    out = np.empty(len(names), bool)
    out[order] = owners[order] > least
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of (version, text, chunks, runs) without the covered bytes."""
    for batch in batches:
        rows = []
        for part in text_slices(_plain(batch.column(1))):
            start, end = _chunks(part)
            held = np.isin(start, _in_slice(part, batch.column(2)))
            change = np.zeros(len(part.data) + 1, np.int64)
            np.add.at(change, start[held], 1)
            np.add.at(change, end[held], -1)
            for i, runs in enumerate(batch.column(3).slice(part.first, part.rows)):
                for run in runs if runs.is_valid else ():
                    at = _places(run["places"]) + run["start"].as_py() + part.bounds[i]
                    np.add.at(change, at, 1)
                    np.add.at(change, at + MATCH_BYTES, -1)
            all_gone = np.cumsum(change[:-1]) > 0
            for i, version in enumerate(batch.column(0).slice(part.first, part.rows)):
                own = slice(part.bounds[i], part.bounds[i + 1])
                gone = all_gone[own]
                spans = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
                rows.append((version.as_py(), int(gone.sum()), spans, part.data[own][~gone].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["version", "n_removed", "n_spans", "kept"])


def _version(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def texts_without_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owners (version, owner): each different text with the smallest id that has it;
    and, for those of them that repeat earlier documents, (version, n_removed,
    n_spans, kept) with the remaining bytes."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    texts = docs.select(F.xxhash64(doc_id, "text").alias("row"), doc_id.alias("owner"), "text",
                        _version(F.col("text")).alias("version"))
    owners = saved(texts.groupBy("version").agg(F.min("owner").alias("owner")), "text-owners")
    n_buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def names(of: DataFrame, width: int, find, owned: bool) -> DataFrame:
        return of.mapInArrow(_names_of(n_buckets, width, find, owned), NAMES_SCHEMA)

    moved = texts.select("row", "owner", "version", "text").mapInArrow(
        _shrunk_texts, "row long, owner long, version long, text binary")
    chunks = saved(_sorted_places(names(texts.select("row", "owner", "text"), 8, _chunk_names, True), 8,
                                  _held_earlier).dropDuplicates(["row"]), "held-chunks")
    unsettled = saved(moved.join(chunks, "row", "left")
                      .select("row", "owner", F.lit(0).cast("long").alias("start"), "text", "places")
                      .mapInArrow(_parts(_unsettled), PARTS_SCHEMA), "unsettled")
    blocks = _sorted_places(names(unsettled.select("part", "owner", "piece"), 4, _block_names, False), 4, _repeated)
    near = saved(unsettled.join(blocks.withColumnRenamed("row", "part"), "part")
                 .select("row", "owner", "start", "piece", "places").mapInArrow(_parts(_near_blocks), PARTS_SCHEMA), "near")
    starts = _sorted_places(names(near.select("part", "owner", "piece"), 7, _run_names, True), 7, _held_earlier)
    runs = (near.select("part", "row", "start").join(starts.withColumnRenamed("row", "part"), "part")
            .groupBy("row").agg(F.collect_list(F.struct("start", "places")).alias("runs")))
    # Copies of a whole text need no cutting: their owner's smaller id settles them.
    first = owners.join(texts.select("version", "owner", "row"), ["version", "owner"]).select("row").distinct()
    found = first.join(chunks.withColumnRenamed("places", "chunks").join(runs, "row", "full"), "row")
    cut = (moved.join(found, "row").select("version", "text", "chunks", "runs")
           .mapInArrow(_cut, "version long, n_removed long, n_spans long, kept binary"))
    return owners, cut


def passage_dedup_digest(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a hash of what remains."""
    owners, cut = texts_without_repeats(docs)
    changed = saved(cut.select("version", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
                    .dropDuplicates(["version"]), "repeats")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", _version(F.col("text")).alias("version"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("sha256"))
    copy = (F.coalesce("doc_id", F.lit(LAST_ID)) > F.col("owner")) & (F.col("n_bytes") >= MATCH_BYTES)
    return whole.join(owners.join(changed, "version", "left"), "version").select(
        "doc_id", "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))


def run_passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return passage_dedup_digest(read_table(spark, folder, "documents"))
