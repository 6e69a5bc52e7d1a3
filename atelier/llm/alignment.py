"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the text
falls into groups that hold the same bytes in both vocabularies. The common ends come
from a galloping intersection: the shorter list of ends drives, and each stretch of it
finds its window in the longer list by doubling steps, then its places by binary
search. Common places cut the groups; differences of ranks say how many tokens of the
longer list each token of the shorter one overlaps, which gives all links.

How often two tokens are linked is counted over the whole corpus, in documents. Texts
are aligned in blocks. A block hands over each of its links once, with the number of its
documents that hold it; the corpus counts come back once per block and are added up
for each of its documents. So the common links cost one row per block, not one per text.

Defined cases: null and empty texts, and texts that a tokenizer changes, have no tokens
and zeros throughout; repeated rows count each as a document; a long text is cut for the
tokenizer where no token can reach across, and aligned as a whole; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.storage import read_table, saved
from atelier.llm.tokens import PART_CHARS, RANKS_FILE, token_encoder, tokenizer_folder

PIECES_FILE = "piece_bpe_32k.model"
BLOCK_CHARS = 1 << 22
STRETCH = 1024
HASHED_AT_ONCE = 1 << 20
SPACE = "▁"

# No piece holds a space after another character, so none reaches across such a place.
_PIECE_START = re.compile(f"(?<=[^ {SPACE}]) (?=[^ ])")


class TokenPair:
    """Both tokenizers of a folder, with the bytes of every token."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        self._first = token_encoder(folder)
        self._second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace(SPACE, " ").encode()
                             for i, p in enumerate(pieces)]
        first_bytes = [ranks.get(i, b"") for i in range(max(ranks) + 1)]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, b)), np.int64)
                                               for b in (first_bytes, self.second_bytes))
        # A token as it is written in a group list: followed by another, or the last of its side.
        self.names = [f"{i}{end}" for i in range(len(first_bytes)) for end in ",|"]
        self.second_name = len(self.names)
        self.names += [f"{i}{end}" for i in range(len(pieces)) for end in ",;"]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text in both vocabularies; nothing where the bytes differ."""
        if not text:
            return None
        parts, at = [], 0
        while len(text) - at > PART_CHARS and (cut := _PIECE_START.search(text, at + PART_CHARS)):
            parts.append(text[at : cut.start()])
            at = cut.end()
        second = list(chain.from_iterable(self._second.encode([*parts, text[at:]], num_threads=1)))
        # The first vocabulary holds every byte, so only the second may change a text.
        if b"".join(map(self.second_bytes.__getitem__, second)) != (" " + text).encode():
            return None
        return np.frombuffer(self._first.encode(" " + text), "<u4").astype(np.int64), np.array(second, np.int64)


@lru_cache(maxsize=2)
def token_pair(folder: str) -> TokenPair:
    return TokenPair(folder)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For every entry of a sorted list, the number of smaller entries in a longer one."""
    ranks, low = np.empty(len(short), np.int64), 0
    for at in range(0, len(short), STRETCH):
        part, step = short[at : at + STRETCH], 1
        while low + step < len(long) and long[low + step] < part[-1]:
            step *= 2
        ranks[at : at + STRETCH] = low + np.searchsorted(long[low : low + step + 1], part)
        low = int(ranks[min(at + STRETCH, len(short)) - 1])
    return ranks


def align(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the tokens that end together, in both lists, and all overlapping
    pairs of places."""
    swap = len(first_ends) > len(second_ends)
    short, long = (second_ends, first_ends) if swap else (first_ends, second_ends)
    ranks = gallop(short, long)
    together = long[np.minimum(ranks, len(long) - 1)] == short if len(long) else np.zeros(0, bool)
    low = np.concatenate([[0], ranks[:-1] + together[:-1]]).astype(np.int64)[: len(short)]
    counts = ranks - low + 1
    begin = np.cumsum(counts) - counts
    of_short = np.repeat(np.arange(len(short)), counts)
    of_long = np.arange(len(of_short)) - begin[of_short] + low[of_short]
    common = np.flatnonzero(together), ranks[together]
    return (*common[::-1], of_long, of_short) if swap else (*common, of_short, of_long)


def _group_digests(pair: TokenPair, ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray],
                   bounds: np.ndarray) -> list[str]:
    """SHA-256 of every document's written group list; bounds are in tokens of both kinds."""
    order, codes = [], []
    for side, (own, other) in enumerate((ends, ends[::-1])):
        group = np.searchsorted(own, np.arange(len(ids[side])))
        last = np.zeros(len(ids[side]), np.int64)
        last[own] = 1
        # Tokens of the other side written before: all of earlier groups, for the second side also its own.
        before = np.concatenate([[0], other + 1])[group + side]
        order.append(np.arange(len(ids[side])) + before)
        codes.append(2 * ids[side] + last + side * pair.second_name)
    written = np.empty(sum(map(len, codes)), np.int64)
    for places, names in zip(order, codes):
        written[places] = names
    digests = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        digest = hashlib.sha256()
        for at in range(low, high, HASHED_AT_ONCE):
            part = "".join(map(pair.names.__getitem__, written[at : min(at + HASHED_AT_ONCE, high)].tolist()))
            digest.update(part[: -1 if at + HASHED_AT_ONCE >= high else None].encode())
        digests.append(digest.hexdigest() if high > low else "")
    return digests


SCHEMA = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                    ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.list_(pa.int32())),
                    ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32()))])
SPARK_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>, "
                "times array<int>, pairs array<long>, docs array<int>")


def _aligned_block(pair: TokenPair, block: int, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """A row for each document, with its links as places in the block's list of pairs, and
    a last row with that list and the number of documents that hold each pair."""
    none, n = np.zeros(0, np.int64), len(texts)
    tokens = [pair.encode(t) or (none, none) for t in texts]
    ids = tuple(np.concatenate([t[side] for t in tokens]) for side in (0, 1))
    counts = [np.array([len(t[side]) for t in tokens]) for side in (0, 1)]
    del tokens
    ends = np.cumsum(pair.first_sizes[ids[0]]), np.cumsum(pair.second_sizes[ids[1]])
    first_common, second_common, a, b = align(*ends)
    doc_of_a = np.repeat(np.arange(n), counts[0])
    pairs, link = np.unique(ids[0][a] << 32 | ids[1][b], return_inverse=True)
    held, times = np.unique(doc_of_a[a] * max(1, len(pairs)) + link, return_counts=True)
    doc, link = np.divmod(held, max(1, len(pairs)))
    starts = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
    bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
    digests = _group_digests(pair, ids, (first_common, second_common), bounds)
    lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (link, times)]
    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, block)), doc_ids, pa.array(counts[0]), pa.array(counts[1]),
         pa.array(np.bincount(doc_of_a[first_common], minlength=n)), pa.array(digests, pa.string()), *lists,
         pa.nulls(n, SCHEMA.field("pairs").type), pa.nulls(n, SCHEMA.field("docs").type)], schema=SCHEMA)
    whole = {"block": block, "pairs": pairs, "docs": np.bincount(link, minlength=len(pairs)).astype(np.int32)}
    last = pa.RecordBatch.from_arrays(
        [pa.array([whole.get(f.name)], f.type) for f in SCHEMA], schema=SCHEMA)
    return pa.Table.from_batches([rows, last]).combine_chunks().to_batches()[0]


def aligned_blocks(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Rows of SPARK_SCHEMA: documents, and one row with the links of each block."""
    folder = tokenizer_folder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = token_pair(folder), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            cuts = np.cumsum([len(t or "") for t in texts]) // BLOCK_CHARS
            edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1).tolist(), len(texts)]
            for low, high in zip(edges[:-1], edges[1:]):
                if high > low:
                    yield _aligned_block(pair, block, ids.slice(low, high - low), texts[low:high])
                    block += 1

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, SPARK_SCHEMA)


def _with_counts(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Add up the corpus counts of each document's links within one block."""
    docs, found = docs.combine_chunks(), found.combine_chunks()
    counts, best = (np.zeros(len(found), np.int64) for _ in range(2))
    places = found["place"].to_numpy()
    counts[places], best[places] = found["count"].to_numpy(), found["best"].to_numpy()
    links, times = (docs[c].combine_chunks() for c in ("links", "times"))
    sizes = links.value_lengths().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    link, time = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)

    def total(values: np.ndarray) -> pa.Array:
        run = np.concatenate([[0], np.cumsum(values)])
        return pa.array(run[ends[1:]] - run[ends[:-1]])

    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups"])
    for name, values in (("n_links", time), ("n_best", time * best[link]), ("count_sum", time * counts[link])):
        kept = kept.append_column(name, total(values))
    return kept.append_column("groups_sha256", docs["groups_sha256"])


def link_counts(block_pairs: DataFrame) -> DataFrame:
    """Every linked pair of ids with the number of documents that hold it, and whether
    no other link of its first id is held by more."""
    totals = block_pairs.groupBy("pair").agg(F.sum("docs").alias("count"))
    # A first id has as many links as the second vocabulary has tokens, at most.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return totals.withColumn("best", (F.col("count") == highest).cast("int"))


def align_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per document: its tokens in both vocabularies, groups and links, and how
    common its links are in the corpus."""
    aligned = saved(aligned_blocks(docs, tokenizer), "aligned-blocks")
    block_pairs = (aligned.where("pairs is not null")
                   .select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "held"))
                   .select("block", "place", F.col("held.pairs").alias("pair"), F.col("held.docs").alias("docs")))
    found = block_pairs.join(link_counts(block_pairs), "pair").select(
        F.col("block").alias("in_block"), "place", "count", "best")
    rows = aligned.where("pairs is null").drop("pairs", "docs")
    return rows.groupBy("block").cogroup(found.groupBy("in_block")).applyInArrow(
        _with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                      "groups_sha256 string")


def run_aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return align_documents(read_table(spark, folder, "documents"))
