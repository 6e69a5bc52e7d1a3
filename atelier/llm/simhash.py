"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set. Fingerprints that differ in few bits are linked, and
documents linked directly or through others form one group.

Equal fingerprints are merged first, so a thousand copies cost one entry. To find
all links, the 64 bits are cut into two more blocks than may differ; two linked
fingerprints then agree in at least two whole blocks, and every pair of blocks
deals the entries anew by those blocks' bits. Within one such bucket, entries lie
in Gray order, so neighbours share most bits. An index of nodes holds the bits
its members share; a search adds up the differences in shared bits and skips
whole nodes beyond the limit. An entry that has been reached is taken out of the
index, so a dense bucket yields one link per entry, not one per pair.

Defined cases: null and empty texts have no words and fingerprint zero, and are
linked like any other; texts with fewer words than a shingle use the whole
sequence; repeated rows fall into one group; a null doc_id is grouped but never
names a group unless all its members are null; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.components import components
from atelier.llm.storage import read_table, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
NODE_SIZE = 64
HASHES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text; words are cut at ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        cuts = zip(starts[at : min(at + HASHES_AT_ONCE, n)].tolist(), last[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in cuts], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit number, of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of a bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold their members' shared bits."""

    def __init__(self, prints: np.ndarray):
        self._build(prints[np.argsort(gray_rank(prints))])

    def _build(self, prints: np.ndarray) -> None:
        self.prints, self._taken = prints, 0
        self._alive = np.ones(len(prints), bool)
        self._firsts = np.arange(0, len(prints), NODE_SIZE)
        if len(prints):
            common, any_set = (f.reduceat(prints, self._firsts) for f in (np.bitwise_and, np.bitwise_or))
            self._shared, self._bits = ~(common ^ any_set), common

    def __len__(self) -> int:
        return len(self.prints) - self._taken

    def take_any(self) -> np.uint64:
        at = int(np.argmax(self._alive))
        self._remove(np.array([at]))
        return self.prints[at]

    def take_near(self, query: np.uint64, max_bits: int) -> np.ndarray:
        """Remove and return all entries within max_bits of the query."""
        if len(self.prints) > 4 * NODE_SIZE:
            near = np.bitwise_count((self._bits ^ query) & self._shared) <= max_bits
            at = (self._firsts[near][:, None] + np.arange(NODE_SIZE)).ravel()
            at = at[at < len(self.prints)]
        else:
            at = np.arange(len(self.prints))
        at = at[self._alive[at]]
        at = at[np.bitwise_count(self.prints[at] ^ query) <= max_bits]
        found = self.prints[at]
        self._remove(at)
        return found

    def _remove(self, at: np.ndarray) -> None:
        self._alive[at] = False
        self._taken += len(at)

    def tidy(self) -> None:
        """Rebuild the nodes once half of the entries are gone."""
        if self._taken * 2 > len(self.prints):
            self._build(self.prints[self._alive])


def links_within(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that join exactly the entries reachable from each other: each entry
    is linked to the one from which the search found it first."""
    index, left, right = GrayIndex(prints), [], []
    while len(index):
        open_ends = [index.take_any()]
        while open_ends and len(index):
            query = open_ends.pop()
            found = index.take_near(query, max_bits)
            left += [query] * len(found)
            right += list(found)
            open_ends += list(found)
            index.tidy()
    return left, right


def _bucket_links(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within all buckets of sorted rows; small buckets are compared at once."""
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(bucket)]]))
    left, right = [], []
    size = np.repeat(sizes, sizes)
    small = np.flatnonzero(size <= 8)
    for step in range(1, 8):
        at = small[small + step < len(bucket)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(prints[at])
        right.append(prints[at + step])
    for a, n in zip(first[sizes > 8], sizes[sizes > 8]):
        ends = links_within(prints[a : a + n], max_bits)
        left.append(np.array(ends[0], np.uint64))
        right.append(np.array(ends[1], np.uint64))
    return pd.DataFrame({"a": np.concatenate(left or [prints[:0]]).view(np.int64),
                         "b": np.concatenate(right or [prints[:0]]).view(np.int64)})


def fingerprint_links(distinct_prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within max_bits of each other,
    directly or through other links."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    dealt = distinct_prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("deal"), F.col("print").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(masks)])).alias("k")).select("print", "k.*")
    buckets = dealt.repartition("deal", "shared").sortWithinPartitions("deal", "shared")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            key = frame["shared"].to_numpy() * np.int64(31) + frame["deal"].to_numpy()
            # The last bucket may go on in the next batch.
            last = int(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))[-1])
            kept = frame.iloc[last:]
            if last:
                yield _bucket_links(frame["print"].to_numpy()[:last].view(np.uint64), key[:last], max_bits)
        if kept is not None and len(kept):
            key = np.zeros(len(kept), np.int64)
            yield _bucket_links(kept["print"].to_numpy().copy().view(np.uint64), key, max_bits)

    return buckets.mapInPandas(search, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest doc_id of the group."""
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = components(fingerprint_links(smallest.select("print"), max_bits))
    rooted = smallest.join(roots, smallest["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = rooted.join(named, "root").select("print", "component_id")
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, folder, "documents"))
