"""Finding benchmark passages in training documents with a positional inverted index.

The index lists, for every benchmark term, the documents and places where it
occurs; places that cannot lie in a match, because too few of their neighbours
are benchmark terms, are left out while documents are scanned. Every window of a
benchmark item is looked up from its rarest terms: their lists, shifted by the
term's offset in the item, give the possible alignments of item and document. At
each alignment all terms are compared, which yields exact phrases and near
matches, in which one word of a full window differs.

The scan knows benchmark terms by a bitmap of fixed size; it is all that is ever
broadcast, however large the benchmark. Terms are 64-bit hashes of words.

Defined cases: null texts have no words, on both sides; an item shorter than a
window is one window and matches exactly only; repeated rows are judged each for
itself; items that share an item_id count once; an item without id can hit words
but is not listed; an empty benchmark hits nothing; an empty corpus gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.bytescan import covered, find_words, text_slices
from atelier.llm.storage import read_table, saved

WINDOW_WORDS = 10
BITMAP_BITS = 1 << 22
# Digits, a to z and every byte of characters beyond ASCII.
WORD_BYTES = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _terms(part) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of a slice and the range of each row's terms."""
    lower = part.lower_ascii()
    words = find_words(part, WORD_BYTES[lower])
    return part.byte_hash(lower).of(words.start, words.end).view(np.int64), words.row_bounds


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def item_terms(benchmark: DataFrame) -> DataFrame:
    """One row per benchmark row with words: item_row, item_id and its terms in order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch.column(1)):
                terms, bounds = _terms(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(done, done + part.rows)), batch.column(0).slice(part.first, part.rows),
                     _lists(terms, bounds)], ["item_row", "item_id", "terms"])
                done += part.rows

    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "item_row long, item_id string, terms array<long>").where(F.size("terms") > 0)


def _term_bitmap(items: DataFrame) -> np.ndarray:
    """BITMAP_BITS bits, set for the terms of all items."""
    slot = F.pmod(F.col("term"), F.lit(BITMAP_BITS)) + 1
    parts = (items.select(F.explode("terms").alias("term"))
             .groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts:
        at = (part["part"] - 1) * 4096
        bitmap[at : at + 4096] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def corpus_postings(docs: DataFrame, bitmap: np.ndarray, window: int, shortest: int) -> DataFrame:
    """One row per document: row_id, doc_id, n_words and the terms and places that
    can take part in a match of a window, or of an item of at least `shortest` words."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def possible(known: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(known)])
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(known))
        keep = np.zeros(len(known), bool)
        for size, least in {(window, window - 1), (min(shortest, window),) * 2}:
            at = np.flatnonzero(left >= size)
            at = at[sums[at + size] - sums[at] >= least]
            keep |= covered(at, size, len(known))
        return keep & known

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, bits = TaskContext.get().partitionId() << 33, shared.value
        for batch in batches:
            for part in text_slices(batch.column(1)):
                terms, bounds = _terms(part)
                slot = terms & (BITMAP_BITS - 1)
                keep = possible((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1, bounds)
                places = np.arange(len(terms)) - np.repeat(bounds[:-1], np.diff(bounds))
                kept_bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(done, done + part.rows)), batch.column(0).slice(part.first, part.rows),
                     pa.array(np.diff(bounds)), _lists(terms[keep], kept_bounds),
                     _lists(places[keep].astype(np.int32), kept_bounds)],
                    ["row_id", "doc_id", "n_words", "terms", "places"])
                done += part.rows

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "row_id long, doc_id long, n_words long, terms array<long>, places array<int>")


def _pivots(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The offsets from which each item is looked up: the two rarest terms of every
    window, as one of them is right even where one word differs."""
    counted = (items.select("item_row", F.posexplode("terms").alias("offset", "term"))
               .join(counts, "term", "left")
               .groupBy("item_row").agg(F.collect_list(F.struct("offset", "term", F.coalesce("n", F.lit(0)).alias("n")))
                                        .alias("places")))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item_row, places in zip(frame["item_row"], frame["places"]):
                places = sorted((p["offset"], p["term"], p["n"]) for p in places)
                size = min(window, len(places))
                chosen = {p for at in range(len(places) - size + 1)
                          for p in sorted(places[at : at + size], key=lambda p: (p[2], p[0]))[:2]}
                rows += [(item_row, offset, term) for offset, term, _ in chosen]
            yield pd.DataFrame(rows, columns=["item_row", "offset", "term"])

    return counted.mapInPandas(choose, "item_row long, offset int, term long")


def _compare(window: int):
    """Spans of matching words at every alignment of an item and a document."""
    def spans(hit: np.ndarray, size: int, least: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(hit)])
        return np.flatnonzero(sums[size:] - sums[:-size] >= least)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                wanted = np.asarray(row.item_terms)
                size, places = min(window, len(wanted)), np.asarray(row.places)
                first, last = np.searchsorted(places, [row.shift, row.shift + len(wanted)])
                offsets = places[first:last] - row.shift
                hit = np.zeros(len(wanted), bool)
                hit[offsets] = np.asarray(row.terms)[first:last] == wanted[offsets]
                exact = spans(hit, size, size)
                near = spans(hit, size, size - 1) if size == window and row.shift >= 0 else exact
                near = near[near + row.shift + size <= row.n_words]
                for kind, starts in (("exact", exact), ("near", np.setdiff1d(near, exact))):
                    if len(starts):
                        cut = np.flatnonzero(np.diff(starts) > size) + 1
                        for run in np.split(starts, cut):
                            rows.append((row.row_id, row.item_id, kind, run[0] + row.shift, run[-1] + row.shift + size))
            yield pd.DataFrame(rows, columns=["row_id", "item_id", "kind", "first", "last"])

    return compare


def phrase_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The scanned corpus (row_id, doc_id, n_words, ...) and all matches as
    (row_id, item_id, kind, first, last): words [first, last) of the document lie
    in `exact` windows of the item, or in `near` ones with one differing word."""
    items = saved(item_terms(benchmark), "benchmark-terms")
    shortest = items.agg(F.min(F.size("terms"))).first()[0] or window
    corpus = saved(corpus_postings(docs, _term_bitmap(items), window, shortest), "postings")
    postings = corpus.where(F.size("terms") > 0).select(
        "row_id", F.posexplode(F.arrays_zip("terms", "places")).alias("index", "p")).select(
        "row_id", "index", F.col("p.terms").alias("term"), F.col("p.places").alias("place"))
    pivots = _pivots(items, postings.groupBy("term").agg(F.count(F.lit(1)).alias("n")), window)
    alignments = (postings.join(pivots, "term")
                  .groupBy("row_id", "item_row", (F.col("place") - F.col("offset")).alias("shift"))
                  .agg(F.greatest(F.max(F.col("index") - F.col("offset")), F.lit(0)).alias("first")))
    # Only the postings under the item go to Python, however long the document is. Places
    # differ, so at most `offset` postings lie between the item's start and its pivot.
    def under(postings: str) -> Column:
        return F.slice(postings, F.col("first") + 1, F.size("item_terms")).alias(postings)

    pairs = (alignments.join(items.withColumnRenamed("terms", "item_terms"), "item_row")
             .join(corpus.select("row_id", "n_words", "terms", "places"), "row_id")
             .select("row_id", "item_id", "shift", "n_words", "item_terms", under("terms"), under("places")))
    return corpus, pairs.mapInPandas(_compare(window), "row_id long, item_id string, kind string, first long, last long")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words hit by exact windows, and the items they come from."""
    corpus, matches = phrase_matches(docs, benchmark, window)
    exact = F.col("kind") == "exact"
    found = matches.groupBy("row_id").agg(
        F.collect_set(F.when(exact, F.struct("first", "last"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~exact, F.col("item_id")))).alias("near_items"))
    # Length of the union of the spans, taken in order of their first word.
    hit = F.aggregate(F.array_sort("spans"),
                      F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
                      lambda state, span: F.struct(
                          (state["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(state["reach"], span["first"]))
                           ).alias("n"),
                          F.greatest(state["reach"], span["last"]).alias("reach")),
                      lambda state: state["n"])
    none = F.array().cast("array<string>")
    return (corpus.select("row_id", "doc_id", "n_words").join(found, "row_id", "left")
            .select("doc_id", "n_words", F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def contamination_digest(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    report = contamination_report(docs, benchmark, window)
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"),
                         F.size("near_items").cast("long").alias("n_near_items"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_digest(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
