"""Repetition rules: how much of a text lies in repeated word runs and lines.

For every text the job measures the share of characters inside word n-grams
that have occurred before in the same text, for several n, and inside repeated
lines. Heavily repeated texts (menus, templates, spam, generator loops) exceed
the limits and are not kept.

Defined cases: null and empty texts have no words and fail the word minimum;
repeated rows are judged each for itself; very long texts are read whole; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.bytescan import (WHITE_SPACE, RunningHash, Slice, covered, find_words, mixed, per_row, repeats,
                                  text_slices, windows)
from atelier.llm.storage import read_table

# Largest share of characters inside repeated n-grams, by n, and inside repeated lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
BASE_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

REPETITION_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                     "dup_line_share double, "
                     + ", ".join(f"dup_{n}gram_share double" for n in NGRAM_LIMITS))


def _measure(part: Slice) -> dict[str, np.ndarray]:
    data, rows = part.data, part.rows
    words = find_words(part, ~WHITE_SPACE[data])
    bounds, row = words.row_bounds, words.row
    is_char = (data & 0xC0) != 0x80
    char_sums = np.concatenate([[0], np.cumsum(is_char, dtype=np.int64)])
    chars = char_sums[words.end] - char_sums[words.start]
    text_hash = part.byte_hash()
    word_hash = text_hash.of(words.start, words.end)
    runs = RunningHash(word_hash)
    salt = mixed(np.arange(1, rows + 1, dtype=np.uint64))
    word_chars = per_row(bounds, chars)
    out = {"n_words": np.diff(bounds), "word_chars": word_chars,
           "n_symbols": per_row(part.bounds, SYMBOLS[data])}
    whole = np.maximum(word_chars, 1)

    def in_repeats(size: int) -> tuple[np.ndarray, np.ndarray]:
        at = windows(words, size)
        often, later = repeats(runs.of(at, at + size) ^ salt[row[at]])
        return at[often], at[later]

    for size in NGRAM_LIMITS:
        often, later = in_repeats(size)
        if size == BASE_WINDOW:
            out["n_repeat_words"] = per_row(bounds, covered(often, size, len(row)))
        out[f"dup_{size}gram_share"] = per_row(bounds, chars * covered(later, size, len(row))) / whole

    # Lines: cut at line feeds and at text bounds; only lines that hold a word count.
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([part.bounds[:-1], feeds + 1]), kind="stable")
    line_row = np.searchsorted(part.bounds, starts, side="right") - 1
    ends = np.sort(np.concatenate([part.bounds[1:], feeds]), kind="stable")
    # A feed at the very end of a text opens an empty last line of that text, which holds no word.
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    full &= ends > starts
    starts, ends, line_row = starts[full], ends[full], line_row[full]
    _, later = repeats(text_hash.of(starts, ends) ^ salt[line_row])
    first_word, last_word = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    word_sums = np.concatenate([[0], np.cumsum(chars)])
    out["n_dup_lines"] = np.bincount(line_row[later], minlength=rows)
    repeated = np.bincount(line_row[later], weights=(word_sums[last_word] - word_sums[first_word])[later], minlength=rows)
    out["dup_line_share"] = repeated / whole
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in REPETITION_SCHEMA.split(", ")]
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for part in text_slices(texts):
            found = _measure(part)
            columns = [ids.slice(part.first, part.rows).cast(pa.int64())]
            columns += [pa.array(found[n].astype(np.float64 if n.endswith("share") else np.int64)) for n in names[1:]]
            yield pa.RecordBatch.from_arrays(columns, names)


def repetition_shares(docs: DataFrame) -> DataFrame:
    """Counts and repeated shares of every text of (doc_id, text)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_measure_batches, REPETITION_SCHEMA)


def repetition_verdicts(docs: DataFrame, ngram_limits: dict[int, float] = NGRAM_LIMITS,
                        line_limit: float = LINE_LIMIT, min_words: int = 20) -> DataFrame:
    """Add the verdict columns: base_failed for too few words or too many words
    in repeated eight-word runs, kept for texts that pass this and every limit."""
    shares = repetition_shares(docs)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passed = F.col("dup_line_share") <= line_limit
    for n, limit in ngram_limits.items():
        passed &= F.col(f"dup_{n}gram_share") <= limit
    return shares.withColumn("base_failed", base).withColumn("kept", ~base & passed)


def run_repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    return repetition_verdicts(read_table(spark, folder, "documents"))
