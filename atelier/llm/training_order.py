"""Token files in training order: shuffled once, then read front to back.

All texts are tokenised and cut into sequences of equal length. A keyed Feistel
permutation gives every sequence its slot in the training order: it is a
bijection on a power of two, and numbers that fall outside the corpus are sent
through it again until they fall inside (cycle walking). So the order depends on
the key alone and any slot can be computed without a table.

Slots are range-partitioned into shards of equal length and written in order by
Spark's text writer, one record of fixed stride per sequence: its ids as
little-endian unsigned 16-bit integers, then one line feed. A reader that stopped
at slot s resumes at shard s // shard_sequences, byte (s % shard_sequences) * stride.

Defined cases: a null or empty text is one end-of-text token; repeated rows are
written each for itself; very long texts fill several sequences; the last
sequence of each input partition is padded with end-of-text tokens; an empty
table writes no shards; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.storage import read_table, saved
from atelier.llm.tokens import END_OF_TEXT, token_encoder, tokenizer_folder
from atelier.sources.streams import workspace

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
MAX_WRITE_TASKS = 20_000
ORDER_KEY = 20240229
ROUNDS = 4


def feistel_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 .. n-1, chosen by the key, applied to index."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    round_keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS).astype(np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for k in round_keys:
            mix = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mix >> np.uint64(32)) & low)
        return (left << np.uint64(half)) | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= n).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Running text of each input partition, cut into sequences: task, place in the
    task, the documents in it, the number of tokens before padding and the ids."""
    folder, size = tokenizer_folder(tokenizer), 2 * sequence_tokens
    names = ["task", "place", "doc_ids", "n_tokens", "tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, place = token_encoder(folder), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        rest, members, rows = b"", [], []

        def full(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(),
                                                             pa.binary()))], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4").astype("<u2").tobytes()
                stream, at = rest + ids, 0
                members.append(doc_id)
                while len(stream) - at >= size:
                    rows.append((task, place, members, sequence_tokens, stream[at : at + size]))
                    place, at = place + 1, at + size
                    members = [doc_id] if at < len(stream) else []
                rest = stream[at:]
                if len(rows) >= 1024:
                    yield full(rows)
                    rows = []
        if rest:
            padding = np.full((size - len(rest)) // 2, END_OF_TEXT, "<u2").tobytes()
            rows.append((task, place, members, len(rest) // 2, rest + padding))
        if rows:
            yield full(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "task long, place long, doc_ids array<long>, n_tokens long, tokens binary")


def in_training_order(sequences: DataFrame, key: int = ORDER_KEY) -> DataFrame:
    """Add the slot of every sequence of a stored table."""
    sizes = sequences.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    n = sizes.agg(F.sum("n")).first()[0] or 0
    # One row of two numbers per input partition, so small enough to broadcast.
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(feistel_slots(index.to_numpy(), n, key))

    return sequences.join(F.broadcast(before), "task").withColumn("slot", slot(F.col("before") + F.col("place"))).drop(
        "task", "place", "before")


def _squeezed(tokens: pa.Array) -> pa.Array:
    """Each sequence as a zstd frame: Spark's shuffle codec hardly shrinks token ids."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([pack(t.as_buffer()) for t in tokens], pa.binary())


def _restored(tokens: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t.as_buffer()) for t in tokens], pa.binary())


def write_shards(ordered: DataFrame, path: str, shard_sequences: int = SHARD_SEQUENCES) -> None:
    """Write the folder path with one file per shard, records in slot order. Slots
    run from 0 without gaps, so the ranges are known and nothing is sampled."""
    shard = F.expr(f"slot div {shard_sequences}")
    n_shards = -(-ordered.count() // shard_sequences) or 1
    shards_per_task = -(-n_shards // MAX_WRITE_TASKS)
    squeezed, restored = (F.arrow_udf(f, "binary") for f in (_squeezed, _restored))
    moved = (ordered.select(shard.alias("shard"), "slot", squeezed("tokens").alias("tokens"))
             .repartitionById(-(-n_shards // shards_per_task), F.expr(f"int(shard div {shards_per_task})")))
    (moved.select("shard", "slot", restored("tokens").cast("string").alias("value"))
     .sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").option("lineSep", "\n").text(path))


def read_shards(spark: SparkSession, path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Shard, place in the shard, number of tokens and checksum of every record."""
    stride = 2 * sequence_tokens + 1

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                sums = [zlib.crc32(data[at : at + stride - 1]) for at in range(0, len(data), stride)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(sums), pa.int64()), pa.array(range(len(sums)), pa.int64()),
                     pa.array(sums, pa.int64())], ["shard", "place", "tokens_crc32"])

    files = spark.read.format("binaryFile").load(path).select(F.col("shard").cast("long"), "content")
    return files.mapInArrow(records, "shard long, place long, tokens_crc32 long")


def materialise_training_order(docs: DataFrame, path: str, key: int = ORDER_KEY,
                               sequence_tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                               tokenizer: str | None = None) -> DataFrame:
    """Write all documents to shards under path; returns where each sequence lies."""
    ordered = in_training_order(saved(token_sequences(docs, sequence_tokens, tokenizer), "sequences", zstd_level=9), key)
    write_shards(ordered, path, shard_sequences)
    stride = 2 * sequence_tokens + 1
    return ordered.select("slot", F.expr(f"slot div {shard_sequences}").alias("shard"),
                          F.expr(f"slot % {shard_sequences} * {stride}").alias("byte_offset"), "n_tokens",
                          F.crc32("tokens").alias("tokens_crc32"), "doc_ids")


def run_training_order(spark: SparkSession, folder: str) -> DataFrame:
    return materialise_training_order(read_table(spark, folder, "documents"), workspace(spark, "training-order"))
