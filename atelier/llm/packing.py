"""Packing pieces of documents into fixed-length training sequences.

Vector bin packing: every piece is a vector (tokens, one segment, loss-bearing
tokens) and every sequence has a limit for each of these. A sequence is filled
by taking, again and again, the piece that fits and whose vector has the largest
dot product with the room left, both as shares of the limits. Documents longer
than a sequence are first cut into full sequences and a rest.

Pieces are dealt by hash into groups of bounded expected size that are packed
independently, so no task sees the whole corpus; pieces of one document spread
over the groups. Within a group, pieces with equal vectors are handled together,
so the cost follows the number of different vectors.

Defined cases: a null or empty text is one end-of-text token; repeated rows are
packed each for itself; very long texts are cut; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.storage import read_table
from atelier.llm.tokens import END_OF_TEXT, token_encoder, tokenizer_folder

SEQUENCE_TOKENS = 1024
MAX_SEGMENTS = 256
PIECES_PER_GROUP = 8192

PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


def document_pieces(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every text and an end-of-text token, cut at multiples of the
    sequence length. In running text every token bears loss."""
    folder = tokenizer_folder(tokenizer)
    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, size = token_encoder(folder), END_OF_TEXT.to_bytes(4, "little"), 4 * sequence_tokens
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), size):
                    piece = ids[at : at + size]
                    n = len(piece) // 4
                    rows.append((doc_id, at // 4, n, n, zlib.crc32(piece), len(ids) // 4))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def fill_sequences(sizes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and place within the bin of every row of `sizes` (n x d whole
    numbers, none over its limit)."""
    kinds, kind, counts = np.unique(sizes, axis=0, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(kind.ravel(), kind="stable"), np.cumsum(counts)[:-1])
    shares, left = kinds / limits, counts.copy()
    bins, places = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room, bin_no, place, todo = limits.copy(), 0, 0, len(sizes)
    while todo:
        fits = (kinds <= room).all(axis=1) & (left > 0)
        best = int(np.argmax(np.where(fits, shares @ (room / limits), -1.0)))
        if not fits[best]:
            room, bin_no, place = limits.copy(), bin_no + 1, 0
            if not (left[(kinds <= limits).all(axis=1)] > 0).any():
                raise ValueError("a piece exceeds the limits of an empty sequence")
            continue
        left[best] -= 1
        row = members[best][left[best]]
        bins[row], places[row] = bin_no, place
        room, place, todo = room - kinds[best], place + 1, todo - 1
        if not (left[best] or todo % 512):  # forget kinds that are used up
            keep = left > 0
            kinds, shares, left = kinds[keep], shares[keep], left[keep]
            members = [m for m, k in zip(members, keep) if k]
    return bins, places


def pack_pieces(pieces: DataFrame, n_groups: int, sequence_tokens: int = SEQUENCE_TOKENS,
                max_segments: int = MAX_SEGMENTS, max_loss_tokens: int | None = None) -> DataFrame:
    """Give every piece a sequence and an offset. Limits hold at once for tokens,
    segments and loss-bearing tokens of a sequence."""
    limits = np.array([sequence_tokens, max_segments, max_loss_tokens or sequence_tokens])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group_no = int(group["group_no"].iloc[0])
        group = group.drop(columns="group_no").sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sizes = np.stack([group["length"], np.ones(len(group), np.int64), group["loss_tokens"]], axis=1)
        bins, places = fill_sequences(sizes, limits)
        group["sequence_id"] = bins * n_groups + group_no
        order = np.lexsort((places, bins))
        lengths, sequence = group["length"].to_numpy()[order], bins[order]
        before = np.cumsum(lengths) - lengths
        first = np.concatenate([[True], sequence[1:] != sequence[:-1]])
        offset = np.empty(len(group), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        group["offset"] = offset
        return group

    dealt = pieces.withColumn("group_no", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(n_groups)))
    return dealt.groupBy("group_no").applyInPandas(pack, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, max_segments: int = MAX_SEGMENTS,
                   tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; groups hold a few thousand documents at any corpus size."""
    n_groups = docs.select("doc_id").count() // PIECES_PER_GROUP + 1
    return pack_pieces(document_pieces(docs, sequence_tokens, tokenizer), n_groups, sequence_tokens, max_segments)


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents")).drop("loss_tokens")
