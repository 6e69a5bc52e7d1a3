"""Removing lines that many documents share.

Lines are compared without outer white space and without the case of A to Z. A
long line found in enough documents is kept only in the largest document id.

Only 128-bit line hashes are shuffled, never lines. They are range-partitioned
by (hash, document), which spreads even a line that every third document holds,
and sorted by document and position. Each partition then adds one row per hash
to the corpus-wide count. Back to the documents go only sparse bitmaps of the
lines to drop, 64 lines to a word.

Defined cases: null and empty texts are one empty line; a null doc_id counts as
one document that comes before all others; rows that share a doc_id count as one
document and lose the same lines; ties cannot occur, as one document is largest;
an empty table gives an empty result; other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.storage import read_table, saved

MIN_CHARS = 40
MIN_DOCUMENTS = 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only. Texts without other letters take the fast way."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _version(text: Column) -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line: hash halves, doc_id, version and position."""
    keys = F.transform(text_lines(_lower_ascii(F.col("text"))), lambda line: F.trim(line, F.lit(WHITE_SPACE)))
    hashed = F.transform(keys, lambda key, i: F.when(
        F.length(key) >= min_chars,
        F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), i.cast("int").alias("line"))))
    return docs.select("doc_id", _version(F.col("text")).alias("version"),
                       F.explode(F.filter(hashed, lambda h: h.isNotNull())).alias("h")
                       ).select("doc_id", "version", "h.*")


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document that loses lines: doc_id, version and a map from block number
    to the 64 bits of that block of lines, set where a line is dropped."""
    ranged = (_line_hashes(docs, min_chars)
              .repartitionByRange("h1", "h2", "doc_id")
              .sortWithinPartitions("h1", "h2", "doc_id", "version", "line"))
    by_document = saved(ranged.groupBy("h1", "h2", "doc_id")
                        .agg(F.collect_list(F.struct("version", "line")).alias("places")), "line-places")
    # Stored, so that the join below can split the documents of a very common line.
    shared = saved(by_document.groupBy("h1", "h2")
              .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_documents).drop("n"), "shared-lines")
    blocks = (by_document.join(shared, ["h1", "h2"])
              .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
              .select("doc_id", F.explode("places").alias("p"))
              .groupBy("doc_id", F.col("p.version").alias("version"), F.expr("p.line div 64").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, p.line % 64)")).alias("bits")))
    return blocks.groupBy("doc_id", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def without_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with their text reduced to the kept lines, and two more
    columns: n_lines before dropping and n_dropped."""
    drops = dropped_line_bitmaps(docs, min_chars, min_documents).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("dropped").alias("_dropped"))
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(F.col("_doc"))
                       & (_version(docs["text"]) == F.col("_version")), "left")
    lines = text_lines(docs["text"])
    kept = F.filter(lines, lambda line, i: F.expr("0L").eqNullSafe(
        F.coalesce(F.element_at("_dropped", F.floor(i / 64).cast("long")), F.lit(0).cast("long"))
        .bitwiseAND(_bit(i))))
    kept_text = F.when(F.col("_dropped").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    n_dropped = F.aggregate(F.coalesce(F.map_values("_dropped"), F.array().cast("array<bigint>")), F.lit(0),
                            lambda n, bits: n + F.bit_count(bits))
    others = [docs[c] for c in docs.columns if c != "text"]
    return joined.select(*others, kept_text.alias("text"), F.size(lines).cast("long").alias("n_lines"),
                         n_dropped.cast("long").alias("n_dropped")).select(*docs.columns, "n_lines", "n_dropped")


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (i % 64).cast("int"))


def line_dedup_digest(docs: DataFrame) -> DataFrame:
    kept = without_shared_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("kept_sha256"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup_digest(read_table(spark, folder, "documents"))
