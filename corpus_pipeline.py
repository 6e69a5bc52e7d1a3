"""The standard preparation of a training corpus, stage by stage.

Every stage takes (spark, docs, folder), works on all documents that its
predecessor kept and returns the columns of documents; the last returns packed
pieces. Stages are written as Parquet and read again in between, so a failed run
resumes at a stage and no plan spans more than one.

Ids may be missing or shared: every row is kept or dropped for itself. Only the
count of documents that share a line goes by id. Other columns than those of
documents are kept as they are, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.decontamination import contamination_report
from atelier.llm.language import UNDETERMINED, with_languages
from atelier.llm.line_dedup import without_shared_lines
from atelier.llm.packing import pack_documents
from atelier.llm.simhash import near_duplicate_groups
from atelier.llm.storage import read_table, saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_other_columns_apart(stage: Stage) -> Stage:
    """The stage sees columns that do not belong to documents under neutral names, so
    that none of them clashes with a column that the stage adds."""
    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        neutral = [c if c in DOCUMENT_COLUMNS else f"other_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), folder).toDF(*docs.columns)
    return apart


@_with_other_columns_apart
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters; a missing label is filled in where labels of other
    documents tell the language, and stays null otherwise."""
    known = with_languages(docs.where(F.col("text").rlike(r"\p{L}")))
    told = F.when(F.col("lang_pred") != UNDETERMINED, F.col("lang_pred"))
    return known.withColumn("lang", F.coalesce("lang", told)).select(*docs.columns)


@_with_other_columns_apart
def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines that many documents share. Documents left without
    any text go."""
    kept = without_shared_lines(docs)
    return (kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number `_row` of their own, stored so that it stays the same."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


@_with_other_columns_apart
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one
    without an id only where the whole group has none."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (rows.select("_row", "doc_id").join(groups, "_row")
             .groupBy("component_id").agg(F.min_by("_row", order).alias("_row")))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


@_with_other_columns_apart
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    rows = _numbered(docs)
    report = contamination_report(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaks = report.where("n_hit > 0").select(F.col("doc_id").alias("_row"))
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all remaining documents with their place in training sequences."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
