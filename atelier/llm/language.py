"""Language identification in two steps: the family first, then the language.

A text is described by its byte n-grams, hashed into a fixed number of slots. A
linear support vector machine per pair of families votes for the family, and one
per pair of languages within the family separates close relatives. Every machine
is trained with Spark's LinearSVC on a bounded sample of labelled texts; the
whole text of every document is scored.

Defined cases: a text that is null or has no letter is `und` with score 0;
labels that are null are not learned from; languages missing from the family
table form a family of their own; with a single language there is nothing to
separate and every text with letters gets it; ties go to the first name; repeated
rows are judged each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.bytescan import Slice, text_slices
from atelier.llm.storage import read_table, saved

# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"
SLOTS = 1 << 12
# Labelled texts that the machines learn from, per language.
TRAINING_TEXTS = 500
SVM_STEPS = 25


def _profiles(part: Slice) -> np.ndarray:
    """Rows x SLOTS: hashed counts of two- and three-byte runs in letters and
    spaces, lower-cased, scaled to unit length."""
    data = part.lower_ascii()
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    codes = np.where(letter, data, 32).astype(np.uint32)
    row = np.repeat(np.arange(part.rows), np.diff(part.bounds))
    out = np.zeros(part.rows * SLOTS, np.float64)
    for size in (2, 3):
        if len(codes) < size:
            continue
        run = codes[: len(codes) - size + 1].copy()
        for k in range(1, size):
            run = (run << np.uint32(8)) | codes[k : len(codes) - size + 1 + k]
        whole = row[: len(run)] == row[size - 1 :]
        slot = (run * np.uint32(0x9E3779B1)) >> np.uint32(20)
        out += np.bincount(row[: len(run)][whole] * SLOTS + slot[whole], minlength=len(out))
    out = np.sqrt(out.reshape(part.rows, SLOTS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _profile_slices(column: pa.Array) -> Iterator[tuple[Slice, np.ndarray]]:
    """Profiles of a column, a few hundred rows at a time."""
    for at in range(0, len(column), 256):
        for part in text_slices(column.slice(at, 256)):
            part.first += at
            yield part, _profiles(part)


def text_profiles(labelled: DataFrame) -> DataFrame:
    """Label and profile of every row of (label, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, profiles in _profile_slices(batch.column(1)):
                values = pa.array(profiles.ravel())
                bounds = pa.array(np.arange(part.rows + 1) * SLOTS, pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows),
                                                  pa.ListArray.from_arrays(bounds, values)], ["label", "profile"])

    return labelled.select("label", "text").mapInArrow(scan, "label string, profile array<double>")


@dataclass
class Duel:
    """A machine between two names: positive margins speak for the first."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


@dataclass
class LanguageModel:
    families: dict[str, tuple[str, ...]]
    family_duels: list[Duel]
    language_duels: dict[str, list[Duel]]


def _duels(samples: DataFrame, names: list[str], column: str) -> list[Duel]:
    trainer = LinearSVC(maxIter=SVM_STEPS, regParam=1e-4, standardization=False, featuresCol="features",
                        labelCol="target")
    out = []
    for first, second in combinations(sorted(names), 2):
        pair = samples.where(F.col(column).isin(first, second)).withColumn(
            "target", (F.col(column) == first).cast("double"))
        model = trainer.fit(pair)
        out.append(Duel(first, second, model.coefficients.toArray(), float(model.intercept)))
    return out


def _training_sample(labelled: DataFrame, training_texts: int) -> DataFrame:
    """Up to training_texts different texts with letters per language: label and text."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.xxhash64("text").alias("hash"), "text")
    hashes = saved(known.select("lang", "hash").distinct(), "labelled-texts")
    # A share of the hash range that holds several times the wanted texts, so that no
    # task sorts more than these, whatever the size of the corpus.
    shares = hashes.groupBy("lang").agg((F.lit(4.0 * training_texts) / F.count(F.lit(1))).alias("share"))
    pick = Window.partitionBy("lang").orderBy("hash")
    chosen = (hashes.join(shares, "lang")
              .where(F.pmod("hash", F.lit(1 << 40)) < F.col("share") * F.lit(float(1 << 40)))
              .select("lang", "hash", F.row_number().over(pick).alias("n")).where(F.col("n") <= training_texts))
    # At most training_texts short rows per language, so small enough to broadcast.
    return (known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
            .select(F.col("lang").alias("label"), "text"))


def train_language_model(labelled: DataFrame, families: dict[str, tuple[str, ...]] = FAMILIES,
                         training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit all machines on up to training_texts different texts per language, chosen by hash."""
    chosen = _training_sample(labelled, training_texts)
    family_of = {lang: family for family, langs in families.items() for lang in langs}
    profiles = saved(text_profiles(chosen), "language-profiles")
    langs = sorted(r[0] for r in profiles.select("label").distinct().collect())
    members: dict[str, tuple[str, ...]] = {}
    for lang in langs:
        family = family_of.get(lang, lang)
        members[family] = (*members.get(family, ()), lang)
    names = F.create_map(*[F.lit(x) for lang in langs for x in (lang, family_of.get(lang, lang))]) if langs else F.lit(None)
    samples = profiles.select("label", (names[F.col("label")] if langs else names).alias("family"),
                              array_to_vector("profile").alias("features")).cache()
    try:
        return LanguageModel(members, _duels(samples, list(members), "family"),
                             {family: _duels(samples, list(langs), "label") for family, langs in members.items()})
    finally:
        samples.unpersist()


def _votes(profiles: np.ndarray, names: tuple[str, ...], duels: list[Duel]) -> tuple[np.ndarray, np.ndarray]:
    """Winner of all duels per row, and how surely it won its closest duel."""
    names = sorted(names)
    if len(names) == 1:
        return np.zeros(len(profiles), int), np.ones(len(profiles))
    place = {name: i for i, name in enumerate(names)}
    wins, sure = np.zeros((len(profiles), len(names))), np.ones((len(profiles), len(names)))
    for duel in duels:
        chance = 1 / (1 + np.exp(-2 * (profiles @ duel.weights + duel.bias)))
        for name, c in ((duel.first, chance), (duel.second, 1 - chance)):
            wins[:, place[name]] += c >= 0.5 if name == duel.first else c > 0.5
            sure[:, place[name]] = np.minimum(sure[:, place[name]], c)
    best = np.argmax(wins + sure / 2, axis=1)
    return best, sure[np.arange(len(best)), best]


def language_column(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score for a text column."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def judge(profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = shared.value
        families = sorted(known.families)
        names, scores = np.full(len(profiles), UNDETERMINED, dtype=object), np.zeros(len(profiles))
        if families:
            family, sure = _votes(profiles, tuple(families), known.family_duels)
            for i, name in enumerate(families):
                rows = np.flatnonzero(family == i)
                langs = tuple(sorted(known.families[name]))
                lang, inner = _votes(profiles[rows], langs, known.language_duels[name])
                names[rows], scores[rows] = np.array(langs, dtype=object)[lang], np.minimum(sure[rows], inner)
        return names, scores

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        for part, profiles in _profile_slices(texts):
            rows = slice(part.first, part.first + part.rows)
            names[rows], scores[rows] = judge(profiles)
        spoken = has_letter.to_numpy(zero_copy_only=False).astype(bool)
        return pa.StructArray.from_arrays([pa.array(np.where(spoken, names, UNDETERMINED), pa.string()),
                                           pa.array(np.where(spoken, scores, 0.0))], ["lang_pred", "score"])

    return predicted(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def held_out(doc_id: Column) -> Column:
    """The third of documents that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_languages(docs: DataFrame) -> DataFrame:
    """The documents with held_out, lang_pred and score, learned from the other two thirds."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))).select("lang", "text"))
    return (docs.withColumn("language", language_column(model, F.col("text")))
            .withColumns({"held_out": held_out(F.col("doc_id")), "lang_pred": F.col("language.lang_pred"),
                          "score": F.col("language.score")}).drop("language"))


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    return with_languages(read_table(spark, folder, "documents")).select(
        "doc_id", "held_out", "lang_pred", "score")
