"""Personal data in texts: direct identifiers, and words that give them away.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by
pattern and checked. Other words may still point to the same person or machine.
How much a word t reveals of an identifier e is measured over the whole corpus as
the share of e's information that t carries:

    log2(p(t, e) / (p(t) p(e))) / log2(1 / p(e)),

with p as shares of distinct texts. Words above the upper limit are removed, words
above the lower one replaced by a general mark, wherever they occur: also far from
the identifier and in texts without it. Exact copies of a text count once, and a
word needs to be seen with an identifier in several texts. E-mail addresses are not
searched for words.

All steps are Spark expressions and joins. The patterns are possessive and start
only where a run of characters starts, so they need linear time on any text.

Defined cases: null and empty texts have no spans; rows that share doc_id and text
give the same result each; a null doc_id is an id like any other; an identifier
that every text holds tells nothing, so no word reveals it; an empty table gives an
empty result; other columns are ignored or, for sanitised, kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.storage import read_table, saved

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
WORD = r"(?<![\p{L}\p{N}_])\p{L}[\p{L}\p{N}_]*+"
# A word with what stands before it, and up to 16 of these.
STEP = r"[^\p{L}\p{N}_]*+([\p{L}\p{N}_]++)"
STRETCH = r"(?:[^\p{L}\p{N}_]*+[\p{L}\p{N}_]++){1,16}+"

MIN_TEXTS = 3
# Up to so many terms are sent to every task, so that no other word is shuffled.
BROADCAST_TERMS = 200_000
# Hash buckets that tell which texts may have copies: a million rows at most.
COPY_BUCKETS = 1 << 20
RUN_STRETCHES = 64
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.8
MARKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}


def _version(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (F.when(kind == "ip", value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(10, 15))
            .otherwise(True))


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches with the length of the gap before each. Splitting at a pattern and
    extracting it see the same matches, so gaps and matches alternate."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.transform(found, lambda value, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), value.alias("value")))


def identifiers(docs: DataFrame) -> DataFrame:
    """One row per checked identifier: doc_id, version of the text, kind, start and
    end in characters, and value."""
    text = F.col("text")
    numbers = F.when(text.rlike("[0-9]"), F.concat(*[
        F.coalesce(F.when(text.rlike(hint), _matches(text, kind, pattern)), F.array()) for kind, pattern, hint in (
            ("ip", IP, r"[0-9]\.[0-9]"), ("card", CARD, r"[0-9](?:[\x20-]?[0-9]){13}"), ("phone", PHONE, r"\+[0-9]"))]))
    emails = F.when(F.contains(text, F.lit("@")), _matches(text, "email", EMAIL))
    found = (docs.select("doc_id", _version(text).alias("version"), F.array(emails, numbers).alias("m"))
             .select("doc_id", "version", F.flatten(F.filter("m", lambda x: x.isNotNull())).alias("m"))
             .where(F.size("m") > 0).dropDuplicates(["doc_id", "version"])
             .select("doc_id", "version", F.inline("m")))
    in_order = Window.partitionBy("doc_id", "version", "kind").orderBy("i")
    placed = found.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_order))
    return placed.where(_is_valid(F.col("kind"), F.col("value"))).select(
        "doc_id", "version", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _words(text: Column) -> Column:
    """The different words of a text, as spelled, without those of e-mail addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, "@")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)))


def _words_together(texts: DataFrame, found: DataFrame, total: float, min_texts: int, limit: float) -> DataFrame:
    """Pairs (entity, term) that share at least min_texts texts and may pass the
    limit, with n_both and n_entity."""
    holders = found.select(F.xxhash64("kind", F.lower("value")).alias("entity"), "version").distinct()
    entities = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= min_texts)
    holders = saved(holders.join(entities, "entity"), "repeated-identifiers")
    terms = saved(texts.join(holders.select("version").distinct(), "version", "left_semi")
                  .select("version", F.explode(_words(F.col("text"))).alias("word"))
                  .select("version", F.lower("word").alias("term")).distinct(), "words-with-identifiers")
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_near")).where(F.col("n_near") >= min_texts)
    # A word occurs in n_near texts at least, and with the identifier in no more texts than
    # either has. That bound alone rules out common words before any pair is made.
    most = F.log2(F.lit(total) / F.greatest("n_near", "n_entity")) >= limit * F.log2(F.lit(total) / F.col("n_entity")) - 1e-9
    return (terms.join(counts, "term").join(holders.withColumnRenamed("version", "holder"),
                                            (F.col("version") == F.col("holder")) & most)
            .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both"), F.first("n_entity").alias("n_entity"))
            .where(F.col("n_both") >= min_texts))


def _to_join(terms: DataFrame) -> DataFrame:
    """A stored table of terms, sent to every task unless it is very large."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _texts_by_term(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """In how many different texts each wanted term occurs.

    Texts without copies are counted where they are read. Only those that may have
    copies, told by a bounded table of hash buckets, are compared by version."""
    bucket = F.pmod(F.col("version"), F.lit(COPY_BUCKETS)).alias("bucket")
    copied = (texts.groupBy("version").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(bucket).distinct())
    copied = F.broadcast(saved(copied, "copied-texts"))
    placed = texts.withColumn("bucket", bucket)

    def terms(of: DataFrame) -> DataFrame:
        return (of.select("version", F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("term"))
                .join(wanted, "term"))

    several = terms(placed.join(copied, "bucket", "left_semi")).distinct()
    single = terms(placed.join(copied, "bucket", "left_anti"))
    counts = [of.groupBy("term").agg(F.count(F.lit(1)).alias("n")) for of in (single, several)]
    return counts[0].unionByName(counts[1]).groupBy("term").agg(F.sum("n").alias("n_term"))


def revealing_terms(docs: DataFrame, found: DataFrame, min_texts: int = MIN_TEXTS,
                    limit: float = GENERALISE_FROM) -> DataFrame:
    """Terms above the limit, with the largest share of information that they reveal
    of any identifier."""
    texts = docs.where("text is not null").select(_version(F.col("text")).alias("version"), "text")
    total = float(texts.select("version").distinct().count())
    together = saved(_words_together(texts, found, total, min_texts, limit), "term-pairs")
    wanted = saved(together.select("term").distinct(), "possible-terms")
    spoken = _texts_by_term(texts, _to_join(wanted))
    revealed = F.try_divide(F.log2(F.col("n_both") * F.lit(total) / (F.col("n_term") * F.col("n_entity"))),
                            F.log2(F.lit(total) / F.col("n_entity")))
    return saved(together.join(spoken, "term").withColumn("revealed", revealed).where(F.col("revealed") >= limit)
                 .groupBy("term").agg(F.max("revealed").alias("revealed")), "revealing-terms")


def _term_spans(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Every occurrence of a revealing term: doc_id, version, start, end, kind and revealed."""
    # Stretches of a text follow each other without gaps. Their lengths are added up by runs of
    # stretches first, so the work grows with the text's length and no text leaves its row.
    def total(lengths: Column, start: Column, count: Column) -> Column:
        return F.aggregate(F.slice(lengths, (start + 1).cast("int"), count.cast("int")), F.lit(0), lambda a, b: a + b)

    run = F.lit(RUN_STRETCHES)
    cut = (docs.select("doc_id", _version(F.col("text")).alias("version"),
                       F.regexp_extract_all("text", F.lit(STRETCH), F.lit(0)).alias("parts")).where(F.size("parts") > 0)
           .withColumn("lengths", F.transform("parts", F.length))
           .withColumn("runs", F.transform(F.sequence(F.lit(0), F.floor((F.size("parts") - 1) / run).cast("int")),
                                           lambda r: total(F.col("lengths"), r * run, run))))
    placed = cut.select("doc_id", "version", F.inline(F.transform("parts", lambda part, i: F.struct(
        (total(F.col("runs"), F.lit(0), F.floor(i / run)) + total(F.col("lengths"), i - i % run, i % run)).alias("at"),
        F.regexp_extract_all(part, F.lit(STEP), F.lit(1)).alias("words"),
        F.transform(F.regexp_extract_all(part, F.lit(STEP), F.lit(0)), F.length).alias("steps")))))
    words = F.transform("words", lambda word, i: F.struct(
        F.lower(word).alias("term"), F.length(word).alias("length"),
        F.aggregate(F.slice("steps", F.lit(1), i + 1), F.lit(0), lambda a, b: a + b).alias("to")))
    return (placed.select("doc_id", "version", "at", F.inline(words)).join(_to_join(weights), "term")
            .withColumn("end", F.col("at") + F.col("to"))
            .select("doc_id", "version", (F.col("end") - F.col("length")).alias("start"), "end",
                    F.lit("term").alias("kind"), "revealed").distinct())


def private_spans(docs: DataFrame, min_texts: int = MIN_TEXTS, limit: float = GENERALISE_FROM) -> DataFrame:
    """Per distinct (doc_id, version) with findings: its spans in order of start,
    then kind. `reach` is where the spans before have ended; words within them are left out."""
    found = saved(identifiers(docs), "identifiers")
    added = _term_spans(docs, revealing_terms(docs, found, min_texts, limit))
    spans = found.select("doc_id", "version", "start", "end", "kind", F.lit(1.0).alias("revealed")).unionByName(added)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    before = Window.partitionBy("doc_id", "version").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return (spans.withColumn("rank", order)
            .withColumn("reach", F.coalesce(F.max("end").over(before), F.lit(0)))
            .where((F.col("kind") != "term") | (F.col("end") > F.col("reach")))
            .groupBy("doc_id", "version")
            .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "reach", "revealed"))).alias("spans")))


def with_private_spans(docs: DataFrame, min_texts: int = MIN_TEXTS, limit: float = GENERALISE_FROM) -> DataFrame:
    """The documents with their array of spans, empty where nothing was found."""
    spans = private_spans(docs.select("doc_id", "text"), min_texts, limit).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "spans")
    return (docs.withColumn("_own", _version(F.col("text")))
            .join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_version")), "left")
            .drop("_doc", "_version", "_own")
            .withColumn("spans", F.coalesce("spans", F.array())))


def sanitised(docs: DataFrame, min_texts: int = MIN_TEXTS, generalise_from: float = GENERALISE_FROM,
              remove_from: float = REMOVE_FROM) -> DataFrame:
    """The documents with identifiers masked and revealing words removed or masked."""
    text, marks = F.col("text"), F.create_map(*[F.lit(x) for pair in MARKS.items() for x in pair])
    apart = F.filter("spans", lambda s: s["end"] > s["reach"])
    pieces = F.transform(apart, lambda s: F.concat(
        F.substring(text, (s["reach"] + 1).cast("int"), F.greatest(F.lit(0), s["start"] - s["reach"]).cast("int")),
        F.when((s["kind"] == "term") & (s["revealed"] >= remove_from), "").otherwise(marks[s["kind"]])))
    end = F.coalesce(F.array_max(F.transform("spans", lambda s: s["end"])), F.lit(0)).cast("int")
    clean = F.concat(F.array_join(pieces, ""), F.substring(text, end + 1, F.length(text)))
    return with_private_spans(docs, min_texts, generalise_from).withColumn("text", clean).drop("spans")


def privacy_digest(docs: DataFrame) -> DataFrame:
    """Counts per kind, a hash of the identifiers' spans, and all spans as text."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return with_private_spans(docs.select("doc_id", "text")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        count("term"))


def run_privacy(spark: SparkSession, folder: str) -> DataFrame:
    return privacy_digest(read_table(spark, folder, "documents"))
