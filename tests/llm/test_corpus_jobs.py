"""Corpus jobs against plain Python on small texts made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from atelier.llm import (decontamination, language, line_dedup, packing, privacy, repetition, simhash, suffix_dedup,
                         training_order, url_filter)
from atelier.llm.tokens import TokenEncoder
from atelier.sources.streams import workspace

WORDS = "river stone apple window garden silver morning paper yellow bridge".split()
SCHEMA = "doc_id long, text string, lang string, source string, version long, places string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(j % 7) for i, j in zip(rng.integers(0, 10, n), rng.integers(0, 99, n)))


PASSAGE = prose(1, 60)
TEXTS = [(5, prose(2, 80)), (7, prose(2, 80)), (7, prose(2, 80)), (9, prose(3, 40) + "\n" + PASSAGE), (3, PASSAGE),
         (4, "\n".join([PASSAGE.upper() + " ", "x", PASSAGE])), (11, None), (12, ""), (13, " \n\t"), (14, "é ü 😀 ñ"),
         (None, PASSAGE), (15, prose(4, 30_000)), (16, "a" * 70_000), (17, "one"), (18, "ONE"), (19, PASSAGE + "  end "),
         (20, "<|endoftext|> mail me: ann@site.example  +1 (222) 333-4444\n\n  now")]


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns bear names that the jobs use inside.
    return spark.createDataFrame([(i, t, "en", "made-up", 1, "x") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def expected(made):
    return sorted(made, key=repr)


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_passages_are_cut_as_by_brute_force(docs, none):
    texts = [(2**63 - 1 if i is None else i, i, (t or "").encode()) for i, t in TEXTS if i != 16]
    first = {}
    for order, _, data in texts:
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(order, first.get(data[k : k + 50], order))
    made = []
    for order, doc_id, data in texts:
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < order:
                gone[k : k + 50] = b"\1" * 50
        made.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                     sha(bytes(c for c, g in zip(data, gone) if not g))))
    found = suffix_dedup.passage_dedup_digest(docs.where("doc_id is null or doc_id <> 16"))
    assert rows(found, "*") == expected(made)
    assert suffix_dedup.passage_dedup_digest(none).count() == 0


def test_shared_lines_stay_in_the_largest_document_only(spark, none):
    line = "A line of text that is long enough to count as shared"
    made = [(i, f"own {i}\n {line.upper() if i % 2 else line}\t\n") for i in range(5)] + [(9, None), (10, "")]
    found = line_dedup.without_shared_lines(spark.createDataFrame(made, "doc_id long, text string"))
    kept = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert kept[0] == ("own 0\n", 3, 1) and kept[3] == ("own 3\n", 3, 1)
    assert kept[4] == (made[4][1], 3, 0) and kept[9][1:] == (1, 0) and kept[10][1:] == (1, 0)
    four = spark.createDataFrame(made[:4], "doc_id long, text string")
    assert line_dedup.line_dedup_digest(four).agg({"n_dropped": "sum"}).first()[0] == 0
    assert line_dedup.line_dedup_digest(none).count() == 0


def test_fingerprint_groups_match_all_pairs(spark, docs, none):
    base = prose(5, 300).split()
    near = [(100 + i, " ".join(base[:i] + ["changed"] + base[i:])) for i in range(0, 300, 5)]
    all_docs = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    found = simhash.near_duplicate_groups(all_docs).toPandas()
    prints = np.array([int(x, 16) for x in found.fingerprint], np.uint64)
    linked = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    ids = found.doc_id.fillna(10**9).to_numpy()
    group = ids.copy()
    while True:
        new = np.array([group[row].min() for row in linked])
        if (new == group).all():
            break
        group = new
    assert (found.component_id.to_numpy() == group).all()
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.near_duplicate_groups(none).count() == 0


def test_large_buckets_link_like_all_pairs():
    rng = np.random.default_rng(0)
    prints = np.unique(rng.integers(0, 2**63, 40).astype(np.uint64)[:, None]
                       ^ (np.uint64(1) << rng.integers(0, 64, (40, 30)).astype(np.uint64)))
    left, right = simhash.links_within(prints, 4)
    assert all(int(a ^ b).bit_count() <= 4 for a, b in zip(left, right))
    assert len(prints) - len(left) == 40


def test_benchmark_windows_are_found(spark, docs, none):
    items = PASSAGE.split()
    benchmark = spark.createDataFrame(
        [("a", " ".join(items[5:25])), ("b", "One"), ("c", None), ("d", "--"), ("a", prose(8, 12)),
         ("e", " ".join([*items[30:34], "other", *items[35:40]]))], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.contamination_digest(docs, benchmark).collect() if r.doc_id}
    assert (found[3].n_words, found[3].n_hit, found[3].n_items, found[3].n_near_items) == (60, 20, 1, 1)
    assert found[3].items_sha256 == sha("a") and found[18].items_sha256 == sha("b") and found[17].n_hit == 1
    assert not found[5].contaminated and found[5].items_sha256 == sha("") and found[11].n_words == 0
    assert decontamination.contamination_digest(none, benchmark).count() == 0
    assert decontamination.contamination_digest(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_repetition_counts_match_plain_python(docs, none):
    def measure(doc_id, text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {}
        for run in runs:
            counts[run] = counts.get(run, 0) + 1
        hit = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
        full = [x for x in lines if re.search(r"[^\x20\x09-\x0D]", x)]
        return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(full) - len(set(full)), len(hit))

    found = repetition.repetition_verdicts(docs)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected(
        measure(*d) for d in TEXTS)
    assert {r.doc_id for r in found.where("kept").collect()} >= {3, 5, 7}
    assert repetition.repetition_verdicts(none).count() == 0


def test_packed_pieces_hold_all_tokens_once(docs, none):
    import tokenizers
    official = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    official.encode_special_tokens = True
    encoder = TokenEncoder(os.environ["TOKENIZER_DIR"])
    for text in [*(t for _, t in TEXTS if t and len(t) < 50_000), "a   b \n c\u00a0 d \u2003x  ", " 's don't, I'll.\n\nYes "]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == official.encode(text, add_special_tokens=False).ids
    found = packing.pack_documents(docs).toPandas()
    assert (found.groupby(["sequence_id"]).length.sum() <= packing.SEQUENCE_TOKENS).all()
    assert found.length.sum() == sum(len(encoder.encode(t)) // 4 + 1 for _, t in TEXTS)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    piece = found[(found.doc_id == 3)].iloc[0]
    assert piece.ids_crc32 == zlib.crc32(encoder.encode(PASSAGE) + bytes(4))
    assert packing.pack_documents(none).count() == 0


def test_all_limits_hold_in_every_sequence():
    rng = np.random.default_rng(3)
    sizes = np.stack([rng.integers(1, 60, 500), np.ones(500, int), rng.integers(0, 20, 500)], axis=1)
    limits = np.array([100, 4, 25])
    bins, _ = packing.fill_sequences(sizes, limits)
    for column, limit in enumerate(limits):
        assert np.bincount(bins, weights=sizes[:, column]).max() <= limit


def test_training_order_is_a_permutation_and_reads_back(spark, docs, none):
    for n in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.feistel_slots(np.arange(n), n, 7)) == list(range(n))
    path = workspace(spark, "order-test")
    where = training_order.materialise_training_order(docs, path, sequence_tokens=64, shard_sequences=50).cache()
    back = training_order.read_shards(spark, path, sequence_tokens=64)
    assert rows(where, "shard", "byte_offset", "tokens_crc32") == expected(
        (r.shard, r.place * 129, r.tokens_crc32) for r in back.collect())
    assert training_order.materialise_training_order(none, workspace(spark, "order-test")).count() == 0


def test_identifiers_and_the_words_that_reveal_them(spark, docs, none):
    made = [(i, f"w{i} hello Bigboss mail jane@corp.example or other people said about {i} things") for i in range(6)]
    made += [(i, f"other people said hello or about {i} mail things") for i in range(6, 66)]
    found = privacy.sanitised(spark.createDataFrame(made, "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[0].text == "w0 hello  mail [EMAIL] or other people said about 0 things" and found[9].text == made[9][1]
    digest = {r.doc_id: r for r in privacy.privacy_digest(docs).collect()}
    assert (digest[20].n_email, digest[20].n_phone, digest[20].spans) == (1, 1, "email:23:39,phone:41:58")
    assert digest[11].spans == "" and digest[11].base_sha256 == sha("")
    odd = "a@b.com_x@y.com 300.1.1.1 1.2.3.4.5.6.7.8 4111 1111 1111 1111 é+1234567890+ " + "9" * 5000 + "a." * 9000
    spans = privacy.privacy_digest(spark.createDataFrame([(1, odd)], "doc_id long, text string")).first().spans
    assert spans == "email:0:7,email:7:15,ip:26:33,ip:34:41,phone:63:74"
    assert privacy.privacy_digest(none).count() == 0


def test_revealing_words_are_masked_wherever_they_occur(spark):
    filler = "common words fill this line " * 8
    # Made-up people and addresses.
    made = [(i, f"Kowalski: jan@firm.example {filler}{i} asked Ann") for i in range(5)]
    made += [(5, f"Ann {filler}met KOWALSKI"), (6, "jan@firm.example")] + [(i, f"{filler}{i}") for i in range(7, 90)]
    found = privacy.sanitised(spark.createDataFrame(made, "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[0].text == f": [EMAIL] {filler}0  "
    assert found[5].text == f" {filler}met " and found[6].text == "[EMAIL]" and found[9].text == made[9][1]
    same = [(i, f"{i} Ann ann@firm.example") for i in range(5)]
    kept = privacy.sanitised(spark.createDataFrame(same, "doc_id long, text string")).orderBy("doc_id").first()
    assert kept.text == "0 Ann [EMAIL]"


def test_addresses(spark, none):
    made = {"https://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "x://free-bets.org/": ("free-bets.org", "/", None, "block"), "x://freebets.org/free": (
                "freebets.org", "/free", None, "allow"), "no scheme casino": ("", "", None, "block"),
            "x://notcom": ("notcom", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(made)], "page_id long, url string")
    found = url_filter.judge_addresses(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(made.values())


def test_held_out_languages_are_told_apart(spark, small_dir, docs, none):
    corpus = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held = language.with_languages(corpus).where("held_out and lang is not null").toPandas()
    assert (held.lang == held.lang_pred).mean() >= 0.95 and held.score.between(0, 1).all()
    one = {r.doc_id: r.lang_pred for r in language.with_languages(docs).collect()}
    assert one[3] == "en" and one[11] == one[12] == one[13] == "und"
    assert language.with_languages(none).count() == 0


def test_edited_copies_of_long_texts_keep_what_is_new(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(400)]
    base = draw.choices(words, k=300)
    texts = {}
    for doc_id in range(12):  # made-up copies of one text, each with a few other words
        copy = list(base)
        for _ in range(doc_id):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts[doc_id] = " ".join(copy[doc_id * 3 :])
    seen, wanted = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        runs = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        seen |= set(runs)
        wanted.append((doc_id, len(gone), sha(bytes(c for k, c in enumerate(data) if k not in gone))))
    found = suffix_dedup.passage_dedup_digest(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert rows(found, "doc_id", "n_removed", "kept_sha256") == expected(wanted)
