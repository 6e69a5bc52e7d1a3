"""English word stems and the word search built on them."""

import pytest

from atelier.functions.stemming import english_stem
from atelier.plans.search import run_word_search, searchable_texts, word_index, word_search

#: Words and their stems as the published description of the English stemmer lists them.
STEMS = {
    "consign": "consign", "consigned": "consign", "consigning": "consign", "consignment": "consign",
    "consist": "consist", "consistency": "consist", "consistently": "consist", "consisting": "consist",
    "consolation": "consol", "consolatory": "consolatori", "consolidate": "consolid", "consolingly": "consol",
    "consonant": "conson", "conspicuous": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir",
    "constable": "constabl", "constancy": "constanc", "knack": "knack", "knackeries": "knackeri", "knaves": "knave",
    "kneaded": "knead", "kneel": "kneel", "knees": "knee", "knell": "knell", "knightly": "knight", "knives": "knive",
    "knocking": "knock", "knots": "knot", "gas": "gas", "this": "this", "gaps": "gap", "kiwis": "kiwi", "ties": "tie",
    "cries": "cri", "hopping": "hop", "hoping": "hope", "luxuriated": "luxuri", "by": "by", "say": "say", "cry": "cri",
    "generate": "generat", "generic": "generic", "fitting": "fit", "fits": "fit", "fitted": "fit", "outfit": "outfit",
    "youth": "youth", "boyish": "boyish", "bed": "bed", "shed": "shed", "shred": "shred", "skies": "sky",
    "national": "nation", "happily": "happili", "falling": "fall", "agreed": "agre", "rate": "rate", "controlled": "control"}


@pytest.mark.parametrize("word,stem", STEMS.items())
def test_stems(word, stem):
    assert english_stem(word) == stem


def test_search_finds_every_inflection(spark):
    # Texts made up for this test.
    texts = spark.createDataFrame(
        [("article", "1", "Soft FITTING jacket"), ("article", "2", "soft outfit"), ("review", "1", "It fits, and it's softly\nlined"),
         ("review", "2", "fit-soft"), ("review", "3", ""), ("review", "4", "soft"), ("review", "5", "fitted, softness")],
        "source string, item_id string, content string")
    index = word_index(texts)

    def found(q):
        return {(r.source, r.item_id) for r in word_search(texts, index, q).collect()}
    assert found("soft fitting") == {("article", "1"), ("review", "1"), ("review", "2"), ("review", "5")}
    assert found("FIT") == found("fits") == found("soft fitting")
    assert found("outfit soft") == {("article", "2")}
    assert found(" - ") == set() and found("absent") == set()


def test_search_over_the_tables_matches_a_scan(spark, odd_dir):
    from atelier.sources.tables import Shop
    shop = Shop(spark, odd_dir)
    texts = searchable_texts(shop.articles, shop.reviews).collect()
    import regex
    expected = {(r.source, r.item_id, r.content) for r in texts
                if {"soft", "fit"} <= {english_stem(w) for w in regex.findall(r"[\p{L}\p{Nd}]+", r.content.lower())}}
    assert {tuple(r) for r in run_word_search(spark, odd_dir).collect()} == expected and expected
