"""Review text and rating jobs against reference SQL."""

import pytest

from atelier.plans import reviews as rv
from tests.oracle import assert_matches, duck

CASES = [
    ("reviews_enriched", rv.run_reviews_enriched, rv.REVIEWS_ENRICHED_SQL),
    ("clean_text", rv.run_clean_text, rv.CLEAN_TEXT_SQL),
    ("split_sentences", rv.run_split_sentences, rv.SPLIT_SENTENCES_SQL),
    ("spam_flags", rv.run_spam_flags, rv.SPAM_FLAGS_SQL),
    ("text_lengths", rv.run_text_lengths, rv.TEXT_LENGTHS_SQL),
    ("sentiment_from_rating", rv.run_sentiment_from_rating, rv.SENTIMENT_FROM_RATING_SQL),
    ("parse_aspects", rv.run_parse_aspects, rv.PARSE_ASPECTS_SQL),
    ("ngram_counts", rv.run_ngram_counts, rv.NGRAM_COUNTS_SQL),
    ("word_frequencies", rv.run_word_frequencies, rv.WORD_FREQUENCIES_SQL),
    ("sentiment_summary", rv.run_sentiment_summary, rv.SENTIMENT_SUMMARY_SQL),
    ("product_review_features", rv.run_product_review_features, rv.PRODUCT_REVIEW_FEATURES_SQL),
    ("review_activity", rv.run_review_activity, rv.REVIEW_ACTIVITY_SQL),
    ("review_leaders", rv.run_review_leaders, rv.REVIEW_LEADERS_SQL),
    ("rating_sentiment_mismatch", rv.run_rating_sentiment_mismatch, rv.RATING_SENTIMENT_MISMATCH_SQL),
    ("article_rating", rv.run_article_rating, rv.ARTICLE_RATING_SQL),
    ("verified_reviews", rv.run_verified_reviews, rv.VERIFIED_REVIEWS_SQL),
    ("similar_reviews_rule", rv.run_similar_reviews_rule, rv.SIMILAR_REVIEWS_RULE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)


def test_clean_text_is_idempotent(spark):
    # Made-up review texts with markup, URLs, accents and emoji.
    rows = [(1, "Great FIT!! see https://shop.example/x?y=1 <b>wow</b> café 😀"), (2, None), (3, "   ")]
    df = spark.createDataFrame(rows, "review_id long, review_text string")
    once = rv.clean_text(df)
    twice = rv.clean_text(once.withColumnRenamed("clean_text", "review_text"))
    got = {r[0]: r[1] for r in once.collect()}
    assert got == {1: "great fit see b wow b caf", 2: None, 3: ""}
    assert {r[0]: r[1] for r in twice.collect()} == got


def test_spam_signals_on_edge_texts(spark):
    # Made-up texts: one word, one repeated word, a run of four letters, normal prose.
    rows = [(1, "ok"), (2, "bad bad bad"), (3, "soooo nice fit"), (4, "nice fit and colour"), (5, None)]
    df = spark.createDataFrame(rows, "review_id long, review_text string")
    got = {r["review_id"]: r for r in rv.spam_flags(df).collect()}
    assert got[1]["is_spam"] and got[2]["is_spam"] and got[3]["is_spam"]
    assert not got[4]["is_spam"] and got[5]["is_spam"]
    assert got[2]["repeat_ratio"] == 1.0 and got[2]["repetitive"]
    assert got[5]["n_words"] == 0 and got[5]["repeat_ratio"] == 0.0
