"""Stages of the corpus pipeline on documents whose ids are missing or shared."""

import corpus_pipeline

WORDS = "river stone apple window garden silver morning paper yellow bridge summer".split()
TEXTS = [" ".join(f"{w}{k}" for w in WORDS * 3) for k in range(4)]


def test_unique_texts_stay_whatever_their_ids(spark):
    made = [(None, TEXTS[0]), (7, TEXTS[1]), (7, TEXTS[2]), (5, TEXTS[2]), (None, TEXTS[1]), (None, TEXTS[3])]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(None, TEXTS[0]), (7, TEXTS[1]), (5, TEXTS[2]), (None, TEXTS[3])}
    assert len(kept) == 4


def test_only_the_leaking_text_goes(spark, tmp_path):
    spark.createDataFrame([("a", TEXTS[0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    made = [(None, TEXTS[0]), (None, TEXTS[1]), (7, TEXTS[0]), (7, TEXTS[2])]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {made[1], made[3]}
