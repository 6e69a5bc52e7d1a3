"""The language stage of the corpus pipeline."""

import corpus_pipeline


def test_documents_without_any_label_are_kept(spark):
    made = [(1, "some words", None), (2, "more words", None), (3, "123", None), (4, None, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == made[:2]
