"""The corpus pipeline on tables with clashing column names, and on an empty one."""

import corpus_pipeline

WORDS = "river stone apple window garden silver morning paper yellow bridge summer".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["_row", "score", "lang_pred", "held_out", "language", "n_dropped", "n_lines", "component_id", "n_hit", "version", "line"]


def _documents(n: int) -> list[tuple]:
    texts = [" ".join(f"{w}{k}" for w in WORDS * 3) for k in range(n)]
    return [(k, t, "en", "made-up", len(t)) for k, t in enumerate(texts)]


def test_stages_keep_clashing_columns(spark, tmp_path):
    spark.createDataFrame([("a", _documents(4)[3][1])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(*d, *(f"{c} of {d[0]}" for c in CLASHING)) for d in _documents(4)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        expected = rows[:3] if name == "decontamination" else rows
        assert sorted(tuple(r) for r in docs.collect()) == expected, name
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()} == {0, 1, 2}


def test_whole_run_and_empty_table(spark, tmp_path):
    for n in (3, 0):
        folder = f"{tmp_path}/{n}"
        spark.createDataFrame(_documents(n), SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(n))
