"""Stages of the corpus pipeline on repeated rows."""

import corpus_pipeline
from rows import PASSAGE

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, f"l{i}", "s", len(t or "")) for i, t in texts], SCHEMA)


def test_one_document_of_a_group_stays_if_rows_are_repeated(spark):
    docs = corpus(spark, [(1, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (3, "another text"), (4, None)])
    rows = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(1, PASSAGE), (3, "another text"), (4, None)]


def test_cutting_keeps_the_number_of_rows(spark):
    docs = corpus(spark, [(1, PASSAGE), (2, "é one"), (2, "é one"), (2, "two"), (3, f"new {PASSAGE}"), (4, None), (5, "")])
    rows = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text, r.lang, r.n_chars) for r in rows), key=str) == [
        (1, PASSAGE, "l1", len(PASSAGE)), (2, "two", "l2", 3), (2, "é one", "l2", 5), (2, "é one", "l2", 5),
        (3, "new ", "l3", 4), (4, None, "l4", None), (5, "", "l5", 0)]
