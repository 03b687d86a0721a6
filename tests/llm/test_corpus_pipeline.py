"""Stages of the corpus preparation on small tables made up here: nulls, repeated rows, ties and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "xx", None, len(t or "")) for i, t in texts], SCHEMA)


@pytest.mark.parametrize("labels", [[], [(1000, 1)], [(i, 1) for i in range(20)]])
def test_no_document_goes_without_labels_of_both_kinds(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [*((i, f"a plain text {i}") for i in range(20)), (20, None)])
    assert sorted(corpus_pipeline.without_toxic(spark, docs, str(tmp_path)).collect()) == sorted(docs.collect())


def test_one_near_copy_stays(spark):
    text = " ".join(WORDS[:120])
    docs = documents(spark, [(5, text), (3, text), (9, text + " end"), (7, " ".join(WORDS[200:300])), (8, None), (2, ""), (6, "one")])
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 6, 7}
    assert corpus_pipeline.without_near_copies(spark, docs.limit(0), "").count() == 0


def test_repeated_passages_go_and_empty_texts_stay(spark):
    shared = " ".join(WORDS[:30])
    docs = documents(spark, [(1, f"{shared} first"), (2, f"second {shared}"), (3, shared), (4, None), (5, ""), (6, "short  text")])
    kept = corpus_pipeline.without_repeated_passages(spark, docs, "")
    assert kept.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        1: (f"{shared} first", len(shared) + 6), 2: ("second", 6), 4: (None, 0), 5: ("", 0), 6: ("short  text", 11)}
    assert corpus_pipeline.without_repeated_passages(spark, docs.limit(0), "").count() == 0


def test_every_document_is_packed(spark):
    docs = documents(spark, [(1, " ".join(WORDS * 9)), (2, None), (3, ""), (3, ""), (4, "a b")])
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert sorted(r.doc_id for r in pieces if r.start == 0) == [1, 2, 3, 3, 4]
    assert sum(r.length for r in pieces if r.doc_id == 1) == next(r.doc_tokens for r in pieces if r.doc_id == 1)
