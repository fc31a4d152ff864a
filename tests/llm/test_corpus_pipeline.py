"""The stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

RNG = np.random.default_rng(11)


def _text() -> str:
    return " ".join("".join(RNG.choice(list("abcdefghij"), 6)) for _ in range(80))


def test_only_near_duplicates_go_whatever_their_ids(spark):
    a, b, c, d, e = (_text() for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, d), (9, e), (8, e), (None, e), (7, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, a), (0, b), (7, c), (7, d), (8, e)])


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in left) == [(1, None), (4, None)]
    labelled = docs.union(spark.createDataFrame([(5, "more words", "en")], docs.schema))
    left = corpus_pipeline.identify_languages(spark, labelled, "").collect()
    assert sorted((r.doc_id, r.lang) for r in left) == [(1, "en"), (4, "en"), (5, "en")]


def test_no_sequence_mixes_languages(spark):
    langs = ["en", "de", None, "fr"]
    rows = [(i, _text(), langs[i % 4]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted((p.doc_id, p.lang) for p in pieces) == [(i, langs[i % 4] or "und") for i in range(40)]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        lang, end = sequences.get(p.sequence_id, (p.lang, 0))
        assert (lang, end) == (p.lang, p.offset)
        sequences[p.sequence_id] = lang, end + p.length
    assert max(end for _, end in sequences.values()) <= 4096
    assert len(sequences) < 40
