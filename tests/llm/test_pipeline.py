"""Stages of the corpus pipeline. All texts here are made up for the tests."""

import numpy as np

import corpus_pipeline
from exitpulse.llm import tokens
from exitpulse.llm.staging import staged

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_packed_sequences_hold_their_tokens(spark):
    docs = spark.createDataFrame([(1, "one small text", "en", "a", 14), (2, "word " * 5000, "en", "a", 25000)], DOCS)
    library = tokens.word_tokens(tokens.tokenizer_path()).library
    found = {}
    for r in corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {r.doc_id: [*library.encode(r.text, add_special_tokens=False).ids, 1] for r in docs.collect()}


def test_null_and_repeated_ids_lose_no_text(spark):
    texts = ["the first of some texts here", "a second one that is quite different", "third words about something else", "fourth and last of them all"]
    ids = [None, None, 7, 7]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts, strict=True)] + [(9, texts[2], "en", "a", 0), (5, texts[3], "en", "a", 0)]
    out = corpus_pipeline.one_of_each_group(spark, staged(spark.createDataFrame(rows, DOCS).repartition(3)), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == sorted(zip([0, 0, 7, 5], texts, strict=True))
