"""SentencePiece encoding against the library that defines it."""

from __future__ import annotations

import os
import random

import pytest

from feedlake.llm import corpus_jobs, pieces


@pytest.fixture(scope="module")
def vocab():
    return pieces.vocabulary(corpus_jobs.piece_model())


def test_ids_and_texts_equal_the_library(vocab):
    chance = random.Random(8)
    signs = [*" ▁ab\n\té😀ゼ梦-'.,0²½\x00ﬁé", "the", "ing", "  ", "<s>", "<0x0A>", "क्", "²."]  # made-up mixtures
    for _ in range(4000):
        text = "".join(chance.choices(signs, k=chance.randint(0, 60)))
        ids = vocab.encode(text)
        assert ids == vocab.library.encode(text)
        assert vocab.decode(ids) == vocab.library.decode(ids) == text.replace("▁", " ")


def test_long_runs_without_spaces(vocab):
    for text in ("a" * 200_000, " " * 100_000 + "x", "梦ゼ" * 50_000, "ab1" * 50_000):
        assert vocab.encode(text) == vocab.library.encode(text)


def test_rows(spark):
    rows = [(1, None, "x"), (1, "Repeated id", "y"), (None, "No id", None), (3, "", "z"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = pieces.encode_pieces(docs, corpus_jobs.piece_model()).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == [(0, "No id"), (1, ""), (1, "Repeated id"), (3, ""), (3, "")]
    assert all(r.agrees and bool(r.ids) == bool(r.decoded) for r in got)
    assert pieces.encode_pieces(docs.limit(0), corpus_jobs.piece_model()).count() == 0


def test_stored_documents(spark, data_dir):
    found = corpus_jobs.piece_ids(spark, os.path.join(data_dir, "sf0.01"))
    assert found.where("agrees").count() == found.count() > 0
