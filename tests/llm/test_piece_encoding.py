"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from headway.llm import piece_encoding as pe


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pe.default_model())


@pytest.fixture(scope="module")
def encoder():
    return pe.Encoder(pe.Vocabulary.load(pe.default_model()))


def texts() -> list[str]:
    """Made-up texts: odd spacing, rare characters, long runs, and random strings over few letters."""
    rng = random.Random(3)
    out = ["", " ", "  ", "a", " a", "a ", "\n\n", "▁x ▁", "tab\there", "\u0000", "日本語 テキスト", "🙂🙂 ok", "aaaa" * 50, " " * 75, "ab" * 3000]
    out += ["naïve façade ﬁn", "x​y", "éé é", "====----====", "1234567890" * 4, "\r\n \r\n"]
    for alphabet in ("ab ", "the in on er", "aeinst ", "▁ x", "ng i", "éèà l", "=-_ *#", "日本 a\n", "0123 .,"):
        out += ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(250)]
    return out


def test_same_ids_and_text_as_the_library(library, encoder):
    for text in texts():
        ids = library.encode(text)
        assert encoder.encode(text) == ids, text
        assert encoder.decode(ids) == library.decode(ids), text


def test_decodes_any_ids(library, encoder):
    rng = random.Random(4)
    for _ in range(300):
        ids = rng.choices([*range(3, 259), *rng.choices(range(259, 32_000), k=200)], k=rng.randint(0, 12))
        assert encoder.decode(ids) == library.decode(ids), ids


def test_documents(spark, sf01, library):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = pe.encode_documents(docs, pe.default_model())
    given = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    rows = found.collect()
    assert len(rows) == len(given)
    for row in rows:
        assert row.ids == library.encode(given[row.doc_id]) and row.n_tokens == len(row.ids)
        assert row.decoded == library.decode(row.ids)


def test_null_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (2, "hi", "c"), (2, "hi", "c")], "doc_id long, text string, ids string")
    found = pe.encode_documents(docs, pe.default_model(), as_text=True).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in found) == [(0, 0, ""), (1, 0, ""), (2, 1, "hi"), (2, 1, "hi")]
    assert pe.encode_documents(docs.limit(0), pe.default_model()).collect() == []


def test_used_words_are_remembered_longest():
    made = []
    known = pe._Remembering(lambda word: made.append(word) or word.upper(), 20)
    for i in range(200):
        assert known["often"] == "OFTEN" and known[f"w{i}"] == f"W{i}"
        assert len(known) + len(known.older) <= 20
    assert made.count("often") == 1 and len(made) == 201
