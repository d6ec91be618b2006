"""Repeated passages against looking up every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from headway.llm import repeated_passages as rp


def brute(texts: list, length: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if windows[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_cover_reaches_every_difference():
    assert {(a - b) % rp.PERIOD for a in rp.COVER for b in rp.COVER} == set(range(rp.PERIOD))


def test_same_words_removed_as_by_full_lookup(spark):
    rng = random.Random(5)
    words = [f"{c}{i}" for i in range(60) for c in ("a", "é", "日", "Z")]
    passages = [rng.choices(words, k=k) for k in (34, 35, 36, 50, 90, 35)]
    texts = [None, "", "  \n", " ".join(words[:35]), " ".join(words[:40]), "same " * 80, " ".join(words[:34])]
    for _ in range(40):
        text = rng.choices(words, k=rng.randint(0, 60))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            text[rng.randint(0, len(text)) :] = passage + rng.choices(words, k=rng.randint(0, 30))
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    texts += texts[9:12]
    for length in (35, 22):
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
        found = sorted(rp.remove_repeated_passages(docs, length).collect())
        assert [tuple(r)[1:] for r in found] == brute(texts, length)


def test_repeated_rows_null_keys_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, long), (1, long), (None, "a b"), (None, None), (2, "a b"), (2, long + " end")]
    found = rp.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_text) for r in found) == [
        (0, 0, 0, ""), (0, 2, 0, "a b"), (1, 50, 50, ""), (1, 50, 50, ""), (2, 2, 0, "a b"), (2, 51, 50, "end"),
    ]
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
