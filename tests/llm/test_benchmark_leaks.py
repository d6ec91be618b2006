"""Leaked items that the test plants, and retrieval against scoring every item."""

from __future__ import annotations

import random

import numpy as np

from headway.llm import benchmark_leaks as bl


def test_planted_items_are_found_and_nothing_else(spark, sf01):
    rng = random.Random(8)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    filler = [w for _, t in items for w in t.split()]
    rows, planted = [], set()
    for d in range(120):
        text = rng.choices(filler, k=rng.choice([0, 5, 300, 900]))
        if d % 3 == 0:
            item, leaked = rng.choice(items)
            words = leaked.split()
            if d % 2:
                words[rng.randrange(len(words))] = "changed"
            text[(at := rng.randint(0, len(text))) : at] = words
            planted.add((d, item))
        rows.append((d, " ".join(text), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (900, None), (None, ""), (901, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in bl.find_leaks(docs, benchmark).collect()}
    assert len(planted & found) >= 0.95 * len(planted) and found <= planted
    clean = bl.without_leaks(docs, benchmark)
    assert clean.count() == 120 - len({d for d, _ in found}) and clean.columns == docs.columns


def test_bounds_lose_no_item():
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.randint(3, 25))) for _ in range(150)]
    hashes = [next(bl.slices(bl.pa.array([t]))).hashes(lower=True) for t in texts]
    frequency = {}
    for h in hashes:
        for w in np.unique(h).view(np.int64).tolist():
            frequency[w] = frequency.get(w, 0) + 1
    index = bl.Index(list(range(150)), texts, frequency, 150, 14.0)
    for h in hashes:
        terms = np.unique(index.terms(h))
        score = np.zeros(150)
        for t in terms:
            score[index.item[index.first[t] : index.first[t + 1]]] += index.share[index.first[t] : index.first[t + 1]]
        items, shares = index.retrieve(index.terms(h))
        assert items.tolist() == np.flatnonzero(score >= bl.RETRIEVED).tolist()
        assert index.most[index.terms(h)].sum() >= shares.max() - 1e-9


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert bl.find_leaks(docs, none).collect() == []
    assert bl.find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b c")], none.schema)).collect() == []
    assert bl.without_leaks(docs, none).count() == 2


def test_every_item_that_stands_word_for_word_is_found(spark, sf01):
    # The signs around the items are made up, as markup or junk would leave them.
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").select("item_id", "text")
    around = [("", ""), ("one two ", ".$$$ three"), ("**", "**"), ("one «", "», two"), ("“", "”…\n")]
    rows = [(r.item_id * 10 + i, f"{a}{r.text}{b}") for r in items.collect() for i, (a, b) in enumerate(around)]
    found = {(r.doc_id, r.item_id) for r in bl.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert {(d, d // 10) for d, _ in rows} <= found


def test_bare_words():
    texts = ["(a) b-c, «é» - d.$$$", "$", "", "!x", "y“", "C2 — ..z"]
    parts = [p for limit in (1, 1000) for p in bl.slices(bl.pa.array(texts), limit, bare=True)]
    words = [[p.data[a:b].tobytes().decode() for a, b in zip(p.starts, p.ends)] for p in parts]
    assert sum(words[:-1], []) == words[-1] == ["a", "b-c", "é", "-", "d", "$", "x", "y", "C2", "—", "z"]


def test_short_items_and_rows_without_an_id(spark):
    item = "what is the capital of the made up country it is nowhere"
    items = spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes we can talk about it"), (None, "yes indeed"), (None, f"so {item} then"), (2, item), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in bl.find_leaks(docs, items).collect()} == {(None, 2), (2, 2)}
    assert sorted(r.text or "" for r in bl.without_leaks(docs, items).collect()) == ["", "yes indeed", "yes we can talk about it"]


def test_passages_are_scored_together(monkeypatch):
    rng = random.Random(5)
    items = [" ".join(f"w{rng.randrange(400)}" for _ in range(12)) for _ in range(60)]
    hashes = [next(bl.slices(bl.pa.array([t]))).hashes(lower=True) for t in items]
    frequency = {}
    for h in hashes:
        for w in np.unique(h).view(np.int64).tolist():
            frequency[w] = frequency.get(w, 0) + 1
    index = bl.Index(list(range(60)), items, frequency, 60, 12.0)
    passages = [index.terms(h) for h in hashes]
    numbers = np.repeat(np.arange(60), [len(p) for p in passages])
    cells, shares = index.retrieve(np.concatenate(passages), numbers)
    alone = [index.retrieve(p) for p in passages]
    assert cells.tolist() == [i * 60 + item for i, (found, _) in enumerate(alone) for item in found.tolist()]
    assert shares.tolist() == [s for _, found in alone for s in found.tolist()]

    calls = []
    retrieve = bl.Index.retrieve
    monkeypatch.setattr(bl.Index, "retrieve", lambda self, *a: calls.append(1) or retrieve(self, *a))
    docs = bl.pa.record_batch({"doc_id": list(range(60)), "text": items})
    found = [r for b in bl._search(type("Shared", (), {"value": index})())(iter([docs])) for r in b.to_pylist()]
    assert {(i, i) for i in range(60)} <= {(r["doc_id"], r["item_id"]) for r in found}
    assert len(calls) == 1
