"""Counts against plain Python, and limits that follow the group."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from headway.llm import adaptive_rules as ar


def counts(text) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    extra = [(-1, "é a b c d é a b c d\n \n x|y\nx|y\n\x0b\n", "en", None, 0), (-2, "a b c d e", None, "s", 0), (-3, "x x x x x x", None, None, 0)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    given, found = sorted((r.doc_id, counts(r.text)) for r in docs.collect()), ar.apply_rules(docs).collect()
    assert sorted((r[0], tuple(r[1:6])) for r in found) == given
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    labels = spark.read.parquet(f"{odd}/labels.parquet").where("quality = 1").select("doc_id")
    good = ar.apply_rules(docs).where("not base_failed").join(labels, "doc_id", "left_semi")
    assert good.where("kept").count() > 0.98 * good.count()


def test_limits_follow_the_group(spark):
    words = " ".join(f"w{i}" for i in range(30))
    listing = " ".join(f"<w{i}>" for i in range(30))
    rows = [(i, words, "en", "prose") for i in range(300)] + [(i + 1000, listing, "en", "listings") for i in range(300)] + [(5000, listing, "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in ar.apply_rules(docs).where("not kept").collect()] == [5000]
    assert ar.apply_rules(docs.limit(0)).collect() == []


def test_verdicts_match_limits_worked_out_by_hand(spark):
    rng = random.Random(3)
    text = lambda symbols, words: " ".join(rng.choice(["<w>", "|x|"]) if rng.random() < symbols else "w" * rng.randint(1, 9) + str(i) for i in range(words))
    groups = [("en", "a", 0.0, 90), ("en", "b", 0.3, 60), ("en", None, 0.5, 5), (None, "a", 0.1, 30), ("de", "c", 0.8, 1)]
    rows = [(i, text(symbols if rng.random() < 0.9 else 0.9, rng.randint(5, 60)), lang, source) for lang, source, symbols, n in groups for i in range(n)]
    rows = [(i, *row[1:]) for i, row in enumerate(rows)]
    measured = {}
    for i, t, lang, source in rows:
        n, chars, symbols, lines, repeated = counts(t)
        measured[i] = (lang, source, symbols / max(chars, 1), chars / max(n, 1), repeated / max(n, 1), lines / max(n, 1)), n < 10 or 100 * repeated > 20 * n

    def fence(values, slack):
        values = sorted(values)
        low, high = (values[max(0, math.ceil(q * len(values)) - 1)] for q in (0.25, 0.75))
        return len(values), high + 3 * (high - low) + slack

    def limit(m, lang, source):
        slack, out = [0.05, 4.0, 0.1, 0.05][m], None
        for belongs in (lambda x: True, lambda x: x[0] == lang, lambda x: x[:2] == (lang, source)):
            n, own = fence([x[m + 2] for x, _ in measured.values() if belongs(x)], slack)
            out = own if out is None else (n * own + ar.WIDER_WEIGHT * out) / (n + ar.WIDER_WEIGHT)
        return out

    want = {i: not failed and all(x[m + 2] <= limit(m, *x[:2]) for m in range(4)) for i, (x, failed) in measured.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.kept for r in ar.apply_rules(docs).collect()}
    assert found == want and {True, False} == {want[i] for i in want if not measured[i][1]}
