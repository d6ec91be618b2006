"""Spans against Python's re, and strings that only look random. All secrets here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from headway.llm import secret_spans as ss

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base(text: str) -> list:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_spans_of_patterns(spark, sf01):
    rng = random.Random(6)
    parts = ["password", "Secret", "token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "= ", "AKIA", "AKIAABCDEFGH1234567", "abcdef0123456789", "deadbeef", "x" * 13, "é🙂", "\n", ".", "Z9", "a"]
    texts = [None, "", "é password = 'abcdefghijklmn'", "token=" + "ab" * 20_000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    docs = docs.union(spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("doc_id + 10000", "text", "''"))
    for r in ss.find_secrets(docs).select("doc_id", "text", "secrets").collect():
        assert [tuple(s) for s in r.secrets if s.kind < 3] == base(r.text or ""), r.text


def test_random_strings_are_found_and_names_left_alone(spark, sf01):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    name = "internationalisation-of-the-configuration"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(420)]
    rows = [(i, f"use token = {k} here") for i, k in enumerate(keys[:400])] + [(i + 1000, f"{name} value{i}") for i in range(400)]
    rows += [(i + 5000, f"we sent {k}, {name} and api_key={keys[0]}") for i, k in enumerate(keys[400:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ss.find_secrets(docs).where("doc_id >= 5000").collect()
    assert sum([s.kind for s in r.secrets] == [3, 0] for r in found) >= 19
    clean = ss.redact_secrets(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[1000] == f"{name} value0" and texts[0] == "use [SECRET] here"
    assert ss.redact_secrets(docs.limit(0)).collect() == []


def test_random_strings_are_found_among_given_documents(spark, sf01):
    # The keys are invented here; each stands in three documents, as copies of a text have it.
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(60)] + ["ghp_" + "".join(rng.choices(letters, k=36)) for _ in range(60)]
    keys += ["".join(rng.choices("0123456789ABCDEF", k=40)) for _ in range(60)]
    names = ["internationalisation-of-the-configuration", "MAXIMUM_NUMBER_OF_CONNECTIONS", "/usr/local/share/documentation/index", "-" * 40, "+-----+-----+-----+-----+", "2021-05-03-12-30-11-000"]
    given = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    planted = [(-1 - i, f"we sent {k} to them") for i, k in enumerate(keys * 3)] + [(-1000 - i, f"see {n} there") for i, n in enumerate(names)]
    found = ss.find_secrets(given.union(spark.createDataFrame(planted, given.schema))).select("doc_id", F.filter("secrets", lambda s: s["kind"] == 3).alias("random")).where("size(random) > 0")
    spans = {r.doc_id: [(s.start, s.stop) for s in r.random] for r in found.collect()}
    assert sum(spans.get(-1 - i) == [(8, 8 + len(k))] for i, k in enumerate(keys * 3)) >= 0.98 * 3 * len(keys)
    assert all(-1000 < doc < 0 for doc in spans)


def test_many_secrets_in_one_text(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    lines = [f"é password = '{rng.randbytes(9).hex()}' and {''.join(rng.choices(letters, k=40))} or" for _ in range(3_000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text, "kept"), (None, None, None)], "doc_id long, text string, secrets string")
    spans = ss.find_secrets(docs).where("doc_id = 1").first().secrets
    assert [tuple(s) for s in spans if s.kind < 3] == base(text)
    found = {(s.start, s.stop) for s in spans if s.kind == 3}
    strings = {m.span(1) for m in re.finditer(r"and (\S+) or", text)}
    assert found and found <= strings
    clean = {r.doc_id: r for r in ss.redact_secrets(docs).collect()}
    want, at = "", 0
    for start, _, stop in sorted(map(tuple, spans)):
        if start >= at:
            want += text[at:start] + "[SECRET]"
        at = max(at, stop)
    assert clean[1].text == want + text[at:] and clean[1].secrets == "kept" and clean[None].text is None
