"""Licences in the shapes in which they are copied."""

from __future__ import annotations

import os
import re
import shutil
import subprocess
import sys
from pathlib import Path

from headway.llm.license_digests import find_licenses
from headway.llm.license_texts import LICENSE_TEXTS


def test_copies_are_recognised(spark, sf01):
    mit = LICENSE_TEXTS[0][1]
    rows = [
        (1, mit), (2, "MIT License\n\nCopyright (c) 2019-2021 Some One\nAll rights reserved.\n\n" + mit.upper().replace("\n", "\n * ")),
        (3, mit.replace("sublicense", "sub-licence").replace(",", " ,")), (4, mit + " more"), (5, "Some words.\n  released UNDER the mit licence\nMore."),
        (6, None), (7, ""), (8, " \n.\n"), (8, "Licensed under the Apache License, Version 2.0"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    found = {(r.doc_id, r.license_id, r.line) for r in find_licenses(docs).collect()}
    assert found == {(1, "MIT", 0), (2, "MIT", 0), (3, "MIT", 0), (5, "MIT", 2), (8, "Apache-2.0", 0)}
    assert find_licenses(docs.limit(0)).collect() == [] and find_licenses(docs, docs.selectExpr("'x' as license_id", "text").limit(0)).collect() == []
    corpus = spark.read.parquet(f"{sf01}/documents.parquet")
    lines = [x for r in corpus.collect() for x in r.text.split("\n") if re.search(r"\b(GNU|MIT|Apache|CC) ", x)]
    assert find_licenses(corpus).count() == len(lines) > 0


def test_common_licenses_are_known(spark):
    common = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "ISC", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense"]
    whole = {name: max((t for n, t in LICENSE_TEXTS if n == name), key=len) for name in common}
    assert all(len(t) > 600 for t in whole.values())
    rows = [(i, "Copyright (c) 2020 Some One\n\n" + whole[name].replace("\n", "\n   ")) for i, name in enumerate(common)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where("line = 0")
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == list(enumerate(common))


def test_copyright_lines_and_broken_spellings(spark):
    mit = LICENSE_TEXTS[0][1]
    rows = [
        (1, "MIT License\n\nCopyright Some One\n\n" + mit), (2, "Copyright the Some Project Authors <a@example.org>\n" + mit),
        (3, mit.replace("NONINFRINGEMENT", "NON-\nINFRINGEMENT")), (4, mit.replace("sublicense", "sub-\nlicense")), (5, mit.replace("COPYRIGHT HOLDERS", "\nCopyright Holders")),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license_id, r.line) for r in found.collect()) == [(i, "MIT", 0) for i in range(1, 6)]


def test_texts_are_found_in_an_archive(tmp_path):
    import headway

    archive = shutil.make_archive(str(tmp_path / "headway"), "zip", Path(headway.__file__).parent.parent, "headway")
    code = "from headway.llm.license_texts import LICENSE_TEXTS as t; print(len(t), sum(len(x) for _, x in t))"
    out = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": archive}, cwd=tmp_path, capture_output=True, text=True, check=True)
    assert out.stdout.split() == [str(len(LICENSE_TEXTS)), str(sum(len(x) for _, x in LICENSE_TEXTS))]
