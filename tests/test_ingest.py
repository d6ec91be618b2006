from __future__ import annotations

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brute import line_is_valid, split_line, type_line
from headway.operators import ingest
from headway.plans import queries
from headway.plans.batch import load_track_table, run_batch
from headway.schemas import TRACK_COLUMNS
from headway.sources.tables import read_table

BASE = "1,1,10.5,8.0,4.5,2.0,30.0,0.0,0.5,0.0,300.0,100.0,40.0,1.25,2.0,28.0,2,0,0,0,0,0,0,0,3"
HEADER = ",".join(TRACK_COLUMNS)


def _edit(frame: int, position: int | None = None, value: str | None = None, base: str = BASE) -> str:
    fields = base.split(",")
    fields[0] = str(frame)
    if position is not None:
        fields[position] = value
    return ",".join(fields)


# Seventeen edge cases of one base line: (line, kept?)
EDGE_LINES = [
    (_edit(1), True),
    (HEADER, False),
    ("", False),
    (",".join(_edit(4).split(",")[:24]), False),
    (_edit(5) + ",extra", True),
    (_edit(6, 14, ""), False),
    (_edit(7, 24, "3.0"), False),
    (_edit(8, 2, "abc"), False),
    (_edit(9, 2, '"10.5"'), True),
    (_edit(10, 1, " 1 "), True),
    (_edit(11, 2, "1e2"), True),
    (_edit(12, 14, "nan"), True),
    (_edit(13, 2, "1.5d"), False),
    (_edit(14, 2, '"10,5"'), False),
    (_edit(1), True),
    (_edit(16, 2, "inf"), True),
    (_edit(17, 2, "0x1p3"), False),
    # Further spellings: underscores, non-ASCII digits, 20-digit ints, signs, BOM, -0.
    (_edit(18, 1, "1_000"), False),
    (_edit(19, 1, "\uff11"), False),
    (_edit(20, 1, "00000000000000000001"), True),
    (_edit(21, 1, "99999999999999999999"), False),
    (_edit(22, 2, "-Infinity"), True),
    (_edit(23, 2, "+nan"), True),
    ("\ufeff" + _edit(24), False),
    (_edit(25, 2, "-0"), True),
    (_edit(26, 2, "5."), True),
    (_edit(27, 2, ".5"), True),
    (_edit(28, 2, "."), False),
    (_edit(29, 2, "1e"), False),
    (_edit(30, 2, '"1"0'), True),
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    rows = [("edge.csv", i + 1, line) for i, (line, _) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_validity_of_edge_lines(edge_lines):
    got = {r.line_no: r.valid for r in ingest.validate_track_lines(edge_lines).collect()}
    assert got == {i + 1: kept for i, (_, kept) in enumerate(EDGE_LINES)}


def test_typed_values_of_edge_lines(edge_lines):
    tracks = ingest.tracks_from_lines(edge_lines, keep=("line_no",)).collect()
    by_line = {r.line_no: r for r in tracks}
    assert by_line[11].x == 100.0
    assert math.isnan(by_line[12].ttc)
    assert by_line[9].x == 10.5
    assert by_line[10].id == 1
    assert math.isinf(by_line[16].x)
    assert by_line[20].id == 1
    assert math.copysign(1.0, by_line[25].x) == -1.0
    assert by_line[30].x == 10.0
    assert [r.line_no for r in tracks].count(1) == 1 and len(tracks) == sum(k for _, k in EDGE_LINES)


def test_csv_counts_agree_with_collect(spark, scratch):
    path = f"{scratch}/edge.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(line for line, _ in EDGE_LINES) + "\n")
    tracks = ingest.tracks_from_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    kept = sum(k for _, k in EDGE_LINES)
    assert tracks.count() == kept
    assert len(tracks.collect()) == kept


def _brute_by_line(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/track_lines.parquet").collect()
    return {(r.file, r.line_no): r.line for r in rows}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_split_type_validate_match_brute_force(spark, which, request):
    data_dir = request.getfixturevalue(which)
    lines = _brute_by_line(spark, data_dir)

    split = {(r.file, r.line_no): (r.n_fields, list(r.fields))
             for r in queries.split_track_lines(spark, data_dir).collect()}
    assert split == {k: (len(split_line(v)), split_line(v)) for k, v in lines.items() if v != ""}

    typed = {(r[0], r[1]): list(r[2:]) for r in queries.type_track_fields(spark, data_dir).collect()}
    for key, line in lines.items():
        if line == "":
            assert key not in typed
            continue
        expected = type_line(line)
        got = typed[key]
        assert [None if v is None else ("nan" if isinstance(v, float) and math.isnan(v) else v) for v in got] == \
               [None if v is None else ("nan" if isinstance(v, float) and math.isnan(v) else v) for v in expected], line

    valid = {(r.file, r.line_no): r.valid for r in queries.validate_track_lines(spark, data_dir).collect()}
    assert valid == {k: line_is_valid(v) for k, v in lines.items()}


def test_ingest_counts_by_file(spark, sf01):
    counts = queries.ingest_counts_by_file(spark, sf01).collect()
    lines = _brute_by_line(spark, sf01)
    for r in counts:
        mine = [v for (f, _), v in lines.items() if f == r.file]
        assert r.lines == len(mine)
        assert r.valid_lines == sum(line_is_valid(v) for v in mine)
        assert r.invalid_lines == r.lines - r.valid_lines


ODD_QUOTES = st.text(alphabet='ab,"1. ', max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(ODD_QUOTES, min_size=1, max_size=300))
def test_split_matches_brute_force_on_random_quoting(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = {r.line_no: list(r.fields) for r in ingest.split_track_lines(df, keep=("line_no",)).collect()}
    assert got == {i: split_line(line) for i, line in enumerate(lines) if line != ""}


def test_load_and_rerun_replace_tables(spark, scratch):
    csv = f"{scratch}/csv"
    os.makedirs(csv)
    # Made-up recording: a header, valid lines (one repeated) and a cut line.
    body = [HEADER, _edit(1), _edit(2), _edit(2), _edit(3, 14, "7.5"), _edit(4)[:20]]
    with open(f"{csv}/r1.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(body) + "\n")
    track_table, summary_table = f"{scratch}/t/tracks", f"{scratch}/t/summary"
    first = run_batch(spark, csv, track_table, summary_table).collect()
    second = run_batch(spark, csv, track_table, summary_table).collect()
    assert sorted(first) == sorted(second)
    assert read_table(spark, track_table).count() == 4
    assert len(second) == 1
    again = load_track_table(spark, csv, track_table)
    assert again.count() == 4
    assert again.columns == TRACK_COLUMNS


def test_plans_stay_in_the_jvm(spark, sf01):
    plan = queries.validate_track_lines(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    counts = ingest.ingest_counts_by_file(spark.read.parquet(f"{sf01}/track_lines.parquet"))
    explained = counts._jdf.queryExecution().executedPlan().toString()
    assert explained.count("Exchange") == 1


PLAIN_TOKEN = st.text(alphabet="0123456789eE.+- ", max_size=6)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(PLAIN_TOKEN, min_size=23, max_size=27), min_size=1, max_size=300))
def test_plain_line_casts_match_the_token_rules(spark, rows):
    lines = [",".join(tokens) for tokens in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    typed = {r[0]: list(r[1:]) for r in ingest.type_track_fields(df, keep=("line_no",)).collect()}
    for i, line in enumerate(lines):
        if line != "":
            assert typed[i] == type_line(line), line
    valid = {r.line_no: r.valid for r in ingest.validate_track_lines(df, keep=("line_no",)).collect()}
    assert valid == {i: line_is_valid(line) for i, line in enumerate(lines)}


def test_single_field_typing_matches_the_rules(spark, edge_lines):
    from pyspark.sql import functions as F

    from headway.functions.csv_fields import split_csv_line, typed_field

    fields = edge_lines.select("line_no", "line", split_csv_line(F.col("line")).alias("f"))
    typed = fields.select("line", *[typed_field(F.col("f"), k).alias(f"c{k}") for k in range(25)])
    for r in typed.collect():
        got = [("nan" if isinstance(v, float) and math.isnan(v) else v) for v in list(r)[1:]]
        want = [("nan" if isinstance(v, float) and math.isnan(v) else v) for v in type_line(r.line)]
        assert got == want, r.line


WIDE_TOKEN = st.text(alphabet='0123456789.eE+-, "_xnaifNAIty\t\u3000\u00a0', max_size=7)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(WIDE_TOKEN, min_size=24, max_size=26), min_size=1, max_size=200))
def test_typing_matches_the_rules_on_mixed_lines(spark, rows):
    lines = [",".join(tokens) for tokens in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    typed = {r[0]: list(r[1:]) for r in ingest.type_track_fields(df, keep=("line_no",)).collect()}
    for i, line in enumerate(lines):
        if line == "":
            continue
        got = [("nan" if isinstance(v, float) and math.isnan(v) else v) for v in typed[i]]
        want = [("nan" if isinstance(v, float) and math.isnan(v) else v) for v in type_line(line)]
        assert got == want, line


def test_batch_keyed_by_file_keeps_recordings_apart(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    # Made-up recordings that reuse vehicle id 1 with different speeds.
    for name, speed in (("r1.csv", "30.0"), ("r2.csv", "10.0")):
        with open(f"{scratch}/csv/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join([HEADER] + [_edit(k, 6, speed) for k in range(1, 5)]) + "\n")
    merged = run_batch(spark, f"{scratch}/csv", f"{scratch}/t/a", f"{scratch}/t/b").collect()
    assert [(r.id, r.average_velocity) for r in merged] == [(1, 20.0)]
    apart = run_batch(spark, f"{scratch}/csv", f"{scratch}/t/c", f"{scratch}/t/d", keys=("file", "id"))
    assert apart.columns[:2] == ["file", "id"]
    assert sorted((r.file.rsplit("/", 1)[-1], r.average_velocity) for r in apart.collect()) == [
        ("r1.csv", 30.0), ("r2.csv", 10.0)]
    assert read_table(spark, f"{scratch}/t/c").columns == ["file", *TRACK_COLUMNS]
