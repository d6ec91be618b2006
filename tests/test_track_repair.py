"""Derived headways and filled gaps against plain Python."""

from __future__ import annotations

import math
import random

import pytest

from compare import assert_same_rows
from headway.operators import ingest, track_repair
from headway.plans import queries

SCHEMA = "file string, line_no long, frame long, id long, laneId long, x double, y double, xVelocity double"
COLUMNS = ["file", "line_no", "frame", "id", "laneId", "x", "y", "xVelocity"]


def _headways(rows):
    rows = [r for r in rows if r[3] != 1 and math.isfinite(r[5]) and math.isfinite(r[7])]
    lanes = {}
    for r in rows:
        lanes.setdefault((r[0], r[2], r[4]), []).append(r)
    out = []
    for file, line_no, frame, vehicle, lane, x, _, speed in rows:
        way = (speed > 0) - (speed < 0)
        ahead = [((o[5] - x) * way, -(speed - o[7]) * way, o[3]) for o in lanes[file, frame, lane] if o[3] != vehicle and (o[5] - x) * way > 0]
        distance, opening, other = min(ahead, default=(0.0, 0.0, 0))
        out.append((file, line_no, frame, vehicle, other, distance, distance / -opening if opening else 0.0))
    return out


def _filled(rows, longest=25):
    tracks = {}
    for r in sorted(rows, key=lambda r: r[1]):
        if r[3] != 1:
            tracks.setdefault((r[0], r[3]), {}).setdefault(r[2], (r[5], r[6], r[7]))
    out = []
    for key, frames in tracks.items():
        known = sorted(frames)
        for f, g in zip(known, known[1:]):
            for frame in range(f + 1, g) if g - f <= longest + 1 else ():
                pairs = zip(frames[f], frames[g])
                out.append((*key, frame, *(a + (b - a) * (frame - f) / (g - f) if math.isfinite(a) and math.isfinite(b) else None for a, b in pairs)))
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_given_recordings_match_plain_python(spark, which, request):
    data_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{data_dir}/track_lines.parquet")
    rows = [tuple(r) for r in ingest.tracks_from_lines(lines, keep=("file", "line_no")).select(*COLUMNS).collect()]
    assert_same_rows([tuple(r) for r in queries.derive_ttc(spark, data_dir).collect()], _headways(rows))
    assert_same_rows([tuple(r) for r in queries.fill_track_gaps(spark, data_dir).collect()], _filled(rows))


def test_crowded_lanes_and_odd_values(spark):
    rng = random.Random(3)
    nan, inf = float("nan"), float("inf")
    speeds, places = [10.0, 10.0, 12.5, 0.0, -0.0, -8.0, -9.5, nan, inf], [0.0, -0.0, 4.0, 4.0, 9.0, 15.5, -3.0, nan, -inf]
    rows = [(rng.choice("ab"), n, rng.randint(0, 9), rng.randint(1, 5), rng.randint(1, 2), rng.choice(places), 1.0, rng.choice(speeds)) for n in range(1_500)]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    assert_same_rows([tuple(r) for r in track_repair.derive_ttc(df).collect()], _headways(rows + rows[:20]))


@pytest.mark.parametrize("bits, longest", [(2, 3), (3, 5), (12, 25)])
def test_gaps_across_stretches(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(track_repair, "STRETCH_BITS", bits)
    rng = random.Random(bits)
    frames = [f for f in range(-90, 200) if rng.random() < 0.3] + [-(2**63), 2**63 - 1, 2**63 - 3]
    values = [1.0, 2.5, -7.0, float("nan"), float("inf")]
    rows = [("a", n, f, v, 1, rng.choice(values), float(n), 3.0) for n, (f, v) in enumerate((f, v) for f in frames + frames[:9] for v in (1, 2, 3))]
    found = track_repair.fill_track_gaps(spark.createDataFrame(rows, SCHEMA), longest)
    assert_same_rows([tuple(r) for r in found.collect()], _filled(rows, longest))


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert track_repair.derive_ttc(df).collect() == track_repair.fill_track_gaps(df).collect() == []
