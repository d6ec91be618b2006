"""Near misses against a plain-Python statement of their rules."""

from __future__ import annotations

import math
import random

import pytest

from compare import assert_same_rows
from headway.operators import near_misses
from headway.plans import queries

SCHEMA = "frame long, id long, precedingId long, laneId long, x double, xVelocity double, ttc double"
COLUMNS = ["frame", "id", "precedingId", "laneId", "x", "xVelocity", "ttc"]


def _risk(row):
    _, _, ahead, _, _, speed, ttc = row
    if ahead == 0 or not ttc > 0:
        return None
    risk = abs(speed / ttc)
    return risk if risk > 1 else None


def _episodes(rows):
    moments = {}
    for row in rows:
        risk = _risk(row)
        if risk is not None:
            moments.setdefault((row[1], row[2]), {}).setdefault(row[0], []).append((row[6], risk))
    out = []
    for (vehicle, ahead), frames in moments.items():
        for first in frames:
            if first - 1 not in frames:
                last = first
                while last + 1 in frames:
                    last += 1
                found = [x for f in range(first, last + 1) for x in frames[f]]
                out.append((vehicle, ahead, first, last, last - first + 1, min(t for t, _ in found), max(r for _, r in found)))
    return out


def _hotspots(rows):
    passed = {}
    for row in rows:
        if math.isfinite(row[4]):
            here = passed.setdefault((row[3], 20.0 * math.floor(row[4] / 20)), (set(), set()))
            here[0].add(row[1])
            if _risk(row) is not None:
                here[1].add(row[1])
    return [(*k, len(a), len(b)) for k, (a, b) in passed.items()]


def _platoons(rows):
    platoon = {}
    for row in rows:
        if _risk(row) is not None and 1 not in row[1:3] and row[1] != row[2]:
            joined = platoon.get(row[1], {row[1]}) | platoon.get(row[2], {row[2]})
            platoon.update(dict.fromkeys(joined, joined))
    return [(v, min(p), len(p)) for v, p in platoon.items()]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_given_tracks_match_the_rules(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/vehicle_frames.parquet").select(*COLUMNS).collect()]
    assert_same_rows([tuple(r) for r in queries.near_miss_episodes(spark, data_dir).collect()], _episodes(rows))
    assert_same_rows([tuple(r) for r in queries.risk_hotspots(spark, data_dir).collect()], _hotspots(rows))
    assert_same_rows([tuple(r) for r in queries.risk_platoons(spark, data_dir).collect()], _platoons(rows))


@pytest.mark.parametrize("stretch", [1, 2, 5, 4_096])
def test_runs_are_joined_across_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(near_misses, "STRETCH", stretch)
    rng = random.Random(stretch)
    nan, inf = float("nan"), float("inf")
    rows = [
        (f, v, rng.choice([0, 7, 7, 7, 8]), f % 2, rng.choice([-0.5, 0.0, 19.9, 20.0, nan, -inf]), rng.choice([30.0, -30.0, 1.0, nan, inf]), rng.choice([2.0, 3.0, 1e-3, 0.0, -1.0, nan, inf]))
        for v in (1, 2)
        for f in range(-40, 60)
        for _ in range(rng.choice([0, 3, 9]))
    ]
    rows += [(f, 3, 9, 1, 1.0, 30.0, 2.0) for f in range(-7, 23)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows([tuple(r) for r in near_misses.near_miss_episodes(df).collect()], _episodes(rows))
    assert_same_rows([tuple(r) for r in near_misses.risk_hotspots(df).collect()], _hotspots(rows))


def test_long_chains_and_the_placeholder(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)] + [(1, 100), (7, 1), (8, 8), (9, 0), (300, 200), (300, 201), (201, 300)]
    rows = [(0, a, b, 1, 0.0, 30.0, 2.0) for a, b in rng.sample(chain, len(chain))]
    assert_same_rows([tuple(r) for r in near_misses.risk_platoons(spark.createDataFrame(rows, SCHEMA)).collect()], _platoons(rows))


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert near_misses.risk_platoons(df).collect() == []
    assert near_misses.near_miss_episodes(df).count() == near_misses.risk_hotspots(df).count() == 0
