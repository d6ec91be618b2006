"""Forecasts of risk: outcomes against plain Python, and how well the scores rank them."""

from __future__ import annotations

import random

import pytest

from headway.operators import forecast

SCHEMA = "frame long, id long, precedingId long, xVelocity double, dhw double, ttc double"


def _outcomes(rows):
    risky, tracks = {}, {}
    for frame, vehicle, ahead, speed, _, ttc in rows:
        if vehicle != 1:
            tracks.setdefault(vehicle, set()).add(frame)
            if ahead != 0 and ttc > 0 and abs(speed / ttc) > 1:
                risky.setdefault(vehicle, set()).add(frame)
    return {
        (v, f): any(g in risky.get(v, ()) for g in range(f + 1, f + 26))
        for v, frames in tracks.items() for f in frames if f not in risky.get(v, ()) and max(frames) >= f + 25
    }


def _found(df) -> dict:
    rows = df.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    found = {(r.id, r.frame): r.soon for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tracks(spark, data_root, folder):
    frames = spark.read.parquet(f"{data_root}/{folder}/vehicle_frames.parquet")
    complete = frames.select("frame", "id", "precedingId", "xVelocity", "dhw", "ttc").dropna()
    assert _found(forecast.forecast_risk(complete)) == _outcomes([tuple(r) for r in complete.collect()])
    scored = forecast.forecast_risk(frames).toPandas()
    ranks, soon = scored.score.rank(), scored.soon.astype(bool)
    if scored[soon].id.nunique() >= 20:
        assert (ranks[soon].mean() - (soon.sum() + 1) / 2) / (~soon).sum() > 0.95


@pytest.mark.parametrize("bits", [5, 12])
def test_outcomes_across_stretches(spark, monkeypatch, bits):
    monkeypatch.setattr(forecast, "STRETCH_BITS", bits)
    rng = random.Random(bits)
    nan, inf = float("nan"), float("inf")
    rows = [
        (f, v, rng.choice([0, 7, 7]), rng.choice([30.0, -3.0, nan, inf]), rng.choice([0.0, 9.0, nan, inf]), 2.0 if rng.random() < 0.03 else rng.choice([0.0, 900.0, -4.0, nan]))
        for v in (1, 2, 3) for f in range(-200, 200) for _ in range(rng.choice([0, 1, 2]))
    ]
    rows += [(f, 4, 7, 1.0, 1.0, 9.0) for f in (-(2**63), 0, 2**63 - 1)]
    assert _found(forecast.forecast_risk(spark.createDataFrame(rows, SCHEMA))) == _outcomes(rows)


def test_one_vehicle_and_no_rows(spark):
    rows = [(f, 5, 7, 30.0, 9.0, 2.0 if f == 20 else 40.0) for f in range(60)]
    assert {r.score for r in forecast.forecast_risk(spark.createDataFrame(rows, SCHEMA)).collect()} == {0.0}
    assert forecast.forecast_risk(spark.createDataFrame([], SCHEMA)).collect() == []
