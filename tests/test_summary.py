from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import assert_same_rows, duckdb_rows
from headway.operators import summary
from headway.plans import queries
from headway.plans.sql import reference_sql
from headway.schemas import TRACK_COLUMNS

# Twelve made-up vehicles, each isolating one rule: id -> (ttc, xVelocity, xAcceleration).
# A single value stands for every frame.
NAN = float("nan")
GOLDEN = {
    1: ([2, 4, 6, 8, 100], [30, 32, 34, 36, 90], [0.5, 0.5, -0.5, 1.5, 9]),
    2: ([1, 2, 3, 7], [-20, -22, -24, -26], -0.25),
    3: ([0, 0, 5, 10], [10, 20, 30, 40], 1),
    4: ([0, 0, 0], [30, 31, 32], 0.5),
    5: ([-5, -4, -3], 30, 1),
    6: ([0, 0, 0, 0, 0.5], [20, 20, 20, 20, 40], 0),
    7: ([2, 4, 6, 8, 14], 2, 0),
    8: ([-40, -30, 2, 4, 6, 8, 30], [99, 99, 10, 10, 10, 10, 20], 0),
    9: ([50], 25, -1),
    10: ([1, 20, 22, 24, 26], [50, 30, 30, 30, 30], 0),
    11: ([1, 2, 3, 4, 5, 6, 7, 8, NAN], 30, 1),
    12: ([4, 4], [10, -10], 0),
}
# id -> (lower, upper, kept, average_velocity, average_acceleration, min_ttc, max_ttc)
EXPECTED = {
    1: (-2, 14, 4, 33, 0.5, 2, 8),
    2: (-1.625, 7.375, 4, -23, -0.25, 1, 7),
    3: (-9.375, 15.625, 4, 25, 1, 5, 10),
    4: (0, 0, 3, 31, 0.5, 0, 0),
    5: (-6, -2, 0, 0, 0, 0, 0),
    6: (0, 0, 4, 20, 0, 0, 0),
    7: (-2, 14, 5, 2, 0, 2, 14),
    8: (-45.5, 38.5, 5, 12, 0, 2, 30),
    9: (50, 50, 1, 25, -1, 50, 50),
    10: (14, 30, 4, 30, 0, 20, 26),
    11: (NAN, NAN, 0, 0, 0, 0, 0),
    12: (4, 4, 2, 0, 0, 4, 4),
}
# Alerts at tolerance 1: id -> risk
ALERTS = {1: 16.5, 2: 23.0, 3: 5.0, 8: 6.0, 10: 1.5}


def _rows():
    rows, frame = [], 0
    for vid, (ttc, vel, acc) in GOLDEN.items():
        n = len(ttc)
        vel = vel if isinstance(vel, list) else [vel] * n
        acc = acc if isinstance(acc, list) else [acc] * n
        for t, v, a in zip(ttc, vel, acc):
            frame += 1
            values = {c: 0.0 for c in TRACK_COLUMNS}
            values.update(frame=frame, id=vid, ttc=float(t), xVelocity=float(v), xAcceleration=float(a),
                          laneId=3)
            rows.append(tuple(int(values[c]) if c in ("frame", "id", "laneId") or c.endswith("Id")
                              else float(values[c]) for c in TRACK_COLUMNS))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    schema = ", ".join(f"{c} {'bigint' if c in ('frame', 'id', 'laneId') or c.endswith('Id') else 'double'}"
                       for c in TRACK_COLUMNS)
    return spark.createDataFrame(_rows(), schema)


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_golden_vehicles(golden):
    fences = {r.id: r for r in summary.ttc_fences(golden).collect()}
    means = {r.id: r for r in summary.mean_kinematics(golden).collect()}
    ranges = {r.id: r for r in summary.nonzero_ttc_range(golden).collect()}
    summaries = {r.id: r for r in summary.summarize_vehicles(golden).collect()}
    assert set(summaries) == set(GOLDEN)
    for vid, (lower, upper, kept, vel, acc, lo, hi) in EXPECTED.items():
        assert _same(fences[vid].lower, lower) and _same(fences[vid].upper, upper), vid
        assert means[vid].kept == kept, vid
        assert summaries[vid].average_velocity == pytest.approx(vel), vid
        assert summaries[vid].average_acceleration == pytest.approx(acc), vid
        assert (summaries[vid].min_ttc, summaries[vid].max_ttc) == (lo, hi), vid
        assert (ranges[vid].min_ttc, ranges[vid].max_ttc) == (lo, hi), vid
        assert means[vid].average_velocity == pytest.approx(vel), vid


def test_golden_alerts(spark, golden):
    from headway.operators.risk import alerts_from_summaries

    alerts = {r.id: r for r in alerts_from_summaries(summary.summarize_vehicles(golden)).collect()}
    assert {int(k): v.risk for k, v in alerts.items()} == pytest.approx(ALERTS)
    assert alerts["2"].avg_vel == 23.0 and alerts["2"].min_ttc == 1.0


@pytest.mark.parametrize("name", [
    "large_vehicle_quartiles", "ttc_quartiles", "ttc_fences", "filter_ttc_outliers", "vehicle_row_counts", "mean_kinematics",
    "nonzero_ttc_range", "summarize_vehicles", "summarize_vehicles_wide_fences", "vehicles_above_risk",
])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reports_match_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    actual = [tuple(r) for r in getattr(queries, name)(spark, data_dir).collect()]
    assert_same_rows(actual, duckdb_rows(data_dir, reference_sql(name)))


def test_filter_keeps_repeats_and_by_file_groups(spark, sf01):
    by_file = queries.summarize_vehicles_by_file(spark, sf01)
    assert by_file.columns == ["file", "id", "average_velocity", "average_acceleration", "min_ttc", "max_ttc"]
    rows = by_file.collect()
    assert len(rows) == len({(r.file, r.id) for r in rows})
    for r in rows:
        assert (r.min_ttc == 0 and r.max_ttc == 0) or 0 < r.min_ttc <= r.max_ttc


def test_wider_fences_keep_more(spark, sf01):
    frames = spark.read.parquet(f"{sf01}/vehicle_frames.parquet")
    narrow = {r.id: r.kept for r in summary.mean_kinematics(frames).collect()}
    wide = {r.id: r.kept for r in summary.mean_kinematics(frames, multiplier=3.0).collect()}
    assert all(wide[k] >= narrow[k] for k in narrow)


def test_results_ignore_order_and_partitioning(spark, golden):
    base = sorted(summary.summarize_vehicles(golden).collect())
    shuffled = golden.repartition(7).orderBy((golden.frame * 7919) % 101)
    assert sorted(summary.summarize_vehicles(shuffled).collect()) == base


def _brute_rank_ok(values, v, p):
    n = len(values)
    key = lambda x: (1, 0.0) if math.isnan(x) else (0, x)
    below = sum(1 for x in values if key(x) < key(v))
    at_most = sum(1 for x in values if key(x) <= key(v))
    return below <= p * n + 0.01 * n and at_most >= p * n - 0.01 * n


def test_approx_quartiles_rank_error(spark, odd):
    frames = spark.read.parquet(f"{odd}/vehicle_frames.parquet")
    by_id: dict[int, list[float]] = {}
    for r in frames.select("id", "ttc").collect():
        by_id.setdefault(r.id, []).append(r.ttc)
    approx = summary.ttc_quartiles_approx(frames).collect()
    assert len(approx) == len(by_id)
    for r in approx:
        values = by_id[r.id]
        assert any(_same(r.q1, x) for x in values) and any(_same(r.q3, x) for x in values)
        assert _brute_rank_ok(values, r.q1, 0.25) and _brute_rank_ok(values, r.q3, 0.75), r.id


def test_quartiles_of_a_heavy_vehicle(spark):
    from brute import summarize

    rng = random.Random(7)
    # Made-up heavy vehicle: many repeated zeros, negatives and a long tail, plus two short ones.
    ttc = [0.0] * 3000 + [rng.choice([-1.5, 2.25, 3.0]) for _ in range(1000)] + \
          [round(rng.uniform(0, 50), 2) for _ in range(2000)]
    rows = [(i, 1, t, 20.0 + (i % 7), 0.25 * (i % 3)) for i, t in enumerate(ttc)]
    rows += [(10_000 + i, 2, float(i), 30.0, 0.0) for i in range(5)]
    rows += [(20_000 + i, 3, float(i % 2), -30.0, 0.0) for i in range(4)]
    df = spark.createDataFrame(rows, "frame bigint, id bigint, ttc double, xVelocity double, xAcceleration double")
    want = summarize([tuple(r)[1:] for r in rows])
    found = {r.id: r for r in summary.summarize_vehicles(df).collect()}
    assert set(found) == {1, 2, 3}
    for vid, (_, vel, acc, lo, hi) in want.items():
        assert (found[vid].min_ttc, found[vid].max_ttc) == (lo, hi)
        assert found[vid].average_velocity == pytest.approx(vel) and found[vid].average_acceleration == pytest.approx(acc)
    quartiles = {r.id: (r.q1, r.q3) for r in summary.ttc_quartiles(df).collect()}
    assert quartiles[1] == tuple(np.percentile(ttc, [25, 75]))


def test_a_large_vehicle_stays_spread(spark, sf01):
    """No exchange or window of the rows themselves is keyed by the vehicle alone."""
    frames = spark.read.parquet(f"{sf01}/vehicle_frames.parquet")
    plan = summary.filter_ttc_outliers(frames)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_in#" in line or "_bucket#" in line for line in windows)


def test_buckets_follow_the_order_of_values(spark):
    tiny, huge = 5e-324, 1.7976931348623157e308
    values = [-math.inf, -huge, -3.0, -1e-300, -tiny, 0.0, tiny, 1e-300, 0.1, 1.0, 1.0000000000000002, 2.0, 3.0, huge, math.inf, NAN]
    values += [x for i in range(-50, 50) for x in (2.0**i, math.nextafter(2.0**i, 0), math.nextafter(2.0**i, math.inf))]
    df = spark.createDataFrame([(v,) for v in values], "ttc double").select("ttc", summary._bucket().alias("b"))
    buckets = [r.b for r in df.orderBy("ttc").collect()]
    assert buckets == sorted(buckets)


TTC = st.one_of(
    st.sampled_from([0.0, -0.0, -1.5, 2.25, 3.0, 7.5, 100.0, float("nan")]),
    st.integers(-500, 5000).map(lambda x: x / 100),
)
ROW = st.tuples(st.integers(1, 4), TTC, st.integers(-40, 40).map(float), st.integers(-8, 8).map(lambda x: x / 4))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=120))
def test_summaries_match_the_rule_on_random_tracks(spark, rows):
    from brute import summarize

    df = spark.createDataFrame(rows, "id bigint, ttc double, xVelocity double, xAcceleration double")
    got = {r.id: r for r in summary.mean_kinematics(df).collect()}
    ranges = {r.id: r for r in summary.nonzero_ttc_range(df).collect()}
    want = summarize(rows)
    assert set(got) == set(want)
    for vid, (kept, vel, acc, lo, hi) in want.items():
        assert got[vid].kept == kept, vid
        assert got[vid].average_velocity == pytest.approx(vel, rel=1e-12, abs=1e-12), vid
        assert got[vid].average_acceleration == pytest.approx(acc, rel=1e-12, abs=1e-12), vid
        assert (ranges[vid].min_ttc, ranges[vid].max_ttc) == (lo, hi), vid
        assert (lo == 0 and hi == 0) or 0 < lo <= hi


def test_composite_keys_equal_per_file_summaries(spark, sf01):
    """Summaries keyed by (file, id) equal summarising each file on its own by id."""
    from pyspark.sql import functions as F

    frames = spark.read.parquet(f"{sf01}/vehicle_frames.parquet").select(
        (F.col("frame") % 3).cast("string").alias("file"), "id", "ttc", "xVelocity", "xAcceleration"
    )
    together = summary.summarize_vehicles(frames, keys=("file", "id"))
    expected = []
    for f in ("0", "1", "2"):
        part = summary.summarize_vehicles(frames.where(F.col("file") == f))
        expected += [(f, *tuple(r)) for r in part.collect()]
    assert_same_rows([tuple(r) for r in together.collect()], expected)


def test_approximate_quartiles_with_nan_over_many_partitions(spark):
    """Sketches merged from 16 partitions keep the rank error within 1%, NaN above every number."""
    rng = random.Random(12)
    values = {v: [float("nan") if rng.random() < 0.03 else rng.uniform(-5, 50) for _ in range(400)] for v in range(60)}
    rows = [(v, x) for v, xs in values.items() for x in xs]
    rng.shuffle(rows)
    frames = spark.createDataFrame(rows, "id long, ttc double").repartition(16)
    for r in summary.ttc_quartiles_approx(frames).collect():
        ordered = sorted(values[r.id], key=lambda x: (x != x, x))
        for found, p in ((r.q1, 0.25), (r.q3, 0.75)):
            assert abs(ordered.index(found) + 1 - p * len(ordered)) <= 0.01 * len(ordered) + 1
