"""Per-vehicle summaries: exact quartiles, Tukey fences, the outlier filter and the trimmed means.

For each vehicle (rows sharing the key columns, ``id`` by default; repeated rows count each time):

* q1, q3: the exact, linearly interpolated 25th and 75th percentiles of all its ``ttc`` values,
  zeros and negatives included. Any NaN ``ttc`` makes both NaN.
* lower = q1 - m * (q3 - q1), upper = q3 + m * (q3 - q1), with m = 1.5 by default.
* A row is kept when lower <= ttc <= upper and ttc >= 0. A comparison with NaN is false, so a
  vehicle with a NaN ``ttc`` keeps nothing. Quartiles are taken before negatives are discarded.
* average_velocity, average_acceleration: signed means of ``xVelocity`` / ``xAcceleration`` over
  kept rows, rows with ``ttc = 0`` included. min_ttc, max_ttc: range of the kept non-zero ``ttc``.
  A vehicle with nothing kept gets 0 in all four.

Scale. A tracker's placeholder id can hold a tenth of all rows, so no step may bring the rows of one
vehicle together. Every vehicle takes the same plan: equal ``ttc`` values are counted where they are
read, and the values fall into buckets, ``BUCKETS`` for each doubling. The rows per bucket tell which
buckets hold the ranks that the quartiles need, and only the values of those are ranked. What a
vehicle's quartiles decide then travels back by vehicle and bucket, so that a large vehicle stays
spread over many tasks. One task sees at most the bucket counts of a vehicle, or the distinct values
of one bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FENCE_MULTIPLIER = 1.5
# Quartile positions as fractions of (n - 1).
Q1, Q3 = 0.25, 0.75
# Buckets of ttc values between a number and its double.
BUCKETS = 1_024
# Doubles lie between 2^-1075 and 2^1024; the sum of both bounds the number of a bucket.
_LOWEST, _HIGHEST = 1_075, 1_024
_NAN_BUCKET = (_LOWEST + _HIGHEST + 2) * BUCKETS

Keys = Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _bucket() -> Column:
    """A number that never falls when ``ttc`` grows; NaN has the greatest."""
    ttc = F.col("ttc")
    doublings = F.least(F.log2(F.abs(ttc)), F.lit(float(_HIGHEST))) + F.lit(float(_LOWEST))
    size = F.floor(doublings * F.lit(float(BUCKETS))) + F.lit(1)
    return F.when(F.isnan(ttc), F.lit(_NAN_BUCKET)).when(ttc == 0, F.lit(0)).when(ttc < 0, -size).otherwise(size)


def _interpolate(n: Column, p: float, a: Column, b: Column) -> Column:
    """(1 - f) a + f b at position p (n - 1), or a when the position is whole or a = b."""
    pos = (n - F.lit(1)).cast("double") * F.lit(p)
    lo, hi = F.floor(pos), F.ceil(pos)
    return F.when((lo == hi) | (a == b), a).otherwise((hi - pos) * a + (pos - lo) * b)


def _values(frames: DataFrame, keys: list[str]) -> DataFrame:
    """Per vehicle and distinct ``ttc`` value: its bucket, rows, and sums over those rows."""
    sums = [F.sum(c).alias(f"_{c}") for c in ("xVelocity", "xAcceleration") if c in frames.columns]
    return frames.groupBy(*keys, "ttc").agg(F.count("*").alias("_rows"), *sums).withColumn("_bucket", _bucket())


def _buckets(frames: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ``_in`` and ``_before`` each bucket of a vehicle, its ``rows`` and whether any is NaN."""
    counts = _values(frames.select(*keys, "ttc"), keys).groupBy(*keys, "_bucket").agg(F.sum("_rows").alias("_in"))
    vehicle = Window.partitionBy(*keys)
    return counts.select(
        *keys,
        "_bucket",
        "_in",
        (F.sum("_in").over(vehicle.orderBy("_bucket")) - F.col("_in")).alias("_before"),
        F.sum("_in").over(vehicle).alias("rows"),
        (F.max("_bucket").over(vehicle) == _NAN_BUCKET).alias("_has_nan"),
    )


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join on equal ``columns``, null counting as equal to null."""
    renamed = right.withColumnsRenamed({c: f"_right_{c}" for c in columns})
    match = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in columns]
    return left.join(renamed, match).drop(*[f"_right_{c}" for c in columns])


def _quartiles(frames: DataFrame, keys: list[str]) -> DataFrame:
    """Per vehicle: ``rows``, ``q1`` and ``q3``."""
    buckets = _buckets(frames, keys)
    ranks = {}
    for name, p in (("1", Q1), ("3", Q3)):
        position = (F.col("rows") - F.lit(1)).cast("double") * F.lit(p)
        ranks |= {f"_low{name}": F.floor(position), f"_high{name}": F.ceil(position)}
    wanted = F.lit(False)
    for rank in ranks.values():
        wanted |= (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_in"))
    values = _values(frames.select(*keys, "ttc"), keys)
    near = _same(values, buckets.where(wanted), [*keys, "_bucket"])
    upto = F.col("_before") + F.sum("_rows").over(Window.partitionBy(*keys, "_bucket").orderBy("ttc"))
    ranked = near.withColumn("_upto", upto)
    at = [F.max(F.when((r >= F.col("_upto") - F.col("_rows")) & (r < F.col("_upto")), F.col("ttc"))).alias(n) for n, r in ranks.items()]
    found = ranked.groupBy(*keys).agg(F.max("rows").alias("rows"), F.max("_has_nan").alias("_has_nan"), *at)
    quartile = lambda name, p: F.when(F.col("_has_nan"), F.lit(float("nan"))).otherwise(
        _interpolate(F.col("rows"), p, F.col(f"_low{name}"), F.col(f"_high{name}"))
    )
    return found.select(*keys, "rows", quartile("1", Q1).alias("q1"), quartile("3", Q3).alias("q3"))


def _with_fences(quartiles: DataFrame, multiplier: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    lower, upper = F.col("q1") - F.lit(multiplier) * iqr, F.col("q3") + F.lit(multiplier) * iqr
    return quartiles.withColumns({"iqr": iqr, "lower": lower, "upper": upper})


def _flagged(rows: DataFrame, frames: DataFrame, keys: list[str], multiplier: float) -> DataFrame:
    """``rows``, which have a ``_bucket``, with ``_keep``: whether their ``ttc`` passes the filter."""
    fences = _with_fences(_quartiles(frames, keys), multiplier).select(*keys, "lower", "upper")
    spread = _same(_buckets(frames, keys).select(*keys, "_bucket"), fences, keys)
    ttc, lower, upper = F.col("ttc"), F.col("lower"), F.col("upper")
    # Spark orders NaN above every number, so NaN fences are excluded explicitly.
    keep = ~F.isnan(lower) & ~F.isnan(upper) & (ttc >= lower) & (ttc <= upper) & (ttc >= F.lit(0.0))
    return _same(rows, spread, [*keys, "_bucket"]).withColumn("_keep", F.coalesce(keep, F.lit(False))).drop("lower", "upper")


def ttc_quartiles(frames: DataFrame, keys: Keys = ("id",)) -> DataFrame:
    """Per vehicle: exact interpolated ``q1`` and ``q3`` of all its ``ttc`` (NaN if any is NaN)."""
    keys = _keys(keys)
    return _quartiles(frames, keys).select(*keys, "q1", "q3")


def ttc_fences(frames: DataFrame, keys: Keys = ("id",), multiplier: float = DEFAULT_FENCE_MULTIPLIER) -> DataFrame:
    """Per vehicle: q1, q3, iqr = q3 - q1, lower and upper Tukey fences."""
    return _with_fences(ttc_quartiles(frames, keys), multiplier)


def filter_ttc_outliers(frames: DataFrame, keys: Keys = ("id",), multiplier: float = DEFAULT_FENCE_MULTIPLIER) -> DataFrame:
    """The rows kept by the outlier filter, unchanged, as often as they occur."""
    flagged = _flagged(frames.withColumn("_bucket", _bucket()), frames, _keys(keys), multiplier)
    return flagged.where("_keep").select(*frames.columns)


def _per_vehicle(frames: DataFrame, keys: Keys, multiplier: float, outputs: list[str]) -> DataFrame:
    """Per-vehicle aggregates of the kept rows, from distinct values with their counts and sums."""
    keys = _keys(keys)
    slim = frames.select(*keys, "ttc", "xVelocity", "xAcceleration")
    keep, rows = F.col("_keep"), F.col("_rows")
    kept = F.coalesce(F.sum(F.when(keep, rows)), F.lit(0))
    nonzero = F.when(keep & (F.col("ttc") != F.lit(0.0)), F.col("ttc"))
    mean = lambda c: F.coalesce(F.try_divide(F.sum(F.when(keep, F.col(f"_{c}"))), kept), F.lit(0.0))
    aggregates = {
        "rows": F.sum(rows),
        "kept": kept,
        "average_velocity": mean("xVelocity"),
        "average_acceleration": mean("xAcceleration"),
        "min_ttc": F.coalesce(F.min(nonzero), F.lit(0.0)),
        "max_ttc": F.coalesce(F.max(nonzero), F.lit(0.0)),
    }
    flagged = _flagged(_values(slim, keys), slim, keys, multiplier)
    return flagged.groupBy(*keys).agg(*[aggregates[o].alias(o) for o in outputs])


def summarize_vehicles(
    frames: DataFrame,
    keys: Keys = ("id",),
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
) -> DataFrame:
    """One Summary row per vehicle: keys, average_velocity, average_acceleration, min_ttc, max_ttc."""
    return _per_vehicle(
        frames, keys, multiplier,
        ["average_velocity", "average_acceleration", "min_ttc", "max_ttc"],
    )


def mean_kinematics(
    frames: DataFrame,
    keys: Keys = ("id",),
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
) -> DataFrame:
    """Per vehicle: rows ``kept`` and the signed means over them (0 when nothing is kept)."""
    return _per_vehicle(
        frames, keys, multiplier, ["kept", "average_velocity", "average_acceleration"]
    )


def nonzero_ttc_range(
    frames: DataFrame,
    keys: Keys = ("id",),
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
) -> DataFrame:
    """Per vehicle: least and greatest kept non-zero ``ttc``, both 0 when there is none."""
    return _per_vehicle(frames, keys, multiplier, ["min_ttc", "max_ttc"])


def vehicle_row_counts(
    frames: DataFrame,
    keys: Keys = ("id",),
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
) -> DataFrame:
    """Per vehicle: its ``rows`` and how many the outlier filter ``kept``."""
    return _per_vehicle(frames, keys, multiplier, ["rows", "kept"])


def large_vehicle_quartiles(frames: DataFrame, keys: Keys = ("id",), share_ppm: int = 10_000) -> DataFrame:
    """Vehicles holding more than ``share_ppm`` parts per million of all rows (1% by default),
    with their ``rows`` and exact ``q1``, ``q3``.

    A data-quality report: such vehicles are usually tracker placeholders whose rows are
    detections not tied to a real vehicle.
    """
    enough = frames.count() * share_ppm // 1_000_000
    return _quartiles(frames, _keys(keys)).where(F.col("rows") > F.lit(enough))


def ttc_quartiles_approx(frames: DataFrame, keys: Keys = ("id",), accuracy: int = 1_000) -> DataFrame:
    """Approximate q1, q3 per vehicle with rank error at most n / ``accuracy`` (0.1% by
    default, ten times inside a 1% budget, which keeps each vehicle's sketch small).

    ``percentile_approx`` keeps a bounded sketch per vehicle and merges sketches map-side, so a
    vehicle of any size costs memory proportional to ``accuracy`` only. Values are actual ``ttc``
    values (no interpolation), ordered with NaN above every number.
    """
    keys = _keys(keys)
    # Merging sketches misplaces NaN, so it travels as infinity, and infinity as the largest double.
    infinity, largest, nan = F.lit(float("inf")), F.lit(sys.float_info.max), F.lit(float("nan"))
    ttc = F.when(F.isnan("ttc"), infinity).when(F.col("ttc") == infinity, largest).otherwise(F.col("ttc"))
    q = F.percentile_approx(ttc, F.array(F.lit(Q1), F.lit(Q3)), accuracy)
    back = lambda v: F.when(v == infinity, nan).when(v == largest, infinity).otherwise(v)
    return frames.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, back(F.col("_q")[0]).alias("q1"), back(F.col("_q")[1]).alias("q3")
    )


__all__ = [
    "DEFAULT_FENCE_MULTIPLIER",
    "filter_ttc_outliers",
    "large_vehicle_quartiles",
    "mean_kinematics",
    "nonzero_ttc_range",
    "summarize_vehicles",
    "ttc_fences",
    "ttc_quartiles",
    "ttc_quartiles_approx",
    "vehicle_row_counts",
]
