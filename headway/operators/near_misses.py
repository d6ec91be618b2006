"""Where and when vehicles come dangerously close to the one ahead of them.

A track row is at risk when there is a preceding vehicle, the time to collision is positive and the
ratio of speed to it is above the alert tolerance. NaN never counts. These reports look at single
moments, so no outlier filter applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.components import connected_components
from headway.operators.risk import DEFAULT_TOLERANCE
from headway.operators.track_repair import PLACEHOLDER_ID

#: Frame numbers are cut into stretches of this length, so that one vehicle's rows spread out.
STRETCH = 4_096


def moment_risk() -> Column:
    """Speed over time to collision of a single track row; NaN without a time to collision."""
    return F.coalesce(F.abs(F.try_divide("xVelocity", "ttc")), F.lit(float("nan")))


def at_risk(tolerance: float = DEFAULT_TOLERANCE) -> Column:
    risk = moment_risk()
    return (F.col("precedingId") != 0) & (F.col("ttc") > 0) & ~F.isnan("ttc") & ~F.isnan(risk) & (risk > F.lit(tolerance))


def _runs(rows: DataFrame, keys: list[str], follows: Column) -> DataFrame:
    """Number the runs of ``rows`` per key: a new one starts wherever ``follows`` is not true."""
    order = Window.partitionBy(*keys).orderBy("first_frame")
    starts = F.when(follows, F.lit(0)).otherwise(F.lit(1))
    return rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))


def near_miss_episodes(frames: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Each longest run of frames in which a vehicle is at risk behind the same other vehicle.

    Returns ``(id, precedingId, first_frame, last_frame, frames, min_ttc, max_risk)``. Repeated rows
    and several rows of one frame count as one moment with the worst of their values.

    A placeholder id can hold a large part of all rows. Runs are therefore found within stretches
    of ``STRETCH`` frames first; only runs, at most half as many as a stretch has frames, are then
    joined across the stretches' ends, so no task holds all moments of a vehicle.
    """
    keys = ["id", "precedingId"]
    worst = [F.min("min_ttc").alias("min_ttc"), F.max("max_risk").alias("max_risk")]
    risky = frames.where(at_risk(tolerance)).select(*keys, "frame", F.col("ttc").alias("min_ttc"), moment_risk().alias("max_risk"))
    moments = risky.groupBy(*keys, "frame").agg(*worst).withColumn("_stretch", F.floor(F.col("frame") / STRETCH))
    # Frame number less rank stays the same as long as frames are consecutive.
    rank = F.row_number().over(Window.partitionBy(*keys, "_stretch").orderBy("frame"))
    spans = [F.min("frame").alias("first_frame"), F.max("frame").alias("last_frame")]
    pieces = moments.withColumn("_run", F.col("frame") - rank).groupBy(*keys, "_stretch", "_run").agg(*spans, *worst).drop("_run")
    # Only a piece that touches an end of its stretch can go on in the next one.
    inner = (F.pmod("first_frame", F.lit(STRETCH)) != 0) & (F.pmod("last_frame", F.lit(STRETCH)) != STRETCH - 1)
    previous = F.lag("last_frame").over(Window.partitionBy(*keys).orderBy("first_frame"))
    touching = pieces.where(~inner).withColumn("_previous", previous)
    joined = _runs(touching, keys, F.col("_previous") == F.col("first_frame") - 1).groupBy(*keys, "_run").agg(
        F.min("first_frame").alias("first_frame"), F.max("last_frame").alias("last_frame"), *worst
    )
    columns = [*keys, "first_frame", "last_frame", "min_ttc", "max_risk"]
    episodes = pieces.where(inner).select(*columns).unionByName(joined.select(*columns))
    length = (F.col("last_frame") - F.col("first_frame") + 1).alias("frames")
    return episodes.select(*keys, "first_frame", "last_frame", length, "min_ttc", "max_risk")


def risk_hotspots(frames: DataFrame, section: float = 20.0, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Per lane and stretch of road: how many vehicles passed, and how many were at risk there.

    Returns ``(laneId, section_start, vehicles, vehicles_at_risk)``. Sections are ``section`` metres
    long and start at its multiples. Rows without a finite ``x`` are left out. Vehicles are first
    reduced to one row per section where they are read, so neither a busy section nor a vehicle with
    many rows has to fit one task.
    """
    x = F.col("x")
    placed = frames.where(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    start = (F.floor(x / F.lit(section)).cast("double") * F.lit(section)).alias("section_start")
    passed = placed.groupBy("laneId", start, "id").agg(F.max(at_risk(tolerance)).alias("risky"))
    return passed.groupBy("laneId", "section_start").agg(F.count("*").alias("vehicles"), F.count_if("risky").alias("vehicles_at_risk"))


def risk_platoons(frames: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Vehicles that near misses join, directly or through others, to be reviewed as one incident.

    Returns ``(id, platoon_id, vehicles)`` for every vehicle that was at risk behind another one or had
    another one at risk behind it. ``platoon_id`` is the least id of the platoon and ``vehicles`` how many
    it has. The placeholder id of unknown vehicles joins nothing.
    """
    pairs = frames.where(at_risk(tolerance)).select(F.col("id").alias("a"), F.col("precedingId").alias("b"))
    known = pairs.where((F.col("a") != PLACEHOLDER_ID) & (F.col("b") != PLACEHOLDER_ID))
    found = connected_components(known)
    sizes = found.groupBy("component").agg(F.count("*").alias("vehicles"))
    return found.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("platoon_id"), "vehicles")
