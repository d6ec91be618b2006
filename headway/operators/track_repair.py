"""Completing recordings whose tracker left something out.

Both jobs work on the typed lines of recordings with the columns ``file`` and ``line_no`` kept (see
``headway.operators.ingest.tracks_from_lines``), because ids and frame numbers start again in every
recording. Detections that the tracker could not tie to a vehicle all carry the same placeholder
id; they are no vehicle's track and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The id of detections that belong to no known vehicle.
PLACEHOLDER_ID = 1
#: Tracks are searched for gaps in stretches of this many frames, a power of two.
STRETCH_BITS = 12


def _finite(column: str) -> Column:
    return ~F.isnan(column) & (F.abs(F.col(column)) < F.lit(float("inf")))


def _ahead(rows: DataFrame, name: str, direction: int) -> DataFrame:
    """Add as ``name`` the nearest line further on in ``direction`` (1: greater x) with another id.

    In the order used here, everything further on comes first, and the line just before a position
    is the nearest one: of several at the same x the one approached fastest, then the least id. If
    that line has the id looked from, the last line before it with another id is the one wanted.
    """
    order = Window.partitionBy("file", "frame", "laneId").orderBy((F.col("x") * direction).desc(), (F.col("xVelocity") * direction).desc(), F.col("id").desc())
    line = F.struct("id", "x", "xVelocity")
    rows = rows.withColumn("_before", F.lag(line).over(order))
    rows = rows.withColumn("_other", F.last(F.when(F.col("_before.id") != F.col("id"), F.col("_before")), ignorenulls=True).over(order))
    # Both as they were where the position of a line begins.
    rows = rows.withColumn("_both", F.struct(F.col("_before").alias("nearest"), F.lag("_other").over(order).alias("other")))
    rows = rows.withColumn("_both", F.last(F.when(F.col("_before.x") != F.col("x"), F.col("_both")), ignorenulls=True).over(order))
    found = F.when(F.col("_both.nearest.id") != F.col("id"), F.col("_both.nearest")).otherwise(F.col("_both.other"))
    return rows.withColumn(name, found).drop("_before", "_other", "_both")


def derive_ttc(tracks: DataFrame) -> DataFrame:
    """Who drives ahead, how far, and the time to collision, worked out from positions alone.

    Returns ``(file, line_no, frame, id, precedingId, dhw, ttc)`` for every line with a finite ``x``
    and ``xVelocity``, repeated ones too. The vehicle ahead is the nearest one with another id in the
    same file, frame and lane, in the direction of travel. ``ttc`` is the distance over the closing
    speed: negative when the gap opens, 0 when it stays. Without a vehicle ahead, or when standing,
    all three values are 0.

    The lines are shuffled once, by file, frame and lane, and sorted there for each direction of
    travel; a lane in one frame holds as many vehicles as fit on the road.
    """
    columns = ["file", "line_no", "frame", "id", "laneId", "x", "xVelocity"]
    rows = tracks.where((F.col("id") != PLACEHOLDER_ID) & _finite("x") & _finite("xVelocity")).select(*columns)
    rows = _ahead(_ahead(rows, "_up", 1), "_down", -1)
    speed = F.col("xVelocity")
    rows = rows.withColumn("_ahead", F.when(speed > 0, F.col("_up")).when(speed < 0, F.col("_down")))
    distance = F.abs(F.col("_ahead.x") - F.col("x"))
    closing = (speed - F.col("_ahead.xVelocity")) * F.signum(speed)
    ttc = F.when(closing != 0, F.try_divide(distance, closing))
    zero = F.lit(0.0)
    return rows.select(
        "file", "line_no", "frame", "id", F.coalesce("_ahead.id", F.lit(0).cast("long")).alias("precedingId"),
        F.coalesce(distance, zero).alias("dhw"), F.coalesce(ttc, zero).alias("ttc"),
    )


def fill_track_gaps(tracks: DataFrame, longest: int = 25) -> DataFrame:
    """Positions and speeds for frames that are missing inside a vehicle's track.

    Returns ``(file, id, frame, x, y, xVelocity)`` for every frame of every run of at most
    ``longest`` missing frames between two that the vehicle has. Each value lies on the straight line
    between those of the two bordering frames, and is null where one of them is NaN or infinite. Of
    several lines for one frame, the first in the file counts.

    No task needs a whole track: stretches of frames are searched on their own, each with the
    first frames of the next one.
    """
    if not 0 < longest < 2**STRETCH_BITS:
        raise ValueError(f"gaps can have 1 to {2**STRETCH_BITS - 1} frames")
    values = ["x", "y", "xVelocity"]
    first = F.min(F.struct("line_no", *values)).alias("at")
    frames = tracks.where(F.col("id") != PLACEHOLDER_ID).groupBy("file", "id", "frame").agg(first)
    own, begins = F.shiftright("frame", STRETCH_BITS), F.col("frame").bitwiseAND(F.lit(2**STRETCH_BITS - 1)) < longest + 1
    stretches = F.when(begins, F.array(own, own - 1)).otherwise(F.array(own))
    order = Window.partitionBy("file", "id", "_stretch").orderBy("frame")
    following = (
        frames.withColumn("_stretch", F.explode(stretches))
        .withColumn("_next", F.lead(F.struct("frame", "at")).over(order))
        .where(F.col("_stretch") == own)
    )
    # Null when the two are too far apart for a number.
    steps = F.try_subtract("_next.frame", "frame")
    gaps = following.withColumn("_steps", steps).where(F.col("_steps").between(2, longest + 1))
    missing = gaps.withColumn("_step", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_steps") - 1)))

    def between(name: str) -> Column:
        a, b = F.col(f"at.{name}"), F.col(f"_next.at.{name}")
        known = F.abs(a) + F.abs(b) < F.lit(float("inf"))  # NaN counts as greater than infinity
        return F.when(known, a + (b - a) * F.col("_step") / F.col("_steps")).alias(name)

    return missing.select("file", "id", (F.col("frame") + F.col("_step")).alias("frame"), *[between(v) for v in values])
