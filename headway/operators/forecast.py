"""Warning before a vehicle comes into risk.

How often moments like the present one were followed by risk is counted over the track table. Moments
are alike when the vehicle closes in alike, keeps a like distance and was or wasn't at risk just before.
A vehicle's own future must not tell on it, so vehicles are dealt into groups and each is judged by
the other groups' vehicles only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.near_misses import at_risk
from headway.operators.risk import DEFAULT_TOLERANCE
from headway.operators.track_repair import PLACEHOLDER_ID
from headway.sources.tables import checkpointed

#: Frames of the next second, and of the last one that is looked back on.
HORIZON = 25
#: Tracks are looked through in stretches of this many frames, a power of two.
STRETCH_BITS = 12
#: Groups of vehicles, and how many average moments are added to each kind of moment.
GROUPS, PRIOR = 8, 50


def _moments(frames: DataFrame, tolerance: float) -> DataFrame:
    """``(id, frame, risky, closing, distance)`` per vehicle and frame; the last two are small whole numbers."""
    rate = F.nanvl(F.coalesce(F.try_divide(F.abs("xVelocity"), "ttc"), F.lit(0.0)), F.lit(0.0)) / tolerance
    closing = F.floor(F.greatest(F.lit(-2.0), F.least(F.lit(5.0), rate * 5)))
    distance = F.floor(F.log2(F.greatest(F.lit(1.0), F.least(F.lit(1024.0), F.col("dhw")))))
    ahead = F.col("precedingId") != 0
    return frames.where(F.col("id") != PLACEHOLDER_ID).groupBy("id", "frame").agg(
        F.max(F.coalesce(at_risk(tolerance), F.lit(False))).alias("risky"),
        F.coalesce(F.max(F.when(ahead, closing)), F.lit(-3)).cast("int").alias("closing"),
        F.coalesce(F.min(F.when(ahead, distance)), F.lit(-1)).cast("int").alias("distance"),
    )


def _outcomes(moments: DataFrame) -> DataFrame:
    """The moments without risk that a later one follows, with ``soon`` and ``before``: risk within a second.

    Stretches of frames are looked through on their own, each with a second of its neighbours, so
    no task needs all moments of a vehicle.
    """
    length = 2**STRETCH_BITS
    own, at = F.shiftright("frame", STRETCH_BITS), F.col("frame").bitwiseAND(F.lit(length - 1))
    last = F.max("last").over(Window.partitionBy("id")).alias("last")
    ends = moments.groupBy("id", own.alias("stretch")).agg(F.max("frame").alias("last")).select("id", "stretch", last)
    near = F.array(own, F.when(at < HORIZON, own - 1), F.when(at >= length - HORIZON, own + 1))
    spread = moments.withColumn("stretch", F.explode(F.array_compact(near))).withColumn("at", at + (own - F.col("stretch")) * length)
    order = Window.partitionBy("id", "stretch").orderBy("at")
    seen = spread.withColumn("soon", F.coalesce(F.max("risky").over(order.rangeBetween(1, HORIZON)), F.lit(False))).withColumn(
        "before", F.coalesce(F.max("risky").over(order.rangeBetween(-HORIZON, -1)), F.lit(False))
    )
    # Null when the last frame is too far away for a number.
    followed = F.coalesce(F.try_subtract("last", "frame") >= HORIZON, F.lit(True))
    return seen.where(~F.col("risky") & (F.col("stretch") == own)).join(ends, ["id", "stretch"]).where(followed)


def forecast_risk(frames: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """``(id, frame, soon, score)`` for every moment of a vehicle that is not at risk.

    ``score``, from 0 to 1, estimates how likely the vehicle comes into risk within the next second, and
    ``soon`` says whether it did. Moments are left out when the vehicle was not seen a second later or
    after. Without vehicles to compare with, the score is 0.
    """
    kind = ["closing", "distance", "before"]
    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS)).alias("group")
    rows = checkpointed(_outcomes(_moments(frames, tolerance)).select("id", "frame", "soon", *kind, group))
    # At most 9 x 12 x 2 kinds of moments for each group of vehicles.
    counts = rows.groupBy(*kind, "group").agg(F.count("*").alias("n"), F.count_if("soon").alias("hits"))
    groups = counts.groupBy("group").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    everyone, alike = Window.partitionBy(F.lit(0)), Window.partitionBy(*kind)
    others = lambda c, window: F.sum(c).over(window) - F.col(c)
    usual = groups.select("group", F.coalesce(F.try_divide(others("hits", everyone), others("n", everyone)), F.lit(0.0)).alias("usual"))
    score = (F.col("other_hits") + PRIOR * F.col("usual")) / (F.col("other_n") + PRIOR)
    scores = (
        counts.select(*kind, "group", others("hits", alike).alias("other_hits"), others("n", alike).alias("other_n"))
        .join(F.broadcast(usual), "group")
        .select(*kind, "group", score.alias("score"))
    )
    return rows.join(F.broadcast(scores), [*kind, "group"]).select("id", "frame", "soon", "score")
