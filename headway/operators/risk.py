"""Scoring vehicle summaries for collision risk and turning risks into alerts.

risk = |average_velocity / min_ttc|: the absolute value of the signed mean speed divided by the
smallest kept time to collision. A summary is scored only when it carries a time to collision
(min_ttc != 0); dividing by zero is never attempted. An alert is a risk strictly above the
tolerance; NaN never qualifies. Every function here is a narrow projection or filter, so it runs
unchanged on batch and streaming DataFrames without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 1.0
# Tolerances reported when choosing an alerting threshold.
CANDIDATE_TOLERANCES = [0.0, 0.5, 1.0, 2.0, 5.0, 10.0, 100.0]


def has_ttc() -> Column:
    """True when max_ttc != 0 or min_ttc != 0 (null and NaN count as non-zero, -0 as zero)."""
    def nonzero(c: str) -> Column:
        return F.coalesce(F.col(c) != F.lit(0.0), F.lit(True))

    return nonzero("max_ttc") | nonzero("min_ttc")


def filter_has_ttc(summaries: DataFrame) -> DataFrame:
    """Summaries that carry a time-to-collision measurement, all columns unchanged."""
    return summaries.where(has_ttc())


def scorable() -> Column:
    """A summary can be scored: id, average_velocity and min_ttc present and min_ttc != 0."""
    return (
        F.col("id").isNotNull()
        & F.col("average_velocity").isNotNull()
        & F.col("min_ttc").isNotNull()
        & (F.col("min_ttc") != F.lit(0.0))
    )


def risk_columns() -> list[Column]:
    velocity, ttc = F.col("average_velocity"), F.col("min_ttc")
    return [
        F.col("id"),
        F.abs(F.try_divide(velocity, ttc)).alias("risk"),
        F.abs(velocity).alias("average_velocity"),
        ttc.alias("min_ttc"),
    ]


def score_risk(summaries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Risk rows (id, risk, average_velocity, min_ttc) of the scorable summaries.

    The has-TTC filter is implied: a summary with min_ttc = 0 is not scored whatever its max_ttc.
    """
    return summaries.where(scorable()).select(*keep, *risk_columns())


def above_tolerance(tolerance: float) -> Column:
    risk = F.col("risk")
    return (risk > F.lit(float(tolerance))) & ~F.isnan(risk)


def usable_risk() -> Column:
    return (
        F.col("id").isNotNull()
        & F.col("risk").isNotNull()
        & F.col("average_velocity").isNotNull()
        & F.col("min_ttc").isNotNull()
    )


def filter_by_risk(risks: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Usable risk rows with risk > tolerance, strictly; NaN never passes."""
    return risks.where(usable_risk() & above_tolerance(tolerance))


def project_alerts(risks: DataFrame) -> DataFrame:
    """Alert-table rows: id as decimal text, risk, avg_vel = average_velocity, min_ttc."""
    return risks.where(usable_risk()).select(
        F.col("id").cast("string").alias("id"),
        F.col("risk"),
        F.col("average_velocity").alias("avg_vel"),
        F.col("min_ttc"),
    )


def alerts_from_summaries(summaries: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """The alerts that scoring and alerting would produce for these summaries, as a batch."""
    return project_alerts(filter_by_risk(score_risk(summaries), tolerance))


def alert_counts_by_tolerance(
    risks: DataFrame, tolerances: list[float] | None = None
) -> DataFrame:
    """How many usable risk rows exceed each candidate tolerance: (tolerance, alerts).

    One pass with one partial aggregate per tolerance, so the whole input is read once.
    """
    tolerances = CANDIDATE_TOLERANCES if tolerances is None else tolerances
    usable = risks.where(usable_risk())
    counts = usable.agg(
        *[F.count_if(above_tolerance(t)).alias(f"t{i}") for i, t in enumerate(tolerances)]
    )
    pairs = [F.struct(F.lit(float(t)).alias("tolerance"), F.col(f"t{i}").alias("alerts"))
             for i, t in enumerate(tolerances)]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.tolerance", "p.alerts")
