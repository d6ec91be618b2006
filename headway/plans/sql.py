"""Reference SQL for the reports, in DuckDB's dialect, over views named after the input tables.

Each statement states a report's result directly from its definition (ranks by ``row_number``,
explicit interpolation, explicit NaN guards) rather than by the plan the Spark code uses, so the
test suite can compare the two. They are written for small test tables, not for production use.
"""

from __future__ import annotations

# NaN test that does not rely on column statistics (DuckDB folds isnan() on Parquet columns
# whose statistics record no NaN).
def _nan(expr: str) -> str:
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


# Per vehicle: n, has_nan, exact quartiles q1, q3 and the fences at a multiplier, over
# vehicle_frames. {multiplier} is substituted below.
_FENCES_CTE = """
ranked AS (
    SELECT id, ttc,
           row_number() OVER (PARTITION BY id ORDER BY ttc) - 1 AS r
    FROM vehicle_frames
),
stats AS (
    SELECT id, count(*) AS n, bool_or({nan_ttc}) AS has_nan,
           CAST(count(*) - 1 AS DOUBLE) * 0.25 AS p1,
           CAST(count(*) - 1 AS DOUBLE) * 0.75 AS p3
    FROM vehicle_frames GROUP BY id
),
picked AS (
    SELECT s.id, s.n, s.has_nan, s.p1, s.p3,
           max(CASE WHEN r.r = floor(s.p1) THEN r.ttc END) AS a1,
           max(CASE WHEN r.r = ceil(s.p1) THEN r.ttc END) AS b1,
           max(CASE WHEN r.r = floor(s.p3) THEN r.ttc END) AS a3,
           max(CASE WHEN r.r = ceil(s.p3) THEN r.ttc END) AS b3
    FROM stats s JOIN ranked r ON r.id = s.id
    GROUP BY s.id, s.n, s.has_nan, s.p1, s.p3
),
quartiles AS (
    SELECT id, n,
           CASE WHEN has_nan THEN 'nan'::DOUBLE
                WHEN p1 = floor(p1) OR a1 = b1 THEN a1
                ELSE (ceil(p1) - p1) * a1 + (p1 - floor(p1)) * b1 END AS q1,
           CASE WHEN has_nan THEN 'nan'::DOUBLE
                WHEN p3 = floor(p3) OR a3 = b3 THEN a3
                ELSE (ceil(p3) - p3) * a3 + (p3 - floor(p3)) * b3 END AS q3
    FROM picked
),
fences AS (
    SELECT id, n, q1, q3, q3 - q1 AS iqr,
           q1 - {multiplier} * (q3 - q1) AS lower, q3 + {multiplier} * (q3 - q1) AS upper
    FROM quartiles
),
flagged AS (
    SELECT v.*, f.lower, f.upper,
           COALESCE(NOT {nan_lower} AND NOT {nan_upper}
                    AND v.ttc >= f.lower AND v.ttc <= f.upper AND v.ttc >= 0, false) AS keep
    FROM vehicle_frames v JOIN fences f ON f.id = v.id
),
summaries AS (
    SELECT id,
           count(*) AS rows,
           count(*) FILTER (WHERE keep) AS kept,
           COALESCE(avg(xVelocity) FILTER (WHERE keep), 0.0) AS average_velocity,
           COALESCE(avg(xAcceleration) FILTER (WHERE keep), 0.0) AS average_acceleration,
           COALESCE(min(ttc) FILTER (WHERE keep AND ttc <> 0), 0.0) AS min_ttc,
           COALESCE(max(ttc) FILTER (WHERE keep AND ttc <> 0), 0.0) AS max_ttc
    FROM flagged GROUP BY id
)
"""


def _with(body: str, multiplier: str = "1.5") -> str:
    cte = _FENCES_CTE.format(
        multiplier=multiplier, nan_ttc=_nan("ttc"), nan_lower=_nan("f.lower"), nan_upper=_nan("f.upper")
    )
    return "WITH " + cte.strip() + "\n" + body.strip()


TTC_QUARTILES_SQL = _with("SELECT id, q1, q3 FROM quartiles")

LARGE_VEHICLE_QUARTILES_SQL = _with(
    """
    SELECT q.id, q.n AS rows, q.q1, q.q3 FROM quartiles q
    WHERE q.n > (SELECT count(*) FROM vehicle_frames) * 10000 // 1000000
    """
)

TTC_FENCES_SQL = _with("SELECT id, q1, q3, iqr, lower, upper FROM fences")

FILTER_TTC_OUTLIERS_SQL = _with(
    """
    SELECT frame, id, x, y, width, height, xVelocity, yVelocity, xAcceleration, yAcceleration,
           frontSightDistance, backSightDistance, dhw, thw, ttc, precedingXVelocity, precedingId,
           followingId, leftPrecedingId, leftAlongsideId, leftFollowingId, rightPrecedingId,
           rightAlongsideId, rightFollowingId, laneId
    FROM flagged WHERE keep
    """
)

VEHICLE_ROW_COUNTS_SQL = _with("SELECT id, rows, kept FROM summaries")

MEAN_KINEMATICS_SQL = _with("SELECT id, kept, average_velocity, average_acceleration FROM summaries")

NONZERO_TTC_RANGE_SQL = _with("SELECT id, min_ttc, max_ttc FROM summaries")

SUMMARIZE_VEHICLES_SQL = _with(
    "SELECT id, average_velocity, average_acceleration, min_ttc, max_ttc FROM summaries"
)

SUMMARIZE_VEHICLES_WIDE_FENCES_SQL = _with(
    "SELECT id, average_velocity, average_acceleration, min_ttc, max_ttc FROM summaries", "3.0"
)

# Alerts at tolerance 1 from summaries: scorable (min_ttc non-null and non-zero), risk above 1.
_ALERTS_FROM = """
SELECT CAST(id AS VARCHAR) AS id, abs(average_velocity / min_ttc) AS risk,
       abs(average_velocity) AS avg_vel, min_ttc
FROM {source}
WHERE id IS NOT NULL AND average_velocity IS NOT NULL AND min_ttc IS NOT NULL AND min_ttc <> 0
  AND abs(average_velocity / min_ttc) > 1 AND NOT {nan_risk}
"""

_NAN_RISK = _nan("abs(average_velocity / min_ttc)")

VEHICLES_ABOVE_RISK_SQL = _with(_ALERTS_FROM.format(source="summaries", nan_risk=_NAN_RISK))

STORED_AVERAGE_ALERTS_SQL = _ALERTS_FROM.format(source="stored_averages", nan_risk=_NAN_RISK).strip()

REPUBLISH_DOUBLES_ALERTS_SQL = (
    "SELECT id, risk, avg_vel, min_ttc, 2 * count(*) AS copies FROM ("
    + STORED_AVERAGE_ALERTS_SQL
    + ") GROUP BY id, risk, avg_vel, min_ttc"
)

FILTER_HAS_TTC_SQL = """
SELECT id, average_velocity, average_acceleration, min_ttc, max_ttc FROM stored_averages
WHERE COALESCE(max_ttc <> 0, true) OR COALESCE(min_ttc <> 0, true)
""".strip()

SCORE_RISK_SQL = """
SELECT id, abs(average_velocity / min_ttc) AS risk, abs(average_velocity) AS average_velocity, min_ttc
FROM stored_averages
WHERE id IS NOT NULL AND average_velocity IS NOT NULL AND min_ttc IS NOT NULL AND min_ttc <> 0
""".strip()

_BY_NAME = {
    "ttc_quartiles": TTC_QUARTILES_SQL,
    "ttc_fences": TTC_FENCES_SQL,
    "large_vehicle_quartiles": LARGE_VEHICLE_QUARTILES_SQL,
    "filter_ttc_outliers": FILTER_TTC_OUTLIERS_SQL,
    "vehicle_row_counts": VEHICLE_ROW_COUNTS_SQL,
    "mean_kinematics": MEAN_KINEMATICS_SQL,
    "nonzero_ttc_range": NONZERO_TTC_RANGE_SQL,
    "summarize_vehicles": SUMMARIZE_VEHICLES_SQL,
    "summarize_vehicles_wide_fences": SUMMARIZE_VEHICLES_WIDE_FENCES_SQL,
    "vehicles_above_risk": VEHICLES_ABOVE_RISK_SQL,
    "stored_average_alerts": STORED_AVERAGE_ALERTS_SQL,
    "republish_doubles_alerts": REPUBLISH_DOUBLES_ALERTS_SQL,
    "filter_has_ttc": FILTER_HAS_TTC_SQL,
    "score_risk": SCORE_RISK_SQL,
}


def reference_sql(name: str) -> str:
    """The reference SQL stating report ``name``'s result."""
    return _BY_NAME[name]
