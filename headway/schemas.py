"""The records the jobs exchange, as Spark schemas.

Track: one vehicle in one video frame, the 25 CSV fields in file order.
Summary: one vehicle's trimmed means and time-to-collision range.
Risk: one scored vehicle, as carried on the risk topic.
Alert: one risk above the tolerance, as stored in the alert table (id as text).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Track columns in CSV order, with the type of each position.
TRACK_FIELDS: list[tuple[str, str]] = [
    ("frame", "bigint"),
    ("id", "bigint"),
    ("x", "double"),
    ("y", "double"),
    ("width", "double"),
    ("height", "double"),
    ("xVelocity", "double"),
    ("yVelocity", "double"),
    ("xAcceleration", "double"),
    ("yAcceleration", "double"),
    ("frontSightDistance", "double"),
    ("backSightDistance", "double"),
    ("dhw", "double"),
    ("thw", "double"),
    ("ttc", "double"),
    ("precedingXVelocity", "double"),
    ("precedingId", "bigint"),
    ("followingId", "bigint"),
    ("leftPrecedingId", "bigint"),
    ("leftAlongsideId", "bigint"),
    ("leftFollowingId", "bigint"),
    ("rightPrecedingId", "bigint"),
    ("rightAlongsideId", "bigint"),
    ("rightFollowingId", "bigint"),
    ("laneId", "bigint"),
]

TRACK_COLUMNS: list[str] = [name for name, _ in TRACK_FIELDS]
TRACK_FIELD_COUNT = len(TRACK_FIELDS)

SUMMARY_COLUMNS = ["id", "average_velocity", "average_acceleration", "min_ttc", "max_ttc"]
RISK_COLUMNS = ["id", "risk", "average_velocity", "min_ttc"]
ALERT_COLUMNS = ["id", "risk", "avg_vel", "min_ttc"]


def _struct(fields: list[tuple[str, str]]) -> T.StructType:
    kinds = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    return T.StructType([T.StructField(n, kinds[t], True) for n, t in fields])


TRACK_SCHEMA = _struct(TRACK_FIELDS)
SUMMARY_SCHEMA = _struct(
    [("id", "bigint"), ("average_velocity", "double"), ("average_acceleration", "double"),
     ("min_ttc", "double"), ("max_ttc", "double")]
)
RISK_SCHEMA = _struct(
    [("id", "bigint"), ("risk", "double"), ("average_velocity", "double"), ("min_ttc", "double")]
)
ALERT_SCHEMA = _struct(
    [("id", "string"), ("risk", "double"), ("avg_vel", "double"), ("min_ttc", "double")]
)

# A topic holds one message per row: its JSON text and when it was published.
TOPIC_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType(), True),
     T.StructField("publish_time", T.TimestampType(), True)]
)
