"""Encoding rows as topic messages and decoding topic messages into typed rows.

A message is one UTF-8 JSON object. Summary messages carry id, average_velocity,
average_acceleration, min_ttc and max_ttc; risk messages carry id, risk, average_velocity and
min_ttc, in that key order. Decoding never fails the job: a payload that is not one JSON object
gives no row and a bad field decodes as null (see ``headway.functions.json_messages``). These are
narrow projections and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.json_messages import decode_json, encode_json
from headway.operators.risk import DEFAULT_TOLERANCE, above_tolerance, usable_risk
from headway.schemas import RISK_COLUMNS, RISK_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA


def encode_summaries(summaries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON ``value`` per Summary row, keys in Summary order, nulls kept as JSON null."""
    return summaries.select(*keep, encode_json(*SUMMARY_COLUMNS).alias("value"))


def encode_risks(risks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON ``value`` per Risk row, keys in Risk order."""
    return risks.select(*keep, encode_json(*RISK_COLUMNS).alias("value"))


def decode_summaries(
    messages: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("message_id", "publish_time")
) -> DataFrame:
    """Typed Summary fields of every message whose payload is one JSON object."""
    return decode_json(messages, payload, SUMMARY_SCHEMA, list(keep))


def decode_risks(
    messages: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ("message_id", "publish_time")
) -> DataFrame:
    """Typed Risk fields of every message whose payload is one JSON object."""
    return decode_json(messages, payload, RISK_SCHEMA, list(keep))


def risk_stream_drop_counts(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Accounts for every summary message the scoring job reads, in one row.

    messages = unusable + no_ttc + zero_divisor + scored: unusable payloads are not one JSON
    object or lack id, average_velocity or min_ttc; no_ttc have min_ttc = 0 and max_ttc = 0;
    zero_divisor have min_ttc = 0 and any other max_ttc (null included); the rest are scored.
    One pass with a partial aggregate over the topic.
    """
    decoded = decode_json(messages, payload, SUMMARY_SCHEMA, [], flag="_object")
    usable = (
        F.col("_object")
        & F.col("id").isNotNull()
        & F.col("average_velocity").isNotNull()
        & F.col("min_ttc").isNotNull()
    )
    zero_min = usable & (F.col("min_ttc") == F.lit(0.0))
    zero_max = F.coalesce(F.col("max_ttc") == F.lit(0.0), F.lit(False))
    scored = usable & (F.col("min_ttc") != F.lit(0.0))
    return decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(zero_min & zero_max).alias("no_ttc"),
        F.count_if(zero_min & ~zero_max).alias("zero_divisor"),
        F.count_if(scored).alias("scored"),
    )


def alert_stream_drop_counts(
    messages: DataFrame, payload: str = "payload", tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Accounts for every risk message the alerting job reads, in one row.

    messages = unusable + below + alerts: unusable payloads are not one JSON object or lack a
    field; below have risk <= tolerance or NaN; alerts have risk > tolerance.
    """
    decoded = decode_json(messages, payload, RISK_SCHEMA, [], flag="_object")
    usable = F.col("_object") & usable_risk()
    return decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(usable & ~above_tolerance(tolerance)).alias("below"),
        F.count_if(usable & above_tolerance(tolerance)).alias("alerts"),
    )
