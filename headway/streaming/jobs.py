"""The two streaming jobs: scoring summaries into risks, and appending risks above a tolerance
to the alert table.

Both are stateless micro-batch queries made of narrow projections and filters, so each batch is
processed where it is read with no shuffle and no state store. A malformed message is dropped
by the decoder and never stops a query. Each job has its own checkpoint and restarts from it
independently of the other; they are joined only by the risk topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.json_messages import decode_json
from headway.operators.messages import encode_risks
from headway.operators.risk import (
    DEFAULT_TOLERANCE,
    above_tolerance,
    filter_by_risk,
    project_alerts,
    score_risk,
    usable_risk,
)
from headway.schemas import ALERT_SCHEMA, RISK_SCHEMA, SUMMARY_SCHEMA
from headway.sources.tables import ensure_table
from headway.sources.topics import DEFAULT_FORMAT, publish_stream, read_topic_stream
from headway.streaming.appends import AppendOnce


def _since(messages: DataFrame, live_from: dt.datetime | None) -> DataFrame:
    if live_from is None:
        return messages
    return messages.where(F.col("publish_time") >= F.lit(live_from))


SCORING_METRICS = "scoring"
ALERTING_METRICS = "alerting"


def risk_messages(summary_messages: DataFrame) -> DataFrame:
    """Risk message payloads (``value``) for a batch or stream of summary messages (``value``).

    Each micro-batch reports, under the observation ``scoring`` in its query progress, how many
    messages it read, how many were unusable and how many it scored.
    """
    decoded = decode_json(summary_messages, "value", SUMMARY_SCHEMA, [], flag="_object")
    usable = (
        F.col("_object")
        & F.col("id").isNotNull()
        & F.col("average_velocity").isNotNull()
        & F.col("min_ttc").isNotNull()
    )
    observed = decoded.observe(
        SCORING_METRICS,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(usable & (F.col("min_ttc") != F.lit(0.0))).alias("scored"),
    )
    return encode_risks(score_risk(observed))


def start_risk_stream(
    spark: SparkSession,
    input_topic: str,
    output_topic: str,
    checkpoint: str,
    trigger: dict | None = None,
    topic_format: str = DEFAULT_FORMAT,
    source_options: dict | None = None,
    live_from: dt.datetime | None = None,
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Score every summary message of ``input_topic`` and publish one risk message per scored one.

    With ``live_from``, only messages published at or after that time are scored, as a
    subscriber that starts then would see them. ``source_options`` and ``sink_options`` pass
    through to the topic reader and writer (for Kafka: servers, ``subscribe`` and ``topic``).
    """
    source = _since(read_topic_stream(spark, input_topic, topic_format, source_options), live_from)
    return publish_stream(
        risk_messages(source), output_topic, checkpoint, fmt=topic_format,
        options=sink_options, trigger=trigger,
    )


def alert_rows(risk_messages_df: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Alert-table rows for a batch or stream of risk messages (``value``).

    Each micro-batch reports, under the observation ``alerting``, how many messages it read, how
    many were unusable and how many became alerts.
    """
    decoded = decode_json(risk_messages_df, "value", RISK_SCHEMA, [], flag="_object")
    usable = F.col("_object") & usable_risk()
    observed = decoded.observe(
        ALERTING_METRICS,
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(usable & above_tolerance(tolerance)).alias("alerts"),
    )
    return project_alerts(filter_by_risk(observed, tolerance))


def start_alert_stream(
    spark: SparkSession,
    input_topic: str,
    table: str,
    tolerance: float,
    checkpoint: str,
    trigger: dict | None = None,
    topic_format: str = DEFAULT_FORMAT,
    source_options: dict | None = None,
    live_from: dt.datetime | None = None,
) -> StreamingQuery:
    """Append every risk message of ``input_topic`` above ``tolerance`` to the alert table.

    The table is created when missing and existing rows are left as they are; nothing is
    deduplicated, so a summary published twice alerts twice. Each message is appended once, also
    when the stream is killed at any point and started again with the same checkpoint.
    """
    ensure_table(spark, table, ALERT_SCHEMA)
    source = _since(read_topic_stream(spark, input_topic, topic_format, source_options), live_from)
    writer = (
        alert_rows(source, tolerance)
        .writeStream.foreachBatch(AppendOnce(table, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
