"""Hourly figures of alerts that are right whatever order messages arrive in.

Message topics redeliver, republish and deliver late, so counts kept by adding up batches drift.
Here every micro-batch adds its alerts to a table, by the hour in which they were published, and the
figures of just those hours are then worked out anew from distinct alerts. Repeating a batch after a
crash therefore changes nothing, and a late message still counts in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators.messages import decode_risks
from headway.operators.risk import DEFAULT_TOLERANCE, filter_by_risk
from headway.sources.tables import ensure_table

_ALERTS = "message_id bigint, id bigint, risk double, hour_number bigint"
_FIGURES = "alerts bigint, vehicles bigint, max_risk double, hour_number bigint"


def _update(folder: str, tolerance: float):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Hours since 1970 are the same in every time zone.
        hour = F.floor(F.unix_seconds("publish_time") / F.lit(3600)).alias("hour_number")
        alerts = filter_by_risk(decode_risks(batch), tolerance).select("message_id", "id", "risk", hour).distinct().persist()
        # Few files for each hour, and more than one task for a busy hour.
        alerts.hint("rebalance", "hour_number").write.mode("append").partitionBy("hour_number").parquet(f"{folder}/alerts")
        # A row per hour that the batch touches.
        touched = alerts.select("hour_number").distinct()
        seen = spark.read.schema(_ALERTS).parquet(f"{folder}/alerts").join(touched, "hour_number", "left_semi")
        figures = seen.groupBy("hour_number").agg(
            F.count_distinct("message_id").alias("alerts"), F.count_distinct("id").alias("vehicles"), F.max("risk").alias("max_risk")
        )
        figures.hint("rebalance", "hour_number").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_number").parquet(f"{folder}/hours")
        alerts.unpersist()

    return update


def start_alert_monitor(
    messages: DataFrame, folder: str, checkpoint: str, tolerance: float = DEFAULT_TOLERANCE, trigger: dict | None = None
) -> StreamingQuery:
    """Keep hourly figures of the stream ``messages(message_id, publish_time, payload)`` in ``folder``.

    Payloads are risk messages; those that can't be decoded or stay below ``tolerance`` don't count.
    Read the figures with ``hourly_alerts`` while the stream runs or afterwards.
    """
    spark, folder = messages.sparkSession, folder.rstrip("/")
    ensure_table(spark, f"{folder}/hours", spark.createDataFrame([], _FIGURES).schema)
    writer = messages.writeStream.foreachBatch(_update(folder, tolerance)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def hourly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """``(hour, alerts, vehicles, max_risk)`` for every UTC hour with an alert.

    ``alerts`` counts distinct message ids, so a redelivery adds nothing while a republished copy
    counts again, and ``vehicles`` distinct vehicles.
    """
    figures = spark.read.schema(_FIGURES).parquet(f"{folder.rstrip('/')}/hours")
    return figures.select(F.timestamp_seconds(F.col("hour_number") * 3600).alias("hour"), "alerts", "vehicles", "max_risk")
