"""The latest collision risk of every vehicle, kept current from a live topic.

Topics deliver late, twice and out of order, so a table that each message simply overwrites ends
up wrong. Here every micro-batch adds the newest message of each of its vehicles, and readers take
the newest of those. That is the same whatever the order, the batches or the restarts, and a batch
that is repeated after a crash changes nothing. A vehicle is on the observed road for seconds, so
the table holds only a few rows for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators.messages import decode_risks
from headway.operators.risk import usable_risk
from headway.sources.tables import ensure_table, read_table, write_table

_COLUMNS = "id bigint, message_id bigint, publish_time timestamp, risk double, average_velocity double, min_ttc double"


def newest_by_vehicle(risks: DataFrame) -> DataFrame:
    """The row of each ``id`` with the greatest ``publish_time``, then the greatest ``message_id``."""
    newest = F.max(F.struct("publish_time", "message_id", "risk", "average_velocity", "min_ttc")).alias("newest")
    return risks.groupBy("id").agg(newest).select("id", "newest.message_id", "newest.publish_time", "newest.risk", "newest.average_velocity", "newest.min_ttc")


def start_latest_risks(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` current from the stream ``messages(message_id, publish_time, payload)``.

    Payloads are risk messages; those that can't be decoded or lack a value change nothing. Read the
    result with ``latest_risks`` while the stream runs or afterwards.
    """
    ensure_table(messages.sparkSession, table, messages.sparkSession.createDataFrame([], _COLUMNS).schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        write_table(newest_by_vehicle(decode_risks(batch).where(usable_risk())), table, mode="append")

    writer = messages.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def latest_risks(spark: SparkSession, table: str) -> DataFrame:
    """``(id, message_id, publish_time, risk, average_velocity, min_ttc)``: one row for each vehicle."""
    return newest_by_vehicle(read_table(spark, table))
