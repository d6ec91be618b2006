"""Message topics.

A topic is a directory of files holding one message per row: ``value`` (the UTF-8 JSON payload)
and ``publish_time``. Batch publishers append new files; a streaming publisher writes through
Spark's file sink, whose commit log makes its output exactly-once for readers. Readers consume a
topic as a batch or as an unbounded stream of new files. Give each topic one kind of writer: a
file sink's readers trust its commit log and would not see files appended by a batch job.

``fmt`` and ``options`` pass through to Spark, so a Kafka topic is a configuration change
(``fmt="kafka"`` with the usual ``kafka.bootstrap.servers`` / ``subscribe`` / ``topic``
options); the Kafka ``value`` column is binary and is cast to text on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.schemas import TOPIC_SCHEMA

DEFAULT_FORMAT = "parquet"


def _outgoing(messages: DataFrame, fmt: str) -> DataFrame:
    # A Kafka broker stamps its own time; a file topic records the publish time itself.
    if fmt == "kafka":
        return messages.select("value")
    return messages.select("value", F.current_timestamp().alias("publish_time"))


def _as_messages(df: DataFrame, fmt: str) -> DataFrame:
    if fmt == "kafka":
        return df.select(F.col("value").cast("string").alias("value"),
                         F.col("timestamp").alias("publish_time"))
    return df.select("value", "publish_time")


def read_topic(
    spark: SparkSession, topic: str, fmt: str = DEFAULT_FORMAT, options: dict | None = None
) -> DataFrame:
    """Every message of the topic as a batch: ``value``, ``publish_time``."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(TOPIC_SCHEMA)
        return _as_messages(reader.load(topic), fmt)
    return _as_messages(reader.load(), fmt)


def _ensure_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        fs.mkdirs(path)


def read_topic_stream(
    spark: SparkSession, topic: str, fmt: str = DEFAULT_FORMAT, options: dict | None = None
) -> DataFrame:
    """The topic as an unbounded stream of messages: ``value``, ``publish_time``.

    A file topic is read from its earliest file, so a replay is deterministic; pass
    ``{"maxFilesPerTrigger": n}`` to bound each micro-batch. A topic folder that does not exist
    yet (its publisher has not started) is created empty, so a consumer can start first.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        _ensure_folder(spark, topic)
        return _as_messages(reader.schema(TOPIC_SCHEMA).load(topic), fmt)
    return _as_messages(reader.load(), fmt)


def publish(
    messages: DataFrame, topic: str, fmt: str = DEFAULT_FORMAT, options: dict | None = None
) -> None:
    """Append one message per row of ``messages`` (a ``value`` column) to the topic.

    Every task writes its own partition of the messages, so publishing is as parallel as the
    DataFrame; nothing passes through the driver.
    """
    writer = _outgoing(messages, fmt).write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(topic)


def publish_stream(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    fmt: str = DEFAULT_FORMAT,
    options: dict | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Continuously append the streaming ``messages`` to the topic, exactly once per message.

    The checkpoint records which input each micro-batch read and the sink's commit log which
    batches were written, so a restart neither repeats nor skips messages.
    """
    writer = (
        _outgoing(messages, fmt).writeStream.format(fmt)
        .options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start() if fmt == "kafka" else writer.start(topic)
