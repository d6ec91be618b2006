"""Batch jobs: ingest recording CSV files into the track table, summarise vehicles into the summary
table, and publish the summary table to the summary topic.

The ingest reads CSV text by position, types and validates each line and replaces the track
table with every valid line (duplicates and outliers included). The summary job then reads that
freshly written table, so the CSV parse is not repeated, and replaces the summary table. Each
write replaces its table whole, so a rerun leaves one copy; the two tables are not written in
one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators.ingest import tracks_from_lines
from headway.operators.messages import encode_summaries
from headway.operators.summary import DEFAULT_FENCE_MULTIPLIER, summarize_vehicles
from headway.schemas import SUMMARY_COLUMNS, TRACK_COLUMNS
from headway.sources.tables import checkpointed, read_table, write_table
from headway.sources.topics import DEFAULT_FORMAT, publish
from headway.sources.tracks import read_track_csv
from headway.streaming.appends import AppendOnce


def load_track_table(
    spark: SparkSession, input_path: str | list[str], track_table: str, with_file: bool = False
) -> DataFrame:
    """Replace ``track_table`` with the valid Track rows of the CSV files at ``input_path``.

    With ``with_file``, a leading ``file`` column names the recording each row came from, so
    that recordings which reuse vehicle ids can be summarised apart. Returns the table as
    written.
    """
    lines = read_track_csv(spark, input_path, with_file=with_file)
    keep = ("file",) if with_file else ()
    write_table(tracks_from_lines(lines, keep=keep), track_table)
    return read_table(spark, track_table)


def build_summary_table(
    spark: SparkSession,
    track_table: str,
    summary_table: str,
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
    keys: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Replace ``summary_table`` with one Summary row per vehicle of ``track_table``.

    A vehicle is a distinct value of ``keys`` (``id`` by default; ``("file", "id")`` for a
    track table loaded with its file names). Returns the table as written.
    """
    columns = list(dict.fromkeys([*keys, *TRACK_COLUMNS]))
    frames = read_table(spark, track_table, columns)
    summaries = summarize_vehicles(frames, keys=keys, multiplier=multiplier)
    write_table(summaries, summary_table)
    return read_table(spark, summary_table)


def run_batch(
    spark: SparkSession,
    input_path: str | list[str],
    track_table: str,
    summary_table: str,
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
    keys: tuple[str, ...] = ("id",),
) -> DataFrame:
    """CSV files to the track table and the summary table; returns the summary table.

    With ``keys=("file", "id")`` the track table keeps each row's file name and vehicles are
    summarised per recording.
    """
    load_track_table(spark, input_path, track_table, with_file="file" in keys)
    return build_summary_table(spark, track_table, summary_table, multiplier, keys)


def add_recordings(
    spark: SparkSession,
    input_path: str | list[str],
    track_table: str,
    summary_table: str,
    progress: str,
    run: str,
    multiplier: float = DEFAULT_FENCE_MULTIPLIER,
) -> DataFrame:
    """Add the valid rows of new CSV files to the track table and bring the summary table up to date.

    Only vehicles that occur in the new files are summarised again, over all their rows; the others
    keep their summaries. The result is that of building the summary table from all rows. ``run``
    names this addition, and the folder ``progress`` records what was added: a run that failed
    halfway is repeated under its name without adding any row twice. Returns the summary table.
    """
    new = checkpointed(tracks_from_lines(read_track_csv(spark, input_path)))
    AppendOnce(track_table, progress)(new, run)
    # Stored, as one side of the join decides which rows of the whole track table are read on.
    changed = checkpointed(new.select("id").distinct())
    frames = read_table(spark, track_table, ["id", "ttc", "xVelocity", "xAcceleration"])
    fresh = summarize_vehicles(frames.join(changed, "id", "left_semi"), multiplier=multiplier)
    kept = read_table(spark, summary_table, SUMMARY_COLUMNS).join(changed, "id", "left_anti")
    # A table can't be replaced while it is read.
    write_table(checkpointed(kept.unionByName(fresh)), summary_table)
    return read_table(spark, summary_table)


def publish_summary_table(
    spark: SparkSession,
    summary_table: str,
    topic: str,
    topic_format: str = DEFAULT_FORMAT,
    options: dict | None = None,
) -> None:
    """Append one JSON message per row of the summary table to ``topic``, unfiltered.

    Each run sends the whole table again. The publish is a distributed write: every task sends
    its own rows.
    """
    summaries = read_table(spark, summary_table, SUMMARY_COLUMNS)
    publish(encode_summaries(summaries), topic, topic_format, options)
