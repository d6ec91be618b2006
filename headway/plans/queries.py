"""Reports over a data directory of input tables (``<data_dir>/<table>.parquet``).

Each function takes ``(spark, data_dir)``, reads the tables it needs, and returns a lazy
DataFrame; nothing runs until the caller acts on it. Tables used:

* ``track_lines``: raw recording CSV lines (file, line_no, line).
* ``vehicle_frames``: the stored track table, one typed Track row per vehicle and frame.
* ``stored_averages``: the stored per-vehicle summary table.
* ``summary_messages`` / ``risk_messages``: captured topics (message_id, publish_time, payload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import forecast, ingest, messages, near_misses, risk, summary, track_repair
from headway.schemas import RISK_COLUMNS, SUMMARY_COLUMNS, TRACK_COLUMNS
from headway.sources.tables import checkpointed, data_table
from headway.sources.tracks import spread_lines


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_table(spark, data_dir, "vehicle_frames").select(*TRACK_COLUMNS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = data_table(spark, data_dir, "track_lines").select("file", "line_no", "line")
    return spread_lines(lines, keys=("file", "line_no"))


def _averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_table(spark, data_dir, "stored_averages").select(*SUMMARY_COLUMNS)


def _topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return data_table(spark, data_dir, name).select("message_id", "publish_time", "payload")


# Ingest of raw CSV lines.

def split_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty CSV line split into its positional fields."""
    return ingest.split_track_lines(_lines(spark, data_dir))


def type_track_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty CSV line's first 25 fields typed by position, null where invalid."""
    return ingest.type_track_fields(_lines(spark, data_dir))


def validate_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each CSV line is a valid Track record."""
    return ingest.validate_track_lines(_lines(spark, data_dir))


def ingest_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording file: lines read, kept and dropped by the ingest."""
    return ingest.ingest_counts_by_file(_lines(spark, data_dir))


def derive_ttc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ahead, distance and time to collision of each valid CSV line, from positions alone."""
    return track_repair.derive_ttc(ingest.tracks_from_lines(_lines(spark, data_dir), keep=("file", "line_no")))


def fill_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and speeds for gaps of up to one second in the tracks of the valid CSV lines."""
    return track_repair.fill_track_gaps(ingest.tracks_from_lines(_lines(spark, data_dir), keep=("file", "line_no")))


# Per-vehicle summaries of the stored track table.

def ttc_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated time-to-collision quartiles per vehicle."""
    return summary.ttc_quartiles(_frames(spark, data_dir))


def ttc_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate time-to-collision quartiles per vehicle, from mergeable sketches."""
    return summary.ttc_quartiles_approx(_frames(spark, data_dir))


def large_vehicle_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles holding more than 1% of all track rows, with exact time-to-collision quartiles."""
    return summary.large_vehicle_quartiles(_frames(spark, data_dir))


def ttc_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences on time to collision per vehicle."""
    return summary.ttc_fences(_frames(spark, data_dir))


def filter_ttc_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rows inside their vehicle's fences with a non-negative time to collision."""
    return summary.filter_ttc_outliers(_frames(spark, data_dir))


def vehicle_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per vehicle and how many survive the outlier filter."""
    return summary.vehicle_row_counts(_frames(spark, data_dir))


def mean_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows and signed mean speed and acceleration per vehicle."""
    return summary.mean_kinematics(_frames(spark, data_dir))


def nonzero_ttc_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest kept non-zero time to collision per vehicle."""
    return summary.nonzero_ttc_range(_frames(spark, data_dir))


def summarize_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per vehicle of the stored track table."""
    return summary.summarize_vehicles(_frames(spark, data_dir))


def summarize_vehicles_wide_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle summaries with fences at three interquartile ranges."""
    return summary.summarize_vehicles(_frames(spark, data_dir), multiplier=3.0)


def summarize_vehicles_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle summaries of the valid CSV lines keyed by (file, id), so reused ids stay apart."""
    tracks = ingest.tracks_from_lines(_lines(spark, data_dir), keep=("file",))
    # Parsed once: the summary reads its input several times.
    slim = checkpointed(tracks.select("file", "id", "ttc", "xVelocity", "xAcceleration"))
    return summary.summarize_vehicles(slim, keys=("file", "id"))


def vehicles_above_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of the stored track table whose collision risk is above 1, as alert rows."""
    return risk.alerts_from_summaries(summary.summarize_vehicles(_frames(spark, data_dir)))


def near_miss_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch of time that a vehicle stayed at risk behind the same preceding vehicle."""
    return near_misses.near_miss_episodes(_frames(spark, data_dir))


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that passed and vehicles at risk, by lane and 20 m of road."""
    return near_misses.risk_hotspots(_frames(spark, data_dir))


def risk_platoons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that near misses join into one incident."""
    return near_misses.risk_platoons(_frames(spark, data_dir))


def forecast_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each vehicle that is not at risk comes into risk within the next second."""
    return forecast.forecast_risk(_frames(spark, data_dir))


# The stored summary table and the captured topics.

def filter_has_ttc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries that carry a time-to-collision measurement."""
    return risk.filter_has_ttc(_averages(spark, data_dir))


def score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision risk of each scorable stored summary."""
    return risk.score_risk(_averages(spark, data_dir))


def stored_average_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts at tolerance 1 straight from the stored summary table."""
    return risk.alerts_from_summaries(_averages(spark, data_dir))


def encode_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON payload per stored summary row: (id, value)."""
    return messages.encode_summaries(_averages(spark, data_dir), keep=("id",))


def encode_risk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON risk payload per scored stored summary: (id, value)."""
    return messages.encode_risks(risk.score_risk(_averages(spark, data_dir)), keep=("id",))


def decode_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary rows of the captured summary topic, one per delivery."""
    return messages.decode_summaries(_topic(spark, data_dir, "summary_messages"))


def decode_risk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed risk rows of the captured risk topic, one per delivery."""
    return messages.decode_risks(_topic(spark, data_dir, "risk_messages"))


def filter_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable risk messages above tolerance 1: (message_id, id, risk, average_velocity, min_ttc)."""
    decoded = messages.decode_risks(_topic(spark, data_dir, "risk_messages"), keep=("message_id",))
    return risk.filter_by_risk(decoded).select("message_id", *RISK_COLUMNS)


def project_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable risk message shaped as an alert row, unthresholded."""
    return risk.project_alerts(messages.decode_risks(_topic(spark, data_dir, "risk_messages"), keep=()))


def alert_counts_by_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts the risk topic would raise at each candidate tolerance."""
    decoded = messages.decode_risks(_topic(spark, data_dir, "risk_messages"), keep=())
    return risk.alert_counts_by_tolerance(decoded)


def risk_stream_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the scoring job does with each summary message, counted."""
    return messages.risk_stream_drop_counts(_topic(spark, data_dir, "summary_messages"))


def alert_stream_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the alerting job does with each risk message at tolerance 1, counted."""
    return messages.alert_stream_drop_counts(_topic(spark, data_dir, "risk_messages"))
