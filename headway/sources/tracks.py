"""Reading recording CSV files.

Files are read as text, one row per physical line, and split by position with the rules of
``headway.functions.csv_fields``: there is no header handling (a header line simply fails to
type), no schema inference and no record spans two lines. The text source splits large files
into byte ranges, so one file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread_lines(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``lines`` spread over the cluster's cores when the source has fewer splits than cores.

    Typing lines is CPU-bound. A source with fewer splits than cores (one Parquet row group, one
    compressed CSV file) would otherwise be parsed by a handful of tasks; a large input already
    has many splits and is left as it is, with no shuffle. With ``keys`` identifying a line, the
    lines are hash-partitioned on them; otherwise round-robin.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores, *keys) if keys else lines.repartition(cores)


def read_track_csv(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """Raw lines of the CSV files under ``path`` (a file, directory or glob) as ``line``.

    With ``with_file``, a ``file`` column names the file each line came from.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    lines = reader.text(path).withColumnRenamed("value", "line")
    if with_file:
        lines = lines.select(F.col("_metadata.file_path").alias("file"), "line")
    return spread_lines(lines)
