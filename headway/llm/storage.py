"""Intermediate results of jobs that shuffle much."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headway.sources.tables import checkpointed

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written under the checkpoint folder and read back, its shuffle files removed at once.

    Otherwise the shuffle files of every step of a job lie on the executors' disks until the
    driver happens to collect its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return checkpointed(df)
    finally:
        conf.set(_CLEANUP, before)
