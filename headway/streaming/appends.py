"""Appending the micro-batches of a stream to a table exactly once, also after a crash.

A batch is appended in two steps. It is first written whole to a folder that readers of the table
ignore, and then published by moving its files into the table. A stream that stops anywhere between
these steps repeats the batch when it restarts from its checkpoint: a batch that was not yet written
whole is written again, one that was is not, and only files that have not been moved yet are moved.
Rows that other writers add to the table stay as they are.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import is_path


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's files."""
    if is_path(table):
        return table.rstrip("/")
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location")
    return about.first()["data_type"].rstrip("/")


class AppendOnce:
    """A ``foreachBatch`` sink that appends each batch of one stream to ``table`` once.

    ``checkpoint`` is the stream's checkpoint folder; which batches are done is recorded there.
    The table must exist.
    """

    def __init__(self, table: str, checkpoint: str):
        self.table, self.checkpoint = table, checkpoint.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int | str) -> None:
        spark = batch.sparkSession
        done = f"{self.checkpoint}/appended/{batch_id}"
        if _exists(spark, done):
            return
        target = table_folder(spark, self.table)
        stream = hashlib.sha256(self.checkpoint.encode()).hexdigest()[:16]
        staging = f"{target}/_staged/{stream}/{batch_id}"
        whole = next((f for f in _list(spark, staging) if _exists(spark, f"{f}/_SUCCESS")), None)
        own = whole is None
        if own:
            whole = f"{staging}/{uuid.uuid4().hex}"
            self.stage(batch, whole)
        self.publish(spark, whole, target)
        self.record(spark, done)
        if own:
            _delete(spark, whole)

    def stage(self, batch: DataFrame, folder: str) -> None:
        """Write the batch to a new folder; its success file appears when it is whole."""
        batch.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)

    def publish(self, spark: SparkSession, folder: str, target: str) -> None:
        """Move the files of a whole batch into the table. Their names are unique."""
        for file in _list(spark, folder):
            name = file.rsplit("/", 1)[1]
            if not name.startswith(("_", ".")):
                source, goal = _path(spark, file), _path(spark, f"{target}/{name}")
                if not _files(spark, source).rename(source, goal):
                    raise OSError(f"cannot move {file} to {target}")
        if not is_path(self.table):
            spark.catalog.refreshTable(self.table)

    def record(self, spark: SparkSession, done: str) -> None:
        """Note that a batch is in the table, so that its repetition is skipped."""
        path = _path(spark, done)
        _files(spark, path).create(path, False).close()


def _path(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)


def _files(spark: SparkSession, path):
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, name: str) -> bool:
    path = _path(spark, name)
    return _files(spark, path).exists(path)


def _list(spark: SparkSession, folder: str) -> list[str]:
    path = _path(spark, folder)
    files = _files(spark, path)
    return sorted(s.getPath().toString() for s in files.listStatus(path)) if files.exists(path) else []


def _delete(spark: SparkSession, folder: str) -> None:
    path = _path(spark, folder)
    _files(spark, path).delete(path, True)
