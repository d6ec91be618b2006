"""Reading and replacing tables.

A table is named either by a path (anything containing ``/`` or a URI scheme), stored as Parquet
there, or by a catalog name, read with ``spark.table`` and written with ``saveAsTable``. Writes
replace the whole table and create it when missing, so rerunning a job leaves one copy of its
output. A data directory holds input tables as ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_path(table: str) -> bool:
    return "/" in table or ":" in table


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The table's rows; with ``columns``, only those, so the scan reads only them."""
    df = spark.read.parquet(table) if is_path(table) else spark.table(table)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Replace (or with ``mode="append"`` append to) the table, creating it if missing."""
    writer = df.write.mode(mode)
    if is_path(table):
        writer.parquet(table)
    else:
        writer.format("parquet").saveAsTable(table)


def data_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of a data directory (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_table(spark: SparkSession, table: str, schema) -> None:
    """Create an empty table with ``schema`` when it does not exist; leave an existing one as is."""
    if is_path(table):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(table)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            return
    elif spark.catalog.tableExists(table):
        return
    write_table(spark.createDataFrame([], schema), table, mode="append")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a local master without one, a fresh temporary folder is used; a cluster must name a
    shared folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="headway-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a shared folder")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table under the checkpoint folder and read back.

    Cuts the lineage of results that several parts of a plan read, when recomputing them would
    be costly or could differ (for example when they depend on sampled range bounds). The table
    survives the loss of any executor, unlike cached blocks.
    """
    path = f"{checkpoint_folder(df.sparkSession).rstrip('/')}/headway-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
