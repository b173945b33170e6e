"""Helpers shared by the streaming jobs: exact-file sources and per-batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_source(data_dir: str, name: str) -> str:
    """A stream source path matching exactly ``<data_dir>/<name>.parquet``, file or folder.

    The file stream source needs a folder or a glob, so the last letter of
    the name is written as a one-letter character class.
    """
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def batch_path(root: str, table: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows in an append-only log."""
    return f"{root.rstrip('/')}/{table}/batch={batch_id:012d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_log(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batches of a log as one DataFrame (empty when nothing was written yet).

    Each batch's folder is overwritten whole when the batch is replayed after
    a failure, so a replay never doubles rows.
    """
    base = f"{root.rstrip('/')}/{table}"
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base}/batch=*")
