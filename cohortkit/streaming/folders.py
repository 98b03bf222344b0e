"""Where streaming and incremental jobs keep their state and output."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    The folder is named after the job and a random id, so concurrent runs
    never share state. Jobs that must resume pass their own folder instead.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit state folder")
    return os.path.join(root, "cohortkit", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``output`` and read it back.

    Without ``output`` the table goes to a new shared folder named after the
    job. A folder that already exists is never overwritten.
    """
    path = output or shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (possibly remote) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
