"""Intermediate tables in shared storage, and columns carried through an operator."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate table, below the session's checkpoint folder.

    A cluster names a folder that all its machines share in
    ``spark.checkpoint.dir``. Only a local session without that setting gets a
    temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet in shared storage and read it back.

    Later stages start from the files, so a lost executor repeats only its own
    stage, and joins see a table without a partitioning, which lets adaptive
    execution split a key that holds many rows. Rows of many megabytes need a
    limit of ``file_rows``: a task holds a hundred rows of a file before it
    looks at their size, and reads them back together.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def discard(table: DataFrame) -> None:
    """Delete a table made by ``saved`` that nothing reads any more."""
    spark = table.sparkSession
    root = spark.sparkContext.getCheckpointDir()
    jvm = spark.sparkContext._jvm
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if root.rstrip("/").rsplit("/", 1)[-1] in folder:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so once the driver's memory is cleaned up, which can take longer
    than a job of several large shuffles.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def other_columns(df: DataFrame, taken: set[str]) -> list[str]:
    """Names of the columns of ``df`` that no name in ``taken`` equals, whatever the case."""
    taken = {name.lower() for name in taken}
    return [name for name in df.columns if name.lower() not in taken]


def packed(df: DataFrame, names: list[str]) -> Column:
    """The named columns as one struct, so that they can't clash with an operator's own columns."""
    return F.struct(F.lit(True).alias("_"), *(F.col(f"`{name}`") for name in names))


def unpacked(names: list[str], struct: str = "rest") -> list[Column]:
    """The columns that ``packed`` put into ``struct``."""
    return [F.col(f"{struct}.`{name}`").alias(name) for name in names]
