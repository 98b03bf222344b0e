"""Structured Streaming jobs over the invoice line table.

Each job keeps its running state in Spark's state store (checkpointed, so
a restarted query neither loses nor double counts rows) and writes every
micro-batch's updated rows with ``foreachBatch`` into a log partitioned by
batch id. A replayed batch overwrites its own partition, so the log is
exactly-once. The current table is the latest row per key in the log
(merge on read), which is an upsert by key.

No row is dropped as late: there is no watermark, because a line may
arrive months after its invoice time and still move a customer's cohort.
The state is bounded by keys (customers, or customer-months), not by rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import cohort_index, month_start
from cohortkit.sources.tables import INVOICE_LINE_SCHEMA
from cohortkit.streaming.folders import path_exists

LOG = "log"
CHECKPOINT = "_checkpoint"


def read_line_stream(
    spark: SparkSession, folder: str, files: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Invoice line files of a landing folder as a stream, oldest file first.

    ``files`` is an optional glob on file names within the folder.
    """
    reader = spark.readStream.schema(INVOICE_LINE_SCHEMA)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _write_batch(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    return write


@dataclass
class StreamRun:
    """A started or finished streaming job and its folder."""

    folder: str
    query: object

    @property
    def log_path(self) -> str:
        return os.path.join(self.folder, LOG)


def start(updates: DataFrame, folder: str, available_now: bool = True, name: str | None = None) -> StreamRun:
    """Run a streaming aggregation in update mode into the batch log of ``folder``."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(folder, CHECKPOINT))
        .foreachBatch(_write_batch(os.path.join(folder, LOG)))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return StreamRun(folder, writer.start())


def latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last written row of every key in a batch log."""
    packed = F.struct(*[F.col(v) for v in values])
    folded = log.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("v"))
    return folded.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


# Customer activity months -------------------------------------------------

def customer_month_sets(lines: DataFrame) -> DataFrame:
    """Streaming state: the set of active months of every customer."""
    timed = lines.where(F.col("invoice_ts").isNotNull())
    return timed.groupBy("customer_id").agg(F.collect_set(month_start("invoice_ts")).alias("months"))


def cohort_counts_from_log(log: DataFrame) -> DataFrame:
    """Cohort cells from the latest month set of every customer."""
    sets = latest(log, ["customer_id"], ["months"])
    pairs = sets.select(
        "customer_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    return pairs.groupBy("cohort_month", cohort_index("month", "cohort_month").alias("cohort_index")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )


# Customer metrics ---------------------------------------------------------

def customer_metric_updates(lines: DataFrame) -> DataFrame:
    """Streaming state: purchase dates, lines and exact spend per customer."""
    value = F.col("quantity") * F.col("unit_price")
    return lines.groupBy("customer_id").agg(
        F.min(F.to_date("invoice_ts")).alias("first_date"),
        F.max(F.to_date("invoice_ts")).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(value).alias("spend_sum"),
        F.count(F.when(F.col("unit_price").isNull(), 1)).alias("null_price_lines"),
    )


def customer_metrics_from_log(log: DataFrame) -> DataFrame:
    """The customer table: the latest metrics of every customer."""
    cur = latest(log, ["customer_id"], ["first_date", "last_date", "frequency", "spend_sum", "null_price_lines"])
    return cur.select(
        "customer_id",
        "first_date",
        "last_date",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.when(F.col("null_price_lines") == 0, F.col("spend_sum")).cast("decimal(38,3)").alias("spend"),
        F.col("null_price_lines").cast("bigint").alias("null_price_lines"),
    )


# Monthly activity ---------------------------------------------------------

def month_customer_updates(lines: DataFrame) -> DataFrame:
    """Streaming state: lines per (month, customer)."""
    timed = lines.where(F.col("invoice_ts").isNotNull())
    return timed.groupBy(month_start("invoice_ts").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("lines")
    )


def monthly_active_from_log(log: DataFrame) -> DataFrame:
    """Active customers and lines per month from the latest pair counts."""
    cur = latest(log, ["month", "customer_id"], ["lines"])
    return cur.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("lines").cast("bigint").alias("lines")
    )


def run_to_end(updates: DataFrame, folder: str) -> DataFrame:
    """Process everything available, then return the batch log."""
    run = start(updates, folder, available_now=True)
    run.query.awaitTermination()
    spark = updates.sparkSession
    if not path_exists(spark, run.log_path):  # the input had no rows
        return spark.createDataFrame([], updates.schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    return spark.read.schema(updates.schema.add("batch_id", "long")).parquet(run.log_path)
