"""Load-by-load maintenance of the customer summary and the cohort cells.

A load is the set of invoice lines that came in one export file; loads are
applied in the order of their earliest ``loaded_at``. A run applies every
pending load (or the next ``max_loads`` of them) in one set of Spark jobs,
writes a new snapshot of the maintained tables, and only then records the
applied loads in a ledger. A stopped run leaves at most an unreferenced
snapshot that later runs ignore, so no load is applied twice and
the result does not depend on how many runs, stops and restarts occurred.
Snapshots are numbered by run, so an export that arrives late but sorts
before applied ones still makes the newest snapshot.

Layout of a state folder::

    ledger/                  load_seq, export_file, run (the run that applied it)
    customers/run=N/         customer summary after runs 1..N
    pairs/run=N/             distinct (customer, month) pairs after runs 1..N
    cells/run=N/             cohort cells after runs 1..N
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_start
from cohortkit.operators.cohorts import CELL_KEYS, retention_rates, with_cohort
from cohortkit.operators.common import materialize
from cohortkit.streaming.folders import path_exists


@dataclass(frozen=True)
class Load:
    seq: int
    export_file: str


def load_order(lines: DataFrame) -> list[Load]:
    """Loads in order of earliest ``loaded_at`` (one entry per export file).

    Only this per-file listing reaches the driver: one small row per export
    file, however many lines the files hold.
    """
    firsts = lines.groupBy("export_file").agg(F.min("loaded_at").alias("first"))
    rows = firsts.orderBy("first", "export_file").collect()
    return [Load(i + 1, r["export_file"]) for i, r in enumerate(rows)]


def _ledger(spark: SparkSession, state: str) -> DataFrame | None:
    path = os.path.join(state, "ledger")
    return spark.read.parquet(path) if path_exists(spark, path) else None


def committed(spark: SparkSession, state: str) -> tuple[set[str], int]:
    """Export files already applied and the last run."""
    ledger = _ledger(spark, state)
    if ledger is None:
        return set(), 0
    rows = ledger.select("export_file", "run").collect()
    return {r["export_file"] for r in rows}, max((r["run"] for r in rows), default=0)


def _pending(spark: SparkSession, lines: DataFrame, state: str, max_loads: int | None):
    done, run = committed(spark, state)
    order = load_order(lines)
    pending = [ld for ld in order if ld.export_file not in done]
    if max_loads is not None:
        pending = pending[:max_loads]
    return pending, run


def _pending_lines(spark: SparkSession, lines: DataFrame, pending: list[Load]) -> DataFrame:
    table = spark.createDataFrame([(ld.export_file, ld.seq) for ld in pending], "pending_file string, load_seq bigint")
    return lines.join(table, F.col("export_file").eqNullSafe(F.col("pending_file"))).drop("pending_file")


def _record(spark: SparkSession, state: str, pending: list[Load], run: int) -> None:
    rows = [(ld.seq, ld.export_file, run) for ld in pending]
    spark.createDataFrame(rows, "load_seq bigint, export_file string, run bigint").write.mode("append").parquet(
        os.path.join(state, "ledger")
    )


def _snapshot(state: str, table: str, run: int) -> str:
    return os.path.join(state, table, f"run={run}")


def _next_run(spark: SparkSession, state: str, tables: Sequence[str], run: int) -> int:
    """The first run after ``run`` without a snapshot, be it one that a stopped run left."""
    run += 1
    while any(path_exists(spark, _snapshot(state, table, run)) for table in tables):
        run += 1
    return run


# Customer summary ---------------------------------------------------------

SUMMARY_COLUMNS = ("customer_id", "first_date", "last_date", "frequency", "spend_sum", "null_price_lines")
SUMMARY_SCHEMA = (
    "customer_id bigint, first_date date, last_date date, frequency bigint, spend_sum decimal(38,3), null_price_lines bigint"
)


def _summaries(lines: DataFrame) -> DataFrame:
    value = F.col("quantity") * F.col("unit_price")
    return lines.groupBy("customer_id").agg(
        F.min(F.to_date("invoice_ts")).alias("first_date"),
        F.max(F.to_date("invoice_ts")).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,3)").alias("spend_sum"),
        F.count(F.when(F.col("unit_price").isNull(), 1)).alias("null_price_lines"),
    )


def _merge_summaries(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.sum("spend_sum").cast("decimal(38,3)").alias("spend_sum"),
        F.sum("null_price_lines").cast("bigint").alias("null_price_lines"),
    )


def apply_customer_loads(lines: DataFrame, state: str, max_loads: int | None = None) -> int:
    """Merge pending loads into the customer summary; returns loads applied."""
    spark = lines.sparkSession
    pending, run = _pending(spark, lines, state, max_loads)
    if not pending:
        return 0
    new = _summaries(_pending_lines(spark, lines, pending))
    if run:
        prev = spark.read.parquet(_snapshot(state, "customers", run)).select(*SUMMARY_COLUMNS)
        new = prev.unionByName(new)
    last = _next_run(spark, state, ["customers"], run)
    _merge_summaries(new).write.parquet(_snapshot(state, "customers", last))
    _record(spark, state, pending, last)
    return len(pending)


def customer_table(spark: SparkSession, state: str) -> DataFrame:
    """The current customer summary after all committed loads."""
    _, run = committed(spark, state)
    if not run:
        cur = spark.createDataFrame([], SUMMARY_SCHEMA)
    else:
        cur = spark.read.parquet(_snapshot(state, "customers", run))
    return cur.select(
        "customer_id",
        "first_date",
        "last_date",
        "frequency",
        F.when(F.col("null_price_lines") == 0, F.col("spend_sum")).cast("decimal(38,3)").alias("spend"),
        "null_price_lines",
    )


# Cohort cells ---------------------------------------------------------------

CELL_SCHEMA = "cohort_month date, cohort_index bigint, active_customers bigint"


def _cells(pairs: DataFrame) -> DataFrame:
    return with_cohort(pairs).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("active_customers"))


def apply_cohort_loads(lines: DataFrame, state: str, max_loads: int | None = None) -> int:
    """Merge pending loads into the (customer, month) state and the cohort cells.

    Only customers touched by the loads are recounted: their old cells are
    subtracted and their cells under the (possibly earlier) new cohort month
    added, so a late line that moves a customer to an earlier cohort moves
    all of that customer's months.
    """
    spark = lines.sparkSession
    pending, run = _pending(spark, lines, state, max_loads)
    if not pending:
        return 0
    batch = _pending_lines(spark, lines, pending).where(F.col("invoice_ts").isNotNull())
    batch_pairs = batch.select("customer_id", month_start("invoice_ts").alias("month")).distinct()
    if run:
        prev_pairs = spark.read.parquet(_snapshot(state, "pairs", run))
        prev_cells = spark.read.parquet(_snapshot(state, "cells", run))
    else:
        prev_pairs = spark.createDataFrame([], "customer_id bigint, month date")
        prev_cells = spark.createDataFrame([], CELL_SCHEMA)
    batch_pairs = materialize(batch_pairs)
    touched = batch_pairs.select("customer_id").distinct()
    null_safe = prev_pairs.customer_id.eqNullSafe(touched.customer_id)
    old = prev_pairs.join(touched, null_safe, "left_semi")
    new = old.unionByName(batch_pairs).distinct()
    delta = (
        _cells(old).withColumn("active_customers", -F.col("active_customers"))
        .unionByName(_cells(new))
    )
    cells = (
        prev_cells.unionByName(delta)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("active_customers").cast("bigint").alias("active_customers"))
        .where(F.col("active_customers") != 0)
    )
    pairs = prev_pairs.unionByName(batch_pairs).distinct()
    last = _next_run(spark, state, ["pairs", "cells"], run)
    pairs.write.parquet(_snapshot(state, "pairs", last))
    cells.write.parquet(_snapshot(state, "cells", last))
    _record(spark, state, pending, last)
    return len(pending)


def cohort_cells(spark: SparkSession, state: str) -> DataFrame:
    """The current cohort retention cells after all committed loads."""
    _, run = committed(spark, state)
    cells = spark.read.parquet(_snapshot(state, "cells", run)) if run else spark.createDataFrame([], CELL_SCHEMA)
    return retention_rates(cells)
