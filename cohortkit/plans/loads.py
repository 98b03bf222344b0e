"""Incremental jobs that apply the invoice line loads one export file at a time.

With the ``state`` folder of an earlier run, stopped or finished, a job applies
only the loads that are not in its ledger yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.tables import read_invoice_lines, table_path
from cohortkit.streaming import loads as L
from cohortkit.streaming.folders import shared_folder


def rfm_incremental_upsert(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Customer purchase summary kept current by merging each load."""
    lines = read_invoice_lines(spark, table_path(tables, "invoice_lines"))
    state = state or shared_folder(spark, "customer-loads")
    L.apply_customer_loads(lines, state)
    return L.customer_table(spark, state)


def cohort_incremental_update(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Cohort retention cells kept current by merging each load."""
    lines = read_invoice_lines(spark, table_path(tables, "invoice_lines"))
    state = state or shared_folder(spark, "cohort-loads")
    L.apply_cohort_loads(lines, state)
    return L.cohort_cells(spark, state)
