"""Streaming jobs over the invoice line table, run until the input is consumed.

With the ``state`` folder of an earlier run, stopped or finished, a job goes on
from there and reads only files that it has not counted yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.streaming import streams as S
from cohortkit.streaming.folders import is_folder, shared_folder


def _stream(spark: SparkSession, tables: str) -> DataFrame:
    """The invoice line table as a stream, be it one file or a folder of part files."""
    path = f"{tables}/invoice_lines.parquet"
    if is_folder(spark, path):
        return S.read_line_stream(spark, path)
    return S.read_line_stream(spark, tables, files="invoice_lines.parquet")


def stream_cohort_counts(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Cohort activity counts maintained from the invoice line stream."""
    log = S.run_to_end(S.customer_month_sets(_stream(spark, tables)), state or shared_folder(spark, "stream-cohorts"))
    return S.cohort_counts_from_log(log)


def stream_customer_metrics(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Per-customer purchase summary maintained from the invoice line stream."""
    log = S.run_to_end(S.customer_metric_updates(_stream(spark, tables)), state or shared_folder(spark, "stream-customers"))
    return S.customer_metrics_from_log(log)


def stream_monthly_active(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Monthly active customers and lines maintained from the invoice line stream."""
    log = S.run_to_end(S.month_customer_updates(_stream(spark, tables)), state or shared_folder(spark, "stream-months"))
    return S.monthly_active_from_log(log)


STREAM_CUSTOMER_METRICS_SQL = """
SELECT customer_id, min(CAST(invoice_ts AS DATE)) AS first_date, max(CAST(invoice_ts AS DATE)) AS last_date,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(CASE WHEN count(unit_price) = count(*) THEN sum(quantity * unit_price) END AS DECIMAL(38,3)) AS spend,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price_lines
FROM invoice_lines GROUP BY customer_id
"""

STREAM_MONTHLY_ACTIVE_SQL = """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
       CAST(count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), 'anonymous')) AS BIGINT) AS active_customers,
       CAST(count(*) AS BIGINT) AS lines
FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY 1
"""
