"""Cohort and retention jobs over a folder of tables.

Each job takes a session and the folder holding ``invoice_lines.parquet``
and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over a view named ``invoice_lines``; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import cohorts as C
from cohortkit.sources.tables import read_invoice_lines, table_path, transactions
from cohortkit.streaming.folders import stored

# Month indexes shown in the wide retention tables.
MATRIX_INDEXES = tuple(range(1, 26))


def _tx(spark: SparkSession, tables: str) -> DataFrame:
    return transactions(read_invoice_lines(spark, table_path(tables, "invoice_lines")))


def cohort_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active customers per monthly cohort and month index."""
    return C.cohort_counts(_tx(spark, tables))


def cohort_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Newly acquired customers per monthly cohort."""
    return C.cohort_sizes(C.cohort_counts(_tx(spark, tables)))


def retention_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Cohort cells with active customers, cohort size and retention percentage."""
    return C.retention_rates(C.cohort_counts(_tx(spark, tables)))


def cohort_retention(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The retention cells, written as a table to the new folder ``output``."""
    return stored(retention_cells(spark, tables), "cohort-retention", output)


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's acquisition month, last active month and active months."""
    return C.customer_cohorts(_tx(spark, tables))


def retention_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Wide retention percentages, columns m1..m25."""
    return C.retention_matrix(retention_cells(spark, tables), "retention_pct", MATRIX_INDEXES)


def retention_count_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Wide active-customer counts, columns m1..m25."""
    return C.retention_matrix(cohort_counts(spark, tables), "active_customers", MATRIX_INDEXES)


def retention_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Retention heatmap cells after month 1 with labels and cohort order."""
    return C.retention_heatmap(retention_cells(spark, tables))


def retention_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Retention line-chart series, one per cohort."""
    return C.retention_curves(retention_cells(spark, tables))


def retention_long(spark: SparkSession, tables: str) -> DataFrame:
    """Retention percentages in long form, as the charts read them."""
    return C.retention_long(retention_cells(spark, tables))


def monthly_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: active, new and returning customers and lines."""
    return C.monthly_active_customers(_tx(spark, tables))


def cohort_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Net spend, lines and null-price lines per cohort cell."""
    lines = read_invoice_lines(spark, table_path(tables, "invoice_lines"))
    return C.cohort_spend(lines)


_CELLS_SQL = """
WITH act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
  FROM invoice_lines WHERE invoice_ts IS NOT NULL),
coh AS (
  SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM act),
cells AS (
  SELECT cohort_month,
         CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) + 1 AS BIGINT)
           AS cohort_index,
         CAST(count(*) AS BIGINT) AS active_customers
  FROM coh GROUP BY 1, 2),
rates AS (
  SELECT c.*, s.active_customers AS cohort_size,
         round_even(CAST(c.active_customers AS DOUBLE) / s.active_customers * 100.0, 0) + 0.0 AS retention_pct
  FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.cohort_index = 1)
"""

COHORT_COUNTS_SQL = _CELLS_SQL + "SELECT cohort_month, cohort_index, active_customers FROM cells"

COHORT_SIZES_SQL = _CELLS_SQL + (
    "SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE cohort_index = 1"
)

COHORT_RETENTION_SQL = _CELLS_SQL + (
    "SELECT cohort_month, cohort_index, active_customers, cohort_size, retention_pct FROM rates"
)

CUSTOMER_COHORTS_SQL = """
SELECT customer_id,
       min(CAST(date_trunc('month', invoice_ts) AS DATE)) AS cohort_month,
       max(CAST(date_trunc('month', invoice_ts) AS DATE)) AS last_month,
       CAST(count(DISTINCT date_trunc('month', invoice_ts)) AS BIGINT) AS active_months
FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY customer_id
"""


def _matrix_sql(value: str, cast: str) -> str:
    cols = ", ".join(
        f"CAST(max(CASE WHEN cohort_index = {i} THEN {value} END) AS {cast}) AS m{i}" for i in MATRIX_INDEXES
    )
    return _CELLS_SQL + f"SELECT cohort_month, {cols} FROM rates GROUP BY cohort_month"


RETENTION_MATRIX_SQL = _matrix_sql("retention_pct", "DOUBLE")
RETENTION_COUNT_MATRIX_SQL = _matrix_sql("active_customers", "BIGINT")

RETENTION_HEATMAP_SQL = _CELLS_SQL + """
, ord AS (
  SELECT cohort_month, CAST(row_number() OVER (ORDER BY cohort_month DESC) AS BIGINT) AS cohort_order
  FROM (SELECT DISTINCT cohort_month FROM cells))
SELECT r.cohort_month, r.cohort_index, r.retention_pct,
       CASE WHEN r.retention_pct > 0 THEN ln(r.retention_pct) END AS log_pct,
       CAST(CAST(r.retention_pct AS BIGINT) AS VARCHAR) || '%' AS pct_label,
       strftime(r.cohort_month, '%b %Y') AS cohort_label,
       o.cohort_order
FROM rates r JOIN ord o USING (cohort_month)
WHERE r.cohort_index <> 1
"""

RETENTION_CURVES_SQL = _CELLS_SQL + """
SELECT strftime(cohort_month, '%b %Y') AS cohort_label, cohort_month, cohort_index, retention_pct FROM rates
"""

RETENTION_LONG_SQL = _CELLS_SQL + """
SELECT CAST(epoch(cohort_month) AS BIGINT) AS cohort_epoch, cohort_index,
       strftime(cohort_month, '%b %Y') AS cohort_label, retention_pct
FROM rates
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH act AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, count(*) AS lines
  FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY ALL),
coh AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM act)
SELECT month,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE month = cohort_month) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE month <> cohort_month) AS BIGINT) AS returning_customers,
       CAST(sum(lines) AS BIGINT) AS lines
FROM coh GROUP BY month
"""

COHORT_SPEND_SQL = """
WITH l AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, quantity, unit_price
  FROM invoice_lines WHERE invoice_ts IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM l)
SELECT cohort_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) + 1 AS BIGINT)
         AS cohort_index,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,3)) AS spend,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price_lines
FROM c GROUP BY 1, 2
"""
