"""Invoice, fold and per-customer model jobs, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import baskets as B
from cohortkit.plans.rfm import lines_of, tx_of
from cohortkit.streaming.folders import stored

FOLDS = 5
FOLD_SEED = 42


def invoice_quantities(spark: SparkSession, tables: str) -> DataFrame:
    """Total quantity of each customer's invoice."""
    return B.invoice_quantities(tx_of(spark, tables))


def complete_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice quantities of known customers without the invoice number."""
    return B.complete_invoices(invoice_quantities(spark, tables))


def distinct_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct known customers."""
    return B.distinct_customers(tx_of(spark, tables).select("customer_id"))


def repeat_customer_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice quantity rows of customers with more than five invoices."""
    return B.repeat_customers(complete_invoices(spark, tables))


def customer_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Known customers dealt into five stratified folds."""
    return B.customer_folds(distinct_customers(spark, tables), k=FOLDS, seed=FOLD_SEED)


def fold_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice quantity rows tagged with their customer's fold."""
    rows = complete_invoices(spark, tables)
    return B.fold_rows(rows, customer_folds(spark, tables)).select("customer_id", "quantity", "fold")


def invoice_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row per invoice with lines, quantity, net value and times."""
    return B.invoice_summary(lines_of(spark, tables))


def per_customer_kmeans(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """One single-cluster model per repeat customer, written as a table to the new folder ``output``."""
    return stored(B.customer_kmeans(complete_invoices(spark, tables)), "customer-models", output)


_INVOICES_CTE = """
WITH inv AS (
  SELECT customer_id, invoice_no, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM invoice_lines GROUP BY customer_id, invoice_no),
known AS (SELECT customer_id, quantity FROM inv WHERE customer_id IS NOT NULL),
rep AS (SELECT * FROM known WHERE customer_id IN (
  SELECT customer_id FROM known GROUP BY customer_id HAVING count(*) > 5))
"""

INVOICE_QUANTITIES_SQL = _INVOICES_CTE + "SELECT customer_id, invoice_no, quantity FROM inv"
COMPLETE_INVOICES_SQL = _INVOICES_CTE + "SELECT customer_id, quantity FROM known"
DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL"
REPEAT_CUSTOMER_INVOICES_SQL = _INVOICES_CTE + "SELECT customer_id, quantity FROM rep"

# The deal order of the folds: stratum by id quartile, then a seeded md5 hash, then the id.
_FOLDS_CTE = f"""
WITH ids AS (SELECT DISTINCT customer_id FROM invoice_lines WHERE customer_id IS NOT NULL),
st AS (SELECT customer_id, ntile(4) OVER (ORDER BY customer_id) AS stratum FROM ids),
dealt AS (
  SELECT customer_id,
         CAST((row_number() OVER (ORDER BY stratum,
              CAST(('0x' || substr(md5('{FOLD_SEED}:' || CAST(customer_id AS VARCHAR)), 1, 15)) AS BIGINT),
              customer_id) - 1) % {FOLDS} + 1 AS BIGINT) AS fold
  FROM st)
"""

CUSTOMER_FOLDS_SQL = _FOLDS_CTE + "SELECT customer_id, fold FROM dealt"
FOLD_ROWS_SQL = _FOLDS_CTE.rstrip() + """,
inv AS (
  SELECT customer_id, invoice_no, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM invoice_lines GROUP BY customer_id, invoice_no)
SELECT inv.customer_id, inv.quantity, dealt.fold FROM inv JOIN dealt USING (customer_id)
"""

INVOICE_SUMMARY_SQL = """
SELECT customer_id, invoice_no, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(CASE WHEN count(quantity * unit_price) = count(*) THEN sum(quantity * unit_price) END
            AS DECIMAL(38,3)) AS spend,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM invoice_lines GROUP BY customer_id, invoice_no
"""

PER_CUSTOMER_KMEANS_SQL = _INVOICES_CTE + """
SELECT customer_id, CAST(1 AS BIGINT) AS cluster, CAST(count(*) AS BIGINT) AS size,
       avg(quantity) AS center,
       CASE WHEN var_pop(quantity) > 0 THEN var_pop(quantity) * count(*) ELSE 0.0 END AS wss,
       CASE WHEN var_samp(quantity) > 0 THEN CAST(count(*) - 1 AS DOUBLE) ELSE 0.0 END AS wss_standardized
FROM rep GROUP BY customer_id
"""
