"""Sales, credit note and account jobs over a folder of tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import accounts as A
from cohortkit.operators import sales as S
from cohortkit.plans.rfm import RFM_CTE_SQL, lines_of, tx_of
from cohortkit.sources.tables import read_customer_accounts, table_path
from cohortkit.streaming.folders import stored

# Countries that charts show first.
COUNTRY_LEVELS = ("United Kingdom", "Germany", "France")


def monthly_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, sales, credits, average order value and credit rate per month."""
    return S.monthly_kpis(lines_of(spark, tables))


def credit_note_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every credit note line with the sale it most likely cancels."""
    return S.credit_note_matches(lines_of(spark, tables))


def category_order(spark: SparkSession, tables: str) -> DataFrame:
    """Display order of the countries in charts."""
    return S.category_order(lines_of(spark, tables), "country", COUNTRY_LEVELS)


def account_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Share of new accounts that bought within 90 days, by opening month."""
    accounts = read_customer_accounts(spark, table_path(tables, "customer_accounts"))
    return A.account_conversion(tx_of(spark, tables), accounts)


def customer_master(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """All known customers with account, cohort, spend, tier and churn flag, written to ``output``."""
    accounts = read_customer_accounts(spark, table_path(tables, "customer_accounts"))
    return stored(A.customer_master(tx_of(spark, tables), accounts), "customer-master", output)


MONTHLY_KPIS_SQL = """
WITH l AS (
  SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, trim(invoice_no) AS invoice,
         quantity * unit_price AS v
  FROM invoice_lines WHERE invoice_ts IS NOT NULL),
m AS (
  SELECT month,
         CAST(count(DISTINCT invoice) FILTER (WHERE v > 0) AS BIGINT) AS orders,
         CAST(coalesce(sum(v) FILTER (WHERE v > 0), 0) AS DECIMAL(38,3)) AS sales,
         CAST(coalesce(sum(v) FILTER (WHERE v < 0), 0) AS DECIMAL(38,3)) AS credits
  FROM l GROUP BY month)
SELECT month, orders, sales, credits, sales + credits AS net_sales,
       CAST(sales AS DOUBLE) / nullif(orders, 0) AS average_order_value,
       -CAST(credits AS DOUBLE) / nullif(CAST(sales AS DOUBLE), 0) AS credit_rate
FROM m
"""

CREDIT_NOTE_MATCHES_SQL = """
WITH sales AS (
  SELECT customer_id, stock_code, invoice_ts, max(invoice_no) AS sale_no
  FROM invoice_lines WHERE quantity > 0 AND invoice_ts IS NOT NULL GROUP BY ALL),
credits AS (SELECT * FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0)
SELECT c.customer_id, c.invoice_no AS credit_no, c.stock_code, c.invoice_ts AS credit_ts, c.quantity,
       s.sale_no, s.invoice_ts AS sale_ts
FROM credits c ASOF LEFT JOIN sales s
  ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND c.invoice_ts >= s.invoice_ts
"""

CATEGORY_ORDER_SQL = """
WITH c AS (
  SELECT DISTINCT country, list_position(['United Kingdom', 'Germany', 'France'], country) AS level
  FROM invoice_lines WHERE country IS NOT NULL)
SELECT country, CAST(row_number() OVER (ORDER BY coalesce(nullif(level, 0), 4), country) AS BIGINT) AS position,
       coalesce(level, 0) > 0 AS listed
FROM c
"""

ACCOUNT_CONVERSION_SQL = """
WITH f AS (
  SELECT customer_id, min(CAST(invoice_ts AS DATE)) AS first_purchase
  FROM invoice_lines WHERE quantity > 0 GROUP BY customer_id),
a AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS opened_month,
         (SELECT max(CAST(invoice_ts AS DATE)) FROM invoice_lines) - CAST(created_at AS DATE) >= 90 AS seen,
         first_purchase - CAST(created_at AS DATE) <= 90 AS bought
  FROM customer_accounts LEFT JOIN f USING (customer_id)),
m AS (
  SELECT opened_month, count(*) AS accounts, count(*) FILTER (WHERE seen) AS observed,
         count(*) FILTER (WHERE seen AND bought) AS converted
  FROM a GROUP BY opened_month)
SELECT *, converted / nullif(observed, 0) AS conversion_rate FROM m
"""

# The master table without the churn flag, which has no short SQL statement.
CUSTOMER_MASTER_SQL = RFM_CTE_SQL + """
SELECT customer_id, a.customer_id IS NOT NULL AS has_account, is_active, country,
       CAST(date_trunc('month', act.first_date) AS DATE) AS cohort_month, rfm.spend, score, tier
FROM rfm JOIN act USING (customer_id) FULL JOIN customer_accounts a USING (customer_id)
WHERE customer_id IS NOT NULL
"""
