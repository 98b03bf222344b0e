"""RFM scoring jobs over a folder of tables, with their SQL statements.

The ``*_SQL`` constants state each result over a view named
``invoice_lines`` using SQL ``ntile``; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import rfm as R
from cohortkit.operators.checks import input_checks as _input_checks
from cohortkit.operators.ranking import BucketSpec
from cohortkit.sources.tables import read_invoice_lines, table_path, transactions
from cohortkit.streaming.folders import stored


def lines_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_invoice_lines(spark, table_path(tables, "invoice_lines"))


def tx_of(spark: SparkSession, tables: str) -> DataFrame:
    return transactions(lines_of(spark, tables))


def transactions_view(spark: SparkSession, tables: str) -> DataFrame:
    """The invoice lines bound to the five typed transaction columns."""
    return tx_of(spark, tables)


def input_checks(spark: SparkSession, tables: str) -> DataFrame:
    """One validation row counting repeated, anonymous and null-valued lines."""
    return _input_checks(lines_of(spark, tables))


def snapshot_date(spark: SparkSession, tables: str) -> DataFrame:
    """The latest invoice date, the reference date of recency and tenure."""
    return R.snapshot_date(tx_of(spark, tables))


def _one_metric(spark: SparkSession, tables: str, spec: BucketSpec) -> DataFrame:
    ranked = R.rfm_metrics(tx_of(spark, tables), specs=(spec,))
    return ranked.select("customer_id", spec.metric, spec.out)


def monetary_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Net spend per customer and its ascending quartile."""
    return _one_metric(spark, tables, R.RFM_SPECS[2])


def recency_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Days since the last purchase and its quartile, most recent scoring 4."""
    return _one_metric(spark, tables, R.RFM_SPECS[0])


def frequency_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice lines per customer and its ascending quartile."""
    return _one_metric(spark, tables, R.RFM_SPECS[1])


def tenure_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Days since the first purchase and its ascending quartile."""
    return _one_metric(spark, tables, R.RFM_SPECS[3])


def rfm_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The four metrics and four quartiles of every customer."""
    return R.rfm_metrics(tx_of(spark, tables)).select(*R.METRIC_COLUMNS)


def rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer's RFM quartiles, code, score and tier."""
    return R.rfm_table(tx_of(spark, tables))


def rfm_segmentation(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The customer score table, written to the new folder ``output``."""
    return stored(rfm_scores(spark, tables), "customer-scores", output)


def rfm_known_customers(spark: SparkSession, tables: str) -> DataFrame:
    """RFM scores computed after removing anonymous lines."""
    return R.rfm_table(tx_of(spark, tables), drop_anonymous=True)


def eligible_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Scored customers with a known id and positive spend."""
    return R.eligible_customers(rfm_scores(spark, tables))


def segment_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per RFM code, largest first."""
    return R.segment_sizes(rfm_scores(spark, tables))


def tier_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per value tier."""
    return R.tier_counts(rfm_scores(spark, tables))


def spend_quartile_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean spend within each spend quartile."""
    return R.spend_quartile_stats(monetary_quartiles(spark, tables)).select("m_quartile", "mean_spend")


def spend_quartile_mins(spark: SparkSession, tables: str) -> DataFrame:
    """Lowest spend within each spend quartile, the cut points."""
    return R.spend_quartile_stats(monetary_quartiles(spark, tables)).select("m_quartile", "min_spend")


TRANSACTIONS_VIEW_SQL = """
SELECT customer_id, invoice_no, invoice_ts, CAST(quantity AS BIGINT) AS quantity,
       CAST(unit_price AS DECIMAL(18,4)) AS unit_price
FROM invoice_lines
"""

INPUT_CHECKS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS anonymous_lines,
       CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative_quantity_lines,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price_lines,
       CAST(count(*) FILTER (WHERE invoice_ts IS NULL) AS BIGINT) AS null_time_lines,
       CAST(count(*) FILTER (WHERE invoice_no IS NULL) AS BIGINT) AS null_invoice_lines,
       CAST(count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS customers
FROM invoice_lines
"""

SNAPSHOT_DATE_SQL = "SELECT max(CAST(invoice_ts AS DATE)) AS snapshot_date FROM invoice_lines"

# Metrics and quartiles of every customer in SQL, the basis of the RFM statements.
METRICS_CTE_SQL = """
WITH act AS (
  SELECT customer_id,
         min(CAST(invoice_ts AS DATE)) AS first_date,
         max(CAST(invoice_ts AS DATE)) AS last_date,
         count(*) AS frequency,
         CASE WHEN count(quantity * unit_price) = count(*) THEN sum(quantity * unit_price) END AS spend_exact
  FROM {source} GROUP BY customer_id),
snap AS (SELECT max(last_date) AS s FROM act),
met AS (
  SELECT customer_id,
         CAST(s - last_date AS BIGINT) AS recency_days,
         CAST(frequency AS BIGINT) AS frequency,
         CAST(spend_exact AS DOUBLE) AS spend,
         CAST(s - first_date AS BIGINT) AS tenure_days
  FROM act, snap),
q AS (
  SELECT *,
    CAST(CASE WHEN recency_days IS NOT NULL THEN ntile(4) OVER (PARTITION BY recency_days IS NULL
         ORDER BY recency_days DESC, customer_id ASC NULLS LAST) END AS BIGINT) AS r_quartile,
    CAST(ntile(4) OVER (ORDER BY frequency, customer_id ASC NULLS LAST) AS BIGINT) AS f_quartile,
    CAST(CASE WHEN spend IS NOT NULL THEN ntile(4) OVER (PARTITION BY spend IS NULL
         ORDER BY spend, customer_id ASC NULLS LAST) END AS BIGINT) AS m_quartile,
    CAST(CASE WHEN tenure_days IS NOT NULL THEN ntile(4) OVER (PARTITION BY tenure_days IS NULL
         ORDER BY tenure_days, customer_id ASC NULLS LAST) END AS BIGINT) AS t_quartile
  FROM met),
scored AS (
  SELECT *,
    coalesce(CAST(r_quartile AS VARCHAR), 'NA') || coalesce(CAST(f_quartile AS VARCHAR), 'NA')
      || coalesce(CAST(m_quartile AS VARCHAR), 'NA') || coalesce(CAST(t_quartile AS VARCHAR), 'NA') AS rfm_code,
    CAST(r_quartile + f_quartile + m_quartile + t_quartile AS BIGINT) AS score
  FROM q),
rfm AS (
  SELECT *, CASE WHEN score > 12 THEN 'Gold' WHEN score > 8 THEN 'Silver' WHEN score > 0 THEN 'Bronze' END AS tier
  FROM scored)
"""

RFM_CTE_SQL = METRICS_CTE_SQL.format(source="invoice_lines")
KNOWN_CTE_SQL = METRICS_CTE_SQL.format(source="(SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL)")

_SCORE_COLS = ("customer_id, recency_days, frequency, spend, tenure_days, r_quartile, f_quartile, "
               "m_quartile, t_quartile, rfm_code, score, tier")
_METRIC_COLS = ("customer_id, recency_days, frequency, spend, tenure_days, r_quartile, f_quartile, "
                "m_quartile, t_quartile")

RFM_SEGMENTATION_SQL = RFM_CTE_SQL + f"SELECT {_SCORE_COLS} FROM rfm"
RFM_KNOWN_CUSTOMERS_SQL = KNOWN_CTE_SQL + f"SELECT {_SCORE_COLS} FROM rfm"
RFM_METRICS_SQL = RFM_CTE_SQL + f"SELECT {_METRIC_COLS} FROM rfm"
MONETARY_QUARTILES_SQL = RFM_CTE_SQL + "SELECT customer_id, spend, m_quartile FROM rfm"
RECENCY_QUARTILES_SQL = RFM_CTE_SQL + "SELECT customer_id, recency_days, r_quartile FROM rfm"
FREQUENCY_QUARTILES_SQL = RFM_CTE_SQL + "SELECT customer_id, frequency, f_quartile FROM rfm"
TENURE_QUARTILES_SQL = RFM_CTE_SQL + "SELECT customer_id, tenure_days, t_quartile FROM rfm"
ELIGIBLE_CUSTOMERS_SQL = RFM_CTE_SQL + (
    f"SELECT {_SCORE_COLS} FROM rfm WHERE customer_id IS NOT NULL AND spend > 0"
)
SEGMENT_SIZES_SQL = RFM_CTE_SQL + """
SELECT rfm_code, customers,
       CAST(row_number() OVER (ORDER BY customers DESC, rfm_code COLLATE "C" ASC) AS BIGINT) AS size_rank
FROM (SELECT rfm_code, CAST(count(*) AS BIGINT) AS customers FROM rfm GROUP BY rfm_code)
"""
TIER_COUNTS_SQL = RFM_CTE_SQL + """
SELECT tier, CAST(count(*) AS BIGINT) AS customers,
       CAST(CASE tier WHEN 'Gold' THEN 1 WHEN 'Silver' THEN 2 WHEN 'Bronze' THEN 3 ELSE 4 END AS BIGINT) AS tier_order
FROM rfm GROUP BY tier
"""
SPEND_QUARTILE_MEANS_SQL = RFM_CTE_SQL + "SELECT m_quartile, avg(spend) AS mean_spend FROM rfm GROUP BY m_quartile"
SPEND_QUARTILE_MINS_SQL = RFM_CTE_SQL + "SELECT m_quartile, min(spend) AS min_spend FROM rfm GROUP BY m_quartile"
