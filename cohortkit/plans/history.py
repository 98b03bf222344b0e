"""Score history, tier migration, cohort tier mix and active accounts."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import snapshots as S
from cohortkit.operators.cohorts import customer_cohorts
from cohortkit.operators.rfm import rfm_table
from cohortkit.plans.rfm import RFM_CTE_SQL, rfm_scores, tx_of
from cohortkit.sources.tables import read_customer_accounts, table_path
from cohortkit.streaming.folders import shared_folder


def monthly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """RFM scores and tiers of every customer as of every month end."""
    return S.rfm_monthly_snapshots(tx_of(spark, tables))


def rfm_monthly_snapshots(
    spark: SparkSession, tables: str, output: str | None = None, as_of: Sequence[datetime.date] | None = None
) -> DataFrame:
    """The score history, written to the table ``output`` by month end.

    With ``as_of``, only these month ends are written anew; the others stay.
    """
    output = output or shared_folder(spark, "score-history")
    found = monthly_scores(spark, tables)
    S.write_snapshots(found if as_of is None else found.where(F.col("as_of").isin(*as_of)), output)
    return S.read_snapshots(spark, output).select(*found.columns)


def tier_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Customers moving between tiers from one month end to the next."""
    return S.tier_migration(monthly_scores(spark, tables))


def cohort_tier_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of each acquisition cohort in each current value tier."""
    tx = tx_of(spark, tables)
    cohorts = customer_cohorts(tx).select("customer_id", "cohort_month")
    tiers = rfm_scores(spark, tables).select(F.col("customer_id").alias("cid"), "tier")
    joined = cohorts.join(tiers, cohorts.customer_id.eqNullSafe(tiers.cid))
    return joined.groupBy("cohort_month", "tier").agg(F.count(F.lit(1)).alias("customers"))


def active_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Scored customers with an active account and tenure over one month."""
    scored = rfm_table(tx_of(spark, tables), keep_dates=True)
    accounts = read_customer_accounts(spark, table_path(tables, "customer_accounts"))
    active = accounts.where(F.col("is_active") == 1).select("customer_id", "country")
    keep = scored.where(
        F.col("customer_id").isNotNull() & (F.add_months("first_date", 1) < F.col("snapshot_date"))
    )
    return keep.join(active, "customer_id").select("customer_id", "tier", "tenure_days", "recency_days", "country")


# As-of dates and the lines each one sees, then the same scoring as the RFM statement.
_SNAPSHOT_BASE_SQL = """
WITH bounds AS (
  SELECT CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS lo,
         CAST(date_trunc('month', max(invoice_ts)) AS DATE) AS hi FROM invoice_lines),
month_ends AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS as_of
  FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) t(m)),
act AS (
  SELECT a.as_of, l.customer_id,
         min(CAST(l.invoice_ts AS DATE)) AS first_date, max(CAST(l.invoice_ts AS DATE)) AS last_date,
         count(*) AS frequency,
         CASE WHEN count(l.quantity * l.unit_price) = count(*) THEN sum(l.quantity * l.unit_price) END AS spend_exact
  FROM month_ends a JOIN invoice_lines l ON l.invoice_ts IS NOT NULL AND CAST(l.invoice_ts AS DATE) <= a.as_of
  GROUP BY a.as_of, l.customer_id),
met AS (
  SELECT as_of, customer_id, CAST(as_of - last_date AS BIGINT) AS recency_days, CAST(frequency AS BIGINT) AS frequency,
         CAST(spend_exact AS DOUBLE) AS spend, CAST(as_of - first_date AS BIGINT) AS tenure_days
  FROM act),
q AS (
  SELECT *,
    CAST(ntile(4) OVER (PARTITION BY as_of ORDER BY recency_days DESC, customer_id ASC NULLS LAST) AS BIGINT) AS r_quartile,
    CAST(ntile(4) OVER (PARTITION BY as_of ORDER BY frequency, customer_id ASC NULLS LAST) AS BIGINT) AS f_quartile,
    CAST(CASE WHEN spend IS NOT NULL THEN ntile(4) OVER (PARTITION BY as_of, spend IS NULL
         ORDER BY spend, customer_id ASC NULLS LAST) END AS BIGINT) AS m_quartile,
    CAST(ntile(4) OVER (PARTITION BY as_of ORDER BY tenure_days, customer_id ASC NULLS LAST) AS BIGINT) AS t_quartile
  FROM met),
snap AS (
  SELECT *, CAST(r_quartile + f_quartile + m_quartile + t_quartile AS BIGINT) AS score FROM q),
tiered AS (
  SELECT *, CASE WHEN score > 12 THEN 'Gold' WHEN score > 8 THEN 'Silver' WHEN score > 0 THEN 'Bronze' END AS tier
  FROM snap)
"""

RFM_MONTHLY_SNAPSHOTS_SQL = _SNAPSHOT_BASE_SQL + """
SELECT as_of, customer_id, recency_days, frequency, spend, tenure_days,
       r_quartile, f_quartile, m_quartile, t_quartile, score, tier FROM tiered
"""

TIER_MIGRATION_SQL = _SNAPSHOT_BASE_SQL + """
, paired AS (
  SELECT as_of, tier,
         lag(tier) OVER (PARTITION BY customer_id ORDER BY as_of) AS prev_tier,
         lag(1) OVER (PARTITION BY customer_id ORDER BY as_of) AS prev_present
  FROM tiered)
SELECT as_of, CASE WHEN prev_present IS NULL THEN 'New' ELSE prev_tier END AS from_tier, tier AS to_tier,
       CAST(count(*) AS BIGINT) AS customers
FROM paired WHERE as_of > (SELECT min(as_of) FROM tiered)
GROUP BY ALL
"""

COHORT_TIER_MIX_SQL = RFM_CTE_SQL.rstrip() + """,
coh AS (
  SELECT customer_id, min(CAST(date_trunc('month', invoice_ts) AS DATE)) AS cohort_month
  FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY customer_id)
SELECT coh.cohort_month, rfm.tier, CAST(count(*) AS BIGINT) AS customers
FROM coh JOIN rfm ON coh.customer_id IS NOT DISTINCT FROM rfm.customer_id
GROUP BY coh.cohort_month, rfm.tier
"""

ACTIVE_CUSTOMERS_SQL = RFM_CTE_SQL.rstrip() + """,
dates AS (
  SELECT customer_id, min(CAST(invoice_ts AS DATE)) AS first_date FROM invoice_lines GROUP BY customer_id),
sn AS (SELECT max(CAST(invoice_ts AS DATE)) AS s FROM invoice_lines)
SELECT rfm.customer_id, rfm.tier, rfm.tenure_days, rfm.recency_days, a.country
FROM rfm JOIN dates d ON d.customer_id = rfm.customer_id
JOIN customer_accounts a ON a.customer_id = rfm.customer_id AND a.is_active = 1, sn
WHERE CAST(d.first_date + INTERVAL 1 MONTH AS DATE) < sn.s
"""
