"""Tier profile, importance, distribution and normalisation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import density as D
from cohortkit.operators import profiles as Pr
from cohortkit.operators import rfm as R
from cohortkit.plans.rfm import RFM_CTE_SQL, rfm_scores, tx_of

LOG_METRICS = ("log_recency", "log_frequency", "log_spend", "tenure_days")


def tier_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean metrics per tier, null where any value is missing."""
    return Pr.tier_profile(rfm_scores(spark, tables))


def tier_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean metrics per tier, spend mean skipping unknown spend."""
    return Pr.tier_means(rfm_scores(spark, tables))


def population_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean metrics over all customers."""
    return Pr.population_means(rfm_scores(spark, tables))


def relative_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Tier mean over population mean minus one, per metric."""
    return Pr.relative_importance(rfm_scores(spark, tables))


def importance_heatmap(spark: SparkSession, tables: str) -> DataFrame:
    """Relative importance in long form with labels and display order."""
    return Pr.importance_heatmap(relative_importance(spark, tables))


def log_metrics_single(spark: SparkSession, tables: str) -> DataFrame:
    """ln(R), ln(F + 1), ln(M) and raw T per customer."""
    return Pr.log_metrics(rfm_scores(spark, tables), "single")


def log_metrics_faceted(spark: SparkSession, tables: str) -> DataFrame:
    """ln(R), ln(F), ln(M + 1) and raw T per customer."""
    return Pr.log_metrics(rfm_scores(spark, tables), "faceted")


def rfm_metrics_long(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer and metric."""
    return Pr.metrics_long(rfm_scores(spark, tables))


def rfm_normalized_all(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised metrics over all scored customers."""
    return Pr.normalize(rfm_scores(spark, tables))


def rfm_normalized_eligible(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised metrics over clustering-eligible customers only."""
    return Pr.normalize(R.eligible_customers(rfm_scores(spark, tables)))


def snake_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean normalised metric per tier."""
    return Pr.snake_profile(rfm_normalized_all(spark, tables))


def _log_values(spark: SparkSession, tables: str, preset: str) -> DataFrame:
    logs = Pr.log_metrics(rfm_scores(spark, tables), preset)
    return logs.unpivot(["customer_id", "tier"], list(LOG_METRICS), "metric", "value")


def tier_density_single(spark: SparkSession, tables: str) -> DataFrame:
    """Exact kernel densities of the single-chart log metrics per tier."""
    return D.tier_density(_log_values(spark, tables, "single"))


def tier_density_faceted(spark: SparkSession, tables: str) -> DataFrame:
    """Exact kernel densities of the faceted-chart log metrics per tier."""
    return D.tier_density(_log_values(spark, tables, "faceted"))


def approx_tier_density(spark: SparkSession, tables: str) -> DataFrame:
    """Binned kernel densities of the single-chart log metrics per tier."""
    return D.binned_tier_density(_log_values(spark, tables, "single"))


_STRICT = "CASE WHEN count({c}) = count(*) THEN avg({c}) END"

TIER_PROFILE_SQL = RFM_CTE_SQL + f"""
SELECT tier, {_STRICT.format(c='recency_days')} AS r_mean, {_STRICT.format(c='frequency')} AS f_mean,
       {_STRICT.format(c='spend')} AS m_mean, {_STRICT.format(c='tenure_days')} AS t_mean
FROM rfm GROUP BY tier
"""

TIER_MEANS_SQL = RFM_CTE_SQL + f"""
SELECT tier, {_STRICT.format(c='recency_days')} AS recency_mean, {_STRICT.format(c='frequency')} AS frequency_mean,
       avg(spend) AS spend_mean, {_STRICT.format(c='tenure_days')} AS tenure_mean
FROM rfm GROUP BY tier
"""

POPULATION_MEANS_SQL = RFM_CTE_SQL + f"""
SELECT CAST({_STRICT.format(c='recency_days')} AS DOUBLE) AS recency,
       CAST({_STRICT.format(c='frequency')} AS DOUBLE) AS frequency,
       avg(spend) AS spend, CAST({_STRICT.format(c='tenure_days')} AS DOUBLE) AS tenure
FROM rfm
"""

_IMPORTANCE_CTE = RFM_CTE_SQL.rstrip() + f""",
tm AS (
  SELECT tier, {_STRICT.format(c='recency_days')} AS r, {_STRICT.format(c='frequency')} AS f,
         avg(spend) AS m, {_STRICT.format(c='tenure_days')} AS t
  FROM rfm GROUP BY tier),
pm AS (
  SELECT {_STRICT.format(c='recency_days')} AS r, {_STRICT.format(c='frequency')} AS f,
         avg(spend) AS m, {_STRICT.format(c='tenure_days')} AS t FROM rfm),
imp AS (
  SELECT tm.tier,
         CASE WHEN pm.r <> 0 THEN tm.r / pm.r - 1 END AS recency,
         CASE WHEN pm.f <> 0 THEN tm.f / pm.f - 1 END AS frequency,
         CASE WHEN pm.m <> 0 THEN tm.m / pm.m - 1 END AS spend,
         CASE WHEN pm.t <> 0 THEN tm.t / pm.t - 1 END AS tenure
  FROM tm, pm WHERE tm.tier IN ('Gold', 'Silver', 'Bronze'))
"""

RELATIVE_IMPORTANCE_SQL = _IMPORTANCE_CTE + "SELECT tier, recency, frequency, spend, tenure FROM imp"

IMPORTANCE_HEATMAP_SQL = _IMPORTANCE_CTE + """
, long AS (
  SELECT tier, 'Recency' AS metric, recency AS value, 1 AS mo FROM imp
  UNION ALL SELECT tier, 'Frequency', frequency, 2 FROM imp
  UNION ALL SELECT tier, 'Monetary', spend, 3 FROM imp
  UNION ALL SELECT tier, 'Tenure', tenure, 4 FROM imp)
SELECT tier, metric, value,
       regexp_replace(CAST(CAST(round_even(value, 2) AS DECIMAL(38,2)) AS VARCHAR), '\\.?0+$', '') AS label,
       CAST(CASE tier WHEN 'Bronze' THEN 1 WHEN 'Silver' THEN 2 ELSE 3 END AS BIGINT) AS tier_order,
       CAST(mo AS BIGINT) AS metric_order
FROM long
"""


def _ln(x: str) -> str:
    return f"CASE WHEN {x} > 0 THEN ln({x}) END"


LOG_METRICS_SINGLE_SQL = RFM_CTE_SQL + f"""
SELECT customer_id, tier, {_ln('recency_days')} AS log_recency, {_ln('frequency + 1')} AS log_frequency,
       {_ln('spend')} AS log_spend, CAST(tenure_days AS DOUBLE) AS tenure_days
FROM rfm
"""

LOG_METRICS_FACETED_SQL = RFM_CTE_SQL + f"""
SELECT customer_id, tier, {_ln('recency_days')} AS log_recency, {_ln('frequency')} AS log_frequency,
       {_ln('spend + 1')} AS log_spend, CAST(tenure_days AS DOUBLE) AS tenure_days
FROM rfm
"""

RFM_METRICS_LONG_SQL = RFM_CTE_SQL + """
SELECT customer_id, tier, 'recency_days' AS metric, CAST(recency_days AS DOUBLE) AS value FROM rfm
UNION ALL SELECT customer_id, tier, 'frequency', CAST(frequency AS DOUBLE) FROM rfm
UNION ALL SELECT customer_id, tier, 'spend', spend FROM rfm
UNION ALL SELECT customer_id, tier, 'tenure_days', CAST(tenure_days AS DOUBLE) FROM rfm
"""


def _normalized_sql(population: str) -> str:
    ms = ("recency_days", "frequency", "spend", "tenure_days")
    a = ", ".join(f"CASE WHEN {m} + 1 > 0 THEN ln({m} + 1) END AS {m}" for m in ms)
    y = ", ".join(f"round_even({m} - avg({m}) OVER (), 1) AS {m}" for m in ms)
    z = ", ".join(
        f"CASE WHEN count({m}) OVER () >= 2 AND stddev_samp({m}) OVER () > 0 "
        f"THEN ({m} - avg({m}) OVER ()) / stddev_samp({m}) OVER () END AS {m}"
        for m in ms
    )
    return RFM_CTE_SQL.rstrip() + f""",
pop AS (SELECT * FROM rfm {population}),
a AS (SELECT customer_id, tier, {a} FROM pop),
y AS (SELECT customer_id, tier, {y} FROM a),
z AS (SELECT customer_id, tier, {z} FROM y)
"""


RFM_NORMALIZED_ALL_SQL = _normalized_sql("") + "SELECT * FROM z"
RFM_NORMALIZED_ELIGIBLE_SQL = (
    _normalized_sql("WHERE customer_id IS NOT NULL AND spend > 0") + "SELECT * FROM z"
)
NORMALIZED_ELIGIBLE_CTE_SQL = _normalized_sql("WHERE customer_id IS NOT NULL AND spend > 0")

SNAKE_PROFILE_SQL = _normalized_sql("") + """
SELECT tier, 'recency_days' AS metric, avg(recency_days) AS value, CAST(1 AS BIGINT) AS metric_order FROM z GROUP BY tier
UNION ALL SELECT tier, 'frequency', avg(frequency), 2 FROM z GROUP BY tier
UNION ALL SELECT tier, 'spend', avg(spend), 3 FROM z GROUP BY tier
UNION ALL SELECT tier, 'tenure_days', avg(tenure_days), 4 FROM z GROUP BY tier
"""


def _density_sql(preset: str) -> str:
    if preset == "single":
        r, f, m = _ln("recency_days"), _ln("frequency + 1"), _ln("spend")
    else:
        r, f, m = _ln("recency_days"), _ln("frequency"), _ln("spend + 1")
    return RFM_CTE_SQL.rstrip() + f""",
vals AS (
  SELECT tier, 'log_recency' AS metric, {r} AS value FROM rfm
  UNION ALL SELECT tier, 'log_frequency', {f} FROM rfm
  UNION ALL SELECT tier, 'log_spend', {m} FROM rfm
  UNION ALL SELECT tier, 'tenure_days', CAST(tenure_days AS DOUBLE) FROM rfm),
v AS (SELECT * FROM vals WHERE value IS NOT NULL),
st AS (
  SELECT tier, metric, count(*) AS n, stddev_samp(value) AS sd,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, min(value) AS anyv
  FROM v GROUP BY tier, metric HAVING count(*) >= 2),
bw AS (
  SELECT tier, metric, n,
         0.9 * (CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                     WHEN sd > 0 THEN sd WHEN abs(anyv) > 0 THEN abs(anyv) ELSE 1 END) * pow(n, -0.2) AS h
  FROM st),
rg AS (SELECT metric, min(value) AS lo, (max(value) - min(value)) / 511.0 AS step FROM v GROUP BY metric),
g AS (SELECT metric, p.range AS point, lo + (p.range - 1) * step AS x FROM rg, range(1, 513) p)
SELECT bw.tier, bw.metric, CAST(g.point AS BIGINT) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / bw.h) * ((g.x - v.value) / bw.h))) / (sqrt(2 * pi()) * bw.n * bw.h)
         AS density
FROM bw JOIN g ON g.metric = bw.metric
JOIN v ON v.metric = bw.metric AND v.tier IS NOT DISTINCT FROM bw.tier
GROUP BY bw.tier, bw.metric, g.point, g.x, bw.n, bw.h
"""


TIER_DENSITY_SINGLE_SQL = _density_sql("single")
TIER_DENSITY_FACETED_SQL = _density_sql("faceted")
