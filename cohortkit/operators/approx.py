"""Approximate variants for very large customer tables.

Quantile cut points come from Spark's mergeable quantile sketch
(``percentile_approx``), which is built map-side and merged, so no global
sort is needed. Quartiles assigned by value against those cuts give equal
values the same quartile; a customer can only move by one quartile, and
only when its exact rank lies within the sketch's rank error of a bucket
boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scores import rfm_score, tier_of_score
from cohortkit.operators.cohorts import CELL_KEYS, customer_months, with_cohort
from cohortkit.operators.rfm import METRICS, RFM_SPECS

FRACTIONS = (0.25, 0.5, 0.75)
# Relative rank error of the sketch is about 1 / ACCURACY.
ACCURACY = 10_000


def quartile_cuts(metrics: DataFrame, columns: Sequence[str] = METRICS, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate 25/50/75% cut points per metric, nulls left out."""
    long = metrics.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "metric", "value"
    )
    cuts = long.where(F.col("value").isNotNull()).groupBy("metric").agg(
        F.percentile_approx("value", list(FRACTIONS), accuracy).alias("cuts")
    )
    return cuts.select(
        "metric",
        F.posexplode("cuts").alias("i", "value"),
    ).select(
        "metric",
        F.element_at(F.array(*[F.lit(f) for f in FRACTIONS]), F.col("i") + 1).alias("fraction"),
        "value",
    )


def _bucket(v: Column, cuts: Column) -> Column:
    return F.when(v.isNotNull(), (F.lit(1) + F.size(F.filter(cuts, lambda c: c < v))).cast("bigint"))


def approx_scores(metrics: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Quartiles, score and tier from sketch cut points.

    The cuts are one small aggregate (three numbers per metric) whose
    values are then applied as literals. Descending metrics (recency) are
    cut on their negated value so the most recent buyers score 4.
    """
    signed = {s.out: (-F.col(s.metric) if s.descending else F.col(s.metric)).cast("double") for s in RFM_SPECS}
    cut_row = metrics.agg(
        *[F.percentile_approx(signed[s.out], list(FRACTIONS), accuracy).alias(s.out) for s in RFM_SPECS]
    ).first()

    def cuts(name: str) -> Column:
        return F.array(*[F.lit(float(c)) for c in (cut_row[name] or [])]).cast("array<double>")

    out = metrics.select(
        "customer_id",
        *[_bucket(signed[s.out], cuts(s.out)).alias(s.out) for s in RFM_SPECS],
    )
    q = [F.col(s.out) for s in RFM_SPECS]
    return out.withColumn("score", rfm_score(*q)).withColumn("tier", tier_of_score(F.col("score")))


def approx_cohort_counts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active customers per cohort cell with HyperLogLog++.

    The anonymous customer counts once wherever it is active. The estimate
    at index 1 gives an estimated retention percentage, unrounded.
    """
    months = with_cohort(customer_months(tx))
    cells = months.groupBy(*CELL_KEYS).agg(
        (
            F.approx_count_distinct("customer_id", rsd)
            + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0))
        ).cast("double").alias("active_customers_est")
    )
    size = F.max(F.when(F.col("cohort_index") == 1, F.col("active_customers_est"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.withColumn("retention_pct_est", F.col("active_customers_est") / size * 100.0)
