"""Approximate quartile cuts, scores and cohort counts for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import approx as A
from cohortkit.operators.rfm import metrics_table
from cohortkit.plans.rfm import tx_of


def approx_quartile_cuts(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartile cut points of each customer metric."""
    return A.quartile_cuts(metrics_table(tx_of(spark, tables)))


def approx_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """RFM quartiles, score and tier from approximate cut points."""
    return A.approx_scores(metrics_table(tx_of(spark, tables)))


def approx_cohort_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct active customers and retention per cohort cell."""
    return A.approx_cohort_counts(tx_of(spark, tables))
