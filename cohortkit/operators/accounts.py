"""Customer accounts beside their purchases: conversion of new accounts and the customer master table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_start
from cohortkit.operators.lifetimes import churn_flags
from cohortkit.operators.rfm import rfm_table, snapshot_date

# Days after its opening in which an account should have bought.
CONVERSION_DAYS = 90


def account_conversion(tx: DataFrame, accounts: DataFrame, days: int = CONVERSION_DAYS) -> DataFrame:
    """Per opening month: accounts, those opened at least ``days`` ago, and the share of these that bought in time.

    A purchase is a line with a positive quantity. One before the opening
    counts as in time, since some accounts are entered after the first sale.
    """
    first = (
        tx.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("customer_id")
        .agg(F.min(F.to_date("invoice_ts")).alias("first_purchase"))
    )
    latest = F.lit(snapshot_date(tx).first()[0]).cast("date")
    opened = F.to_date("created_at")
    observed = F.datediff(latest, opened) >= days
    in_time = F.datediff("first_purchase", opened) <= days
    months = (
        accounts.join(first, "customer_id", "left")
        .groupBy(month_start("created_at").alias("opened_month"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count(F.when(observed, 1)).alias("observed"),
            F.count(F.when(observed & in_time, 1)).alias("converted"),
        )
    )
    rate = F.when(F.col("observed") > 0, F.col("converted") / F.col("observed"))
    return months.withColumn("conversion_rate", rate)


def customer_master(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per known customer with a purchase line or an account: account, cohort, spend, tier and churn.

    Scores rank everyone, anonymous buyers included. What is unknown for a
    customer is null, such as the tier of an account that never bought.
    """
    scores = rfm_table(tx, keep_dates=True).where(F.col("customer_id").isNotNull())
    scores = scores.select("customer_id", month_start("first_date").alias("cohort_month"), "spend", "score", "tier")
    churn = churn_flags(tx, accounts).select("customer_id", "churned")
    known = accounts.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "is_active", "country", F.lit(True).alias("has_account")
    )
    return (
        known.join(scores, "customer_id", "full")
        .join(churn, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("has_account", F.lit(False)).alias("has_account"),
            "is_active",
            "country",
            "cohort_month",
            "spend",
            "score",
            "tier",
            "churned",
        )
    )
