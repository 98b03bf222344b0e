"""Customer lifetimes: churn flags and the survival curve.

Both start from distinct purchase days or months per customer, so the
wholesale account that holds a third of all lines contributes at most one
row per calendar day before anything is shuffled by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_number, month_start

# A customer counts as churned when the silence since the last purchase
# exceeds this many of their own average gaps between purchase days ...
GAP_MULTIPLE = 3.0
# ... and at least this many days; one-day buyers need the longer silence.
MIN_SILENCE_DAYS = 90
SINGLE_PURCHASE_SILENCE_DAYS = 180
# Months without a purchase after which a customer's lifetime has ended.
CHURN_MONTHS = 3


def purchase_rhythm(tx: DataFrame) -> DataFrame:
    """Per known customer: first and last purchase day, purchase days, mean gap.

    A return is no purchase: only lines with a positive quantity count.
    """
    days = (
        tx.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & (F.col("quantity") > 0))
        .select("customer_id", F.to_date("invoice_ts").alias("day"))
        .distinct()
    )
    per = days.groupBy("customer_id").agg(
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchase_days"),
    )
    gap = F.datediff("last_purchase", "first_purchase") / (F.col("purchase_days") - 1)
    return per.withColumn("mean_gap_days", F.when(F.col("purchase_days") > 1, gap.cast("double")))


def churn_flags(tx: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Flag likely churned customers from the silence since their last purchase.

    ``churn_score`` is the silence in days over the customer's mean gap
    between purchase days (null for one-day buyers). A customer is churned
    when the silence exceeds ``GAP_MULTIPLE`` mean gaps and
    ``MIN_SILENCE_DAYS`` days, or ``SINGLE_PURCHASE_SILENCE_DAYS`` days for
    one-day buyers, or when their account is flagged inactive.
    """
    rhythm = purchase_rhythm(tx)
    snapshot = tx.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    silence = F.datediff(F.lit(snapshot), "last_purchase")
    out = rhythm.withColumn("recency_days", silence.cast("bigint")).withColumn(
        "churn_score", F.when(F.col("mean_gap_days") > 0, F.col("recency_days") / F.col("mean_gap_days"))
    )
    if accounts is not None:
        acc = accounts.select("customer_id", F.col("is_active").cast("int").alias("account_active"))
        out = out.join(acc, "customer_id", "left")
    else:
        out = out.withColumn("account_active", F.lit(None).cast("int"))
    by_rhythm = F.when(
        F.col("purchase_days") > 1,
        (F.col("recency_days") > GAP_MULTIPLE * F.col("mean_gap_days")) & (F.col("recency_days") > MIN_SILENCE_DAYS),
    ).otherwise(F.col("recency_days") > SINGLE_PURCHASE_SILENCE_DAYS)
    inactive = F.coalesce(F.col("account_active") == 0, F.lit(False))
    reason = (
        F.when(inactive, F.lit("inactive account"))
        .when(by_rhythm & (F.col("purchase_days") > 1), F.lit("silent for over three usual gaps"))
        .when(by_rhythm, F.lit("one-time buyer gone quiet"))
    )
    return out.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        F.col("purchase_days").cast("bigint").alias("purchase_days"),
        "mean_gap_days",
        "recency_days",
        "churn_score",
        "account_active",
        (inactive | by_rhythm).alias("churned"),
        reason.alias("reason"),
    )


def survival_curve(tx: DataFrame, churn_months: int = CHURN_MONTHS) -> DataFrame:
    """Kaplan-Meier share of customers still buying by months since acquisition.

    A customer's lifetime runs from the month of the first purchase to that of
    the last; a return is no purchase. It has ended (an event) when the last active month lies more
    than ``churn_months`` months before the latest month in the data;
    otherwise it is censored at the latest month. Anonymous lines are one
    customer, as in the cohort tables. The curve table has one row for every
    month index from 1 to the last, so the running product is a window over a tiny table.
    """
    latest = tx.agg(F.max(month_start("invoice_ts"))).first()[0]
    bought = tx.where(F.col("invoice_ts").isNotNull() & (F.col("quantity") > 0))
    months = bought.select("customer_id", month_start("invoice_ts").alias("month")).distinct()
    per = months.groupBy("customer_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    end = F.lit(latest).cast("date")
    ended = (month_number(end) - month_number("last")) > churn_months
    duration = F.when(ended, month_number("last") - month_number("first") + 1).otherwise(
        month_number(end) - month_number("first") + 1
    )
    lives = per.select(duration.cast("bigint").alias("month_index"), ended.alias("ended"))
    counts = lives.groupBy("month_index").agg(
        F.count(F.when(F.col("ended"), 1)).alias("churned"),
        F.count(F.when(~F.col("ended"), 1)).alias("censored"),
    )
    every = counts.agg(F.max("month_index").alias("last")).where("last is not null")
    every = every.select(F.explode(F.sequence(F.lit(1).cast("bigint"), "last")).alias("month_index"))
    counts = every.join(counts, "month_index", "left").fillna(0, ["churned", "censored"])
    later = Window.orderBy(F.col("month_index").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(later))
    step = F.log(F.lit(1.0) - F.col("churned") / F.col("at_risk"))
    surv = at_risk.withColumn(
        "survival",
        F.when(F.col("churned") == F.col("at_risk"), F.lit(0.0)).otherwise(F.exp(F.sum(step).over(earlier))),
    )
    zero = F.min(F.when(F.col("churned") == F.col("at_risk"), F.col("month_index"))).over(Window.partitionBy())
    return surv.withColumn(
        "survival", F.when(zero.isNotNull() & (F.col("month_index") >= zero), F.lit(0.0)).otherwise(F.col("survival"))
    ).select(
        "month_index",
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("churned").cast("bigint").alias("churned"),
        F.col("censored").cast("bigint").alias("censored"),
        "survival",
    )
