"""Recency, frequency, monetary and tenure (RFM) scoring.

Per customer (anonymous lines form one customer):

* ``recency_days``: snapshot date minus the date of the last purchase;
* ``frequency``: number of invoice lines, returns and repeats included;
* ``spend``: exact decimal sum of quantity x unit price, null when any of
  the customer's lines has no price;
* ``tenure_days``: snapshot date minus the date of the first purchase.

The snapshot date is the latest invoice date, with no day added. Each
metric is cut into quartiles over every customer (recency descending, so
the most recent buyers score 4), and the quartiles give a four-digit code,
a 4-16 score and a Gold / Silver / Bronze tier.

All four metrics come from one ``groupBy`` over the lines (partial
aggregation runs map-side, so a wholesale account holding a third of the
lines is combined before the shuffle). The customer table is
materialised once and then ranked without any single-partition window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scores import TIER_LEVELS, level_order, rfm_code, rfm_score, tier_of_score
from cohortkit.operators.common import materialize
from cohortkit.operators.ranking import BucketSpec, quantile_buckets

METRICS = ("recency_days", "frequency", "spend", "tenure_days")
QUARTILES = ("r_quartile", "f_quartile", "m_quartile", "t_quartile")
RFM_SPECS = (
    BucketSpec("recency_days", "r_quartile", descending=True),
    BucketSpec("frequency", "f_quartile"),
    BucketSpec("spend", "m_quartile"),
    BucketSpec("tenure_days", "t_quartile"),
)
METRIC_COLUMNS = ("customer_id", *METRICS, *QUARTILES)
SCORE_COLUMNS = (*METRIC_COLUMNS, "rfm_code", "score", "tier")


def line_value():
    """Net value of a line, quantity x unit price."""
    return F.col("quantity") * F.col("unit_price")


def exact_spend(value=None):
    """Exact sum of line values, null if any line value is null."""
    value = line_value() if value is None else value
    return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))


def customer_activity(tx: DataFrame) -> DataFrame:
    """One row per customer: first and last purchase date, lines, exact spend."""
    day = F.to_date("invoice_ts")
    return tx.groupBy("customer_id").agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        exact_spend().alias("spend_exact"),
    )


def snapshot_date(tx: DataFrame) -> DataFrame:
    """One row: the latest invoice date; null timestamps are ignored."""
    return tx.agg(F.max(F.to_date("invoice_ts")).alias("snapshot_date"))


def customer_metrics(activity: DataFrame, as_of: datetime.date | None, keep_dates: bool = False) -> DataFrame:
    """The four raw metrics measured from ``as_of``.

    With ``keep_dates`` the first and last purchase dates and the snapshot
    date are kept as well.
    """
    snap = F.lit(as_of).cast("date")
    extra = [F.col("first_date"), F.col("last_date"), snap.alias("snapshot_date")] if keep_dates else []
    return activity.select(
        "customer_id",
        F.datediff(snap, "last_date").cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("spend_exact").cast("double").alias("spend"),
        F.datediff(snap, "first_date").cast("bigint").alias("tenure_days"),
        *extra,
    )


def metrics_table(tx: DataFrame, as_of: datetime.date | None = None, keep_dates: bool = False) -> DataFrame:
    """The materialised raw metrics of every customer, before ranking."""
    activity = materialize(customer_activity(tx))
    if as_of is None:
        as_of = activity.agg(F.max("last_date")).first()[0]
    return customer_metrics(activity, as_of, keep_dates)


DATE_COLUMNS = ("first_date", "last_date", "snapshot_date")


def rfm_metrics(
    tx: DataFrame,
    as_of: datetime.date | None = None,
    specs=RFM_SPECS,
    keep_dates: bool = False,
) -> DataFrame:
    """Customer metrics with their quartiles, ranked over all customers."""
    metrics = metrics_table(tx, as_of, keep_dates)
    ranked = quantile_buckets(metrics, specs, key="customer_id")
    dates = DATE_COLUMNS if keep_dates else ()
    return ranked.select("customer_id", *METRICS, *[s.out for s in specs], *dates)


def with_scores(metrics: DataFrame) -> DataFrame:
    """Add the four-digit code, the score and the tier."""
    q = [F.col(c) for c in QUARTILES]
    return metrics.withColumn("rfm_code", rfm_code(*q)).withColumn("score", rfm_score(*q)).withColumn(
        "tier", tier_of_score(F.col("score"))
    )


def rfm_table(
    tx: DataFrame,
    as_of: datetime.date | None = None,
    drop_anonymous: bool = False,
    keep_dates: bool = False,
) -> DataFrame:
    """The scored customer table: metrics, quartiles, code, score and tier.

    ``keep_dates`` also keeps first and last purchase and snapshot dates.
    """
    if drop_anonymous:
        tx = tx.where(F.col("customer_id").isNotNull())
    scored = with_scores(rfm_metrics(tx, as_of, keep_dates=keep_dates))
    return scored.select(*SCORE_COLUMNS, *(DATE_COLUMNS if keep_dates else ()))


def eligible_customers(rfm: DataFrame) -> DataFrame:
    """Known customers with positive spend, scored before the filter."""
    return rfm.where(F.col("customer_id").isNotNull() & (F.col("spend") > 0))


def segment_sizes(rfm: DataFrame) -> DataFrame:
    """Customers per RFM code, ranked by size then code.

    At most 5^4 codes exist, so the final ordering window is tiny.
    """
    counts = rfm.groupBy("rfm_code").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.orderBy(F.col("customers").desc(), F.col("rfm_code").asc())
    return counts.withColumn("size_rank", F.row_number().over(w).cast("bigint"))


def tier_counts(rfm: DataFrame) -> DataFrame:
    """Customers per tier with the display order Gold, Silver, Bronze, null."""
    return rfm.groupBy("tier").agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "tier_order", level_order(F.col("tier"), TIER_LEVELS)
    )


def spend_quartile_stats(rfm: DataFrame) -> DataFrame:
    """Mean and lowest spend per spend quartile (null quartile included)."""
    return rfm.groupBy("m_quartile").agg(
        F.avg("spend").alias("mean_spend"), F.min("spend").alias("min_spend")
    )
