"""RFM history: scores as of every month end, and tier migration.

For every month end from the first to the last invoice month, the lines
dated on or before it are scored exactly as the current RFM table is, with
recency and tenure measured from that month end and quartiles ranked among
the customers present then.

Lines are reduced once to (customer, month) aggregates; running totals
over each customer's months (a window whose partitions hold one row per
month, so a hot customer is no bigger than any other) give every
(month end, customer) row, and the quartiles are ranked within each month
end by the distributed exact rank.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_start
from cohortkit.functions.scores import rfm_score, tier_of_score
from cohortkit.operators.common import materialize
from cohortkit.operators.ranking import quantile_buckets
from cohortkit.operators.rfm import METRICS, QUARTILES, RFM_SPECS

SNAPSHOT_COLUMNS = ("as_of", "customer_id", *METRICS, *QUARTILES, "score", "tier")


def monthly_metrics(tx: DataFrame) -> DataFrame:
    """Raw RFM metrics of every customer present at every month end."""
    value = F.col("quantity") * F.col("unit_price")
    timed = tx.where(F.col("invoice_ts").isNotNull())
    per_month = timed.groupBy("customer_id", month_start("invoice_ts").alias("month")).agg(
        F.min(F.to_date("invoice_ts")).alias("first_date"),
        F.max(F.to_date("invoice_ts")).alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(value).alias("spend"),
        F.count(F.when(value.isNull(), 1)).alias("null_values"),
    )
    per_month = materialize(per_month)
    bounds = per_month.agg(F.max("month").alias("hi")).first()
    last_month = bounds["hi"]
    firsts = per_month.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    months = firsts.select(
        "customer_id",
        F.explode(F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    # A null customer id is one customer, so the join is null-safe.
    grid = months.join(
        per_month,
        (months.customer_id.eqNullSafe(per_month.customer_id)) & (months.month == per_month.month),
        "left",
    ).select(months.customer_id, months.month, "first_date", "last_date", "lines", "spend", "null_values")
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    as_of = F.last_day("month")
    running = grid.select(
        as_of.alias("as_of"),
        "customer_id",
        F.min("first_date").over(upto).alias("first_date"),
        F.max("last_date").over(upto).alias("last_date"),
        F.sum("lines").over(upto).alias("lines"),
        F.sum("spend").over(upto).alias("spend"),
        F.sum("null_values").over(upto).alias("null_values"),
    )
    return running.select(
        "as_of",
        "customer_id",
        F.datediff("as_of", "last_date").cast("bigint").alias("recency_days"),
        F.col("lines").cast("bigint").alias("frequency"),
        F.when(F.col("null_values") == 0, F.col("spend")).cast("double").alias("spend"),
        F.datediff("as_of", "first_date").cast("bigint").alias("tenure_days"),
    )


def rfm_monthly_snapshots(tx: DataFrame) -> DataFrame:
    """Scores and tiers of every customer as of every month end."""
    metrics = materialize(monthly_metrics(tx))
    ranked = quantile_buckets(metrics, RFM_SPECS, group_by=("as_of",))
    q = [F.col(c) for c in QUARTILES]
    return ranked.withColumn("score", rfm_score(*q)).withColumn("tier", tier_of_score(F.col("score"))).select(
        *SNAPSHOT_COLUMNS
    )


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write snapshots partitioned by as_of; they take the place of earlier ones of the same as_of.

    Each run adds files of its own, marked with the time of the run, and
    ``read_snapshots`` takes the newest of every as_of. So a reader never meets
    a half-replaced month, and a stopped run changes nothing.
    """
    snapshots.withColumn("written", F.lit(time.time_ns())).write.mode("append").partitionBy("as_of", "written").parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The current snapshot of every as_of in a table that ``write_snapshots`` wrote."""
    table = spark.read.parquet(path)
    newest = table.groupBy("as_of").agg(F.max("written").alias("written"))
    return table.join(F.broadcast(newest), ["as_of", "written"], "left_semi").drop("written")  # one row per month


def tier_migration(snapshots: DataFrame, new_label: str = "New") -> DataFrame:
    """Customers moving from their tier at the previous month end to the current one.

    A customer present at a month end stays present at every later one, so
    the previous row of the customer is the previous month end unless the
    customer is new. The first month end has no previous one and no rows.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("as_of")
    first_as_of = snapshots.agg(F.min("as_of")).first()[0]
    prev_present = F.lag(F.lit(True)).over(by_customer)
    prev_tier = F.lag("tier").over(by_customer)
    moves = snapshots.select(
        "as_of",
        F.when(prev_present.isNull(), F.lit(new_label)).otherwise(prev_tier).alias("from_tier"),
        F.col("tier").alias("to_tier"),
    )
    return (
        moves.where(F.col("as_of") > F.lit(first_as_of))
        .groupBy("as_of", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
