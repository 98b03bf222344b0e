"""Monthly acquisition cohorts and retention.

A line's month is the first day of the calendar month of its invoice time.
A customer's cohort is their earliest month and a cell is (cohort, month
index), index 1 being the cohort month itself. Lines without an invoice
time carry no month and are ignored; anonymous lines (null customer id)
form one customer, because Spark groups and partitions null keys together.

The plan shape is: scan two columns -> distinct (customer, month) with a
map-side partial aggregate (so a wholesale account holding a third of all
lines sends one row per month and map task) -> window by customer over that
small table -> count by cell. Cell tables are tiny (months squared) and
bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import cohort_index, month_label, month_start

CELL_KEYS = ("cohort_month", "cohort_index")


def activity_months(tx: DataFrame) -> DataFrame:
    """Customer and activity month of every timed line."""
    return tx.where(F.col("invoice_ts").isNotNull()).select(
        "customer_id", month_start("invoice_ts").alias("month")
    )


def customer_months(tx: DataFrame, with_lines: bool = False) -> DataFrame:
    """Distinct (customer_id, month) pairs, optionally with their line count."""
    act = activity_months(tx)
    if with_lines:
        return act.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("lines"))
    return act.distinct()


def with_cohort(months: DataFrame) -> DataFrame:
    """Add each customer's cohort month and the row's month index."""
    by_customer = Window.partitionBy("customer_id")
    return months.withColumn("cohort_month", F.min("month").over(by_customer)).withColumn(
        "cohort_index", cohort_index("month", "cohort_month")
    )


def cohort_counts(tx: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, cohort_index)."""
    return (
        with_cohort(customer_months(tx))
        .groupBy(*CELL_KEYS)
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def cohort_sizes(counts: DataFrame) -> DataFrame:
    """Newly acquired customers per cohort: the count at index 1."""
    return counts.where(F.col("cohort_index") == 1).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )


def retention_rates(counts: DataFrame) -> DataFrame:
    """Cells with cohort size and ``round(active / size * 100)``, halves to even.

    The rate is per month, not cumulative, so it can rise again.
    """
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("cohort_index") == 1, F.col("active_customers"))).over(by_cohort)
    return (
        counts.withColumn("cohort_size", size)
        .withColumn(
            "retention_pct",
            F.bround((F.col("active_customers") / F.col("cohort_size")) * F.lit(100.0), 0),
        )
        .select(*CELL_KEYS, "active_customers", "cohort_size", "retention_pct")
    )


def customer_cohorts(tx: DataFrame) -> DataFrame:
    """Each customer's first and last active month and number of active months."""
    return (
        customer_months(tx)
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("cohort_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("active_months"),
        )
    )


def retention_matrix(
    cells: DataFrame, value: str, indexes: Sequence[int], prefix: str = "m"
) -> DataFrame:
    """One row per cohort and one column per listed month index.

    The index list is explicit, so no job is needed to discover columns and
    the schema is stable. Missing cells are null, never 0.
    """
    wide = cells.groupBy("cohort_month").pivot("cohort_index", list(indexes)).agg(F.first(value))
    return wide.select("cohort_month", *[F.col(str(i)).alias(f"{prefix}{i}") for i in indexes])


def retention_long(rates: DataFrame) -> DataFrame:
    """Retention cells with the cohort month as epoch seconds (midnight UTC) and as a label."""
    return rates.select(
        (F.unix_date("cohort_month").cast("bigint") * 86400).alias("cohort_epoch"),
        "cohort_index",
        month_label("cohort_month").alias("cohort_label"),
        "retention_pct",
    )


def cohort_order(cells: DataFrame) -> DataFrame:
    """Display order of cohorts, 1 for the newest.

    The window runs over the distinct cohort months only, one row per
    calendar month, so its single partition stays small at any scale.
    """
    cohorts = cells.select("cohort_month").distinct()
    return cohorts.withColumn(
        "cohort_order", F.row_number().over(Window.orderBy(F.col("cohort_month").desc())).cast("bigint")
    )


def retention_heatmap(rates: DataFrame) -> DataFrame:
    """Heatmap cells after the first month, with log value, labels and order."""
    order = cohort_order(rates)
    cells = rates.where(F.col("cohort_index") != 1)
    pct = F.col("retention_pct")
    return cells.join(F.broadcast(order), "cohort_month").select(
        "cohort_month",
        "cohort_index",
        pct,
        F.when(pct > 0, F.log(pct)).alias("log_pct"),
        F.concat(pct.cast("bigint").cast("string"), F.lit("%")).alias("pct_label"),
        month_label("cohort_month").alias("cohort_label"),
        "cohort_order",
    )


def retention_curves(rates: DataFrame) -> DataFrame:
    """One retention series per cohort, month 1 included."""
    return rates.select(
        month_label("cohort_month").alias("cohort_label"), "cohort_month", "cohort_index", "retention_pct"
    )


def monthly_active_customers(tx: DataFrame) -> DataFrame:
    """Per calendar month: active, newly acquired and returning customers, lines."""
    months = with_cohort(customer_months(tx, with_lines=True))
    is_new = F.col("month") == F.col("cohort_month")
    return (
        months.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count(F.when(is_new, 1)).alias("new_customers"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
        .select(
            "month",
            "active_customers",
            "new_customers",
            (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
            "lines",
        )
    )


def cohort_spend(lines: DataFrame) -> DataFrame:
    """Lines, net spend and null-price lines per cohort cell.

    ``lines`` needs customer_id, invoice_ts, quantity and unit_price. Spend
    is the exact decimal sum over lines with a price; returns reduce it.
    """
    value = F.col("quantity") * F.col("unit_price")
    per_month = (
        lines.where(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", month_start("invoice_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(value).alias("spend"),
            F.count(F.when(F.col("unit_price").isNull(), 1)).alias("null_price_lines"),
        )
    )
    return (
        with_cohort(per_month)
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("spend").cast("decimal(38,3)").alias("spend"),
            F.sum("null_price_lines").cast("bigint").alias("null_price_lines"),
        )
    )
