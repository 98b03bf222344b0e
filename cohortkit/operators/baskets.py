"""Invoices, customer folds and one small model per repeat customer.

An invoice is a (customer_id, invoice_no) group exactly as stored: a
trailing space makes another invoice and a null invoice number is one
group per customer. The wholesale account that may hold a third of all
lines only appears as a key here; every aggregation combines map-side
first, and joins that carry its rows rely on adaptive skew-join splitting
instead of a window that would put all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.common import materialize
from cohortkit.operators.ranking import BucketSpec, exact_ranks, quantile_buckets
from cohortkit.operators.rfm import exact_spend

HASH_BITS = 60


def invoice_quantities(tx: DataFrame) -> DataFrame:
    """Total quantity per customer and invoice, returns subtracting."""
    return tx.groupBy("customer_id", "invoice_no").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def complete_invoices(invoices: DataFrame) -> DataFrame:
    """Drop the invoice number, then rows with any null; duplicates stay."""
    return invoices.drop("invoice_no").dropna()


def distinct_customers(invoices: DataFrame) -> DataFrame:
    """The distinct known customer ids."""
    return invoices.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def repeat_customers(rows: DataFrame, more_than: int = 5) -> DataFrame:
    """Rows of customers with strictly more than ``more_than`` rows.

    Counts are a partial aggregate per customer; the rows are then kept by
    a semi join, which adaptive execution splits when one customer is hot.
    """
    counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__n"))
    keep = counts.where(F.col("__n") > more_than).select("customer_id")
    return rows.join(keep, "customer_id", "left_semi")


def customer_folds(customers: DataFrame, k: int = 5, seed: int = 42, strata: int = 4) -> DataFrame:
    """Random, disjoint, balanced folds stratified by id range.

    Customers are cut into ``strata`` equal-count id ranges, then dealt out
    in the order (stratum, seeded hash of the id, id):
    ``fold = (rank - 1) mod k + 1``. Fold sizes differ by at most one both
    within each stratum and overall, and the result does not depend on
    partitioning. Both ranks are exact and distributed.
    """
    ids = materialize(customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    stratified = quantile_buckets(
        ids.withColumn("__id", F.col("customer_id")), [BucketSpec("__id", "stratum")], buckets=strata
    )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string")))
    h = F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("bigint")
    order = (F.col("stratum") * F.lit(1 << HASH_BITS) + h).cast("bigint")
    keyed = materialize(stratified.select("customer_id", "stratum", order.alias("__order")))
    ranked = exact_ranks(keyed, [BucketSpec("__order", "deal")])
    return ranked.select("customer_id", (F.pmod(F.col("deal_rank") - 1, F.lit(k)) + 1).cast("bigint").alias("fold"))


def fold_rows(rows: DataFrame, folds: DataFrame, fold: int | None = None) -> DataFrame:
    """Rows tagged with their customer's fold, or only one fold's rows."""
    tagged = rows.join(folds, "customer_id", "inner")
    return tagged if fold is None else tagged.where(F.col("fold") == fold)


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per invoice: lines, quantity, exact net value, first and last time."""
    value = F.col("quantity") * F.col("unit_price")
    return lines.groupBy("customer_id", "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        exact_spend(value).cast("decimal(38,3)").alias("spend"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def customer_kmeans(rows: DataFrame, more_than: int = 5) -> DataFrame:
    """One single-cluster model per repeat customer on its invoice quantities.

    With one cluster the centre is the mean quantity and the within-cluster
    sum of squares (WSS) is the sum of squared deviations. The standardised
    WSS divides by the sample variance, so it is ``size - 1`` (0 for a
    constant customer). Everything is one partial aggregate per customer.
    """
    q = F.col("quantity").cast("double")
    stats = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(q).alias("center"),
        F.var_pop(q).alias("__var_pop"),
        F.var_samp(q).alias("__var_samp"),
    )
    wss = F.col("__var_pop") * F.col("size")
    return stats.where(F.col("size") > more_than).select(
        "customer_id",
        F.lit(1).cast("bigint").alias("cluster"),
        F.col("size").cast("bigint").alias("size"),
        "center",
        F.when(F.col("__var_pop") > 0, wss).otherwise(F.lit(0.0)).alias("wss"),
        F.when(F.col("__var_samp") > 0, wss / F.col("__var_samp")).otherwise(F.lit(0.0)).alias("wss_standardized"),
    )
