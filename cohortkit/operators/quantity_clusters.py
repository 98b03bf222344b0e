"""Per-customer clustering of invoice quantities with an automatic number of groups.

All repeat customers are fitted at once with one-dimensional Lloyd
iterations for every k from 1 to ``max_k``: equal quantities of a customer
are first collapsed into weights, each iteration joins those weighted
values to the customers' current centres and re-averages them per
(customer, k, cluster). A customer that holds a third of all invoices is
just more rows of a join that adaptive execution splits, never one group
gathered in one task. Centres start at quantiles of each customer's
distinct quantities.

Like any k-means, each fit is a local optimum of the WSS. The number of
groups is the smallest k whose next split does not cut the
within-cluster sum of squares (WSS) by at least ``min_gain`` of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.baskets import repeat_customers
from cohortkit.operators.common import materialize


def _assign(values: DataFrame, centres: DataFrame) -> DataFrame:
    joined = values.join(centres, "customer_id")
    dist = F.transform("centres", lambda c: F.abs(c - F.col("quantity")))
    best = F.array_position(dist, F.array_min(dist))
    return joined.select(
        "customer_id", "k", "quantity", "w", "centres", best.cast("bigint").alias("cluster"),
        F.element_at("centres", best.cast("int")).alias("centre"),
    )


def _step(values: DataFrame, active: DataFrame, tol: float) -> DataFrame:
    """One Lloyd pass for every (customer, k) fit, with a ``moved`` flag:
    whether the number of centres changed or one moved by more than ``tol``
    (relative). A pass keeps every (customer, k) key, since at least one
    cluster stays non-empty. The old centres travel with the sums, so the
    flag needs no further join."""
    per = _assign(values, active).groupBy("customer_id", "k", "cluster").agg(
        (F.sum(F.col("quantity") * F.col("w")) / F.sum("w")).alias("mean"), F.first("centres").alias("old")
    )
    new = per.groupBy("customer_id", "k").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("cluster", "mean"))), lambda s: s["mean"]).alias("centres"),
        F.first("old").alias("old"),
    )
    shift = F.exists(
        F.zip_with("centres", "old", lambda x, y: F.abs(x - y) > F.lit(tol) * (F.lit(1.0) + F.abs(y))),
        lambda t: t,
    )
    return new.select(
        "customer_id", "k", "centres", ((F.size("centres") != F.size("old")) | shift).alias("moved")
    )


def customer_quantity_clusters(
    invoices: DataFrame,
    max_k: int = 3,
    min_gain: float = 0.5,
    more_than: int = 5,
    tol: float = 1e-9,
) -> DataFrame:
    """One row per repeat customer and chosen cluster: k, cluster, size, centre, WSS.

    Lloyd passes repeat until no customer's centres move; each pass is one
    join and two aggregations over all fits.
    """
    rows = repeat_customers(invoices.where(F.col("customer_id").isNotNull()), more_than)
    values = materialize(
        rows.groupBy("customer_id", F.col("quantity").cast("double").alias("quantity")).agg(
            F.count(F.lit(1)).cast("double").alias("w")
        )
    )
    distinct = values.groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_values"))
    fracs = {k: [(i + 0.5) / k for i in range(k)] for k in range(1, max_k + 1)}
    # Quantiles of the distinct values, so that heavy ties cannot merge two
    # starting centres: k <= distinct values gives k distinct starts.
    quant = values.groupBy("customer_id").agg(
        *[F.percentile_approx("quantity", fracs[k], 10000).alias(f"q{k}") for k in fracs]
    )
    centres = (
        quant.join(distinct, "customer_id")
        .select(
            "customer_id",
            F.explode(
                F.array(
                    *[F.struct(F.lit(k).alias("k"), F.array_distinct(F.col(f"q{k}")).alias("centres")) for k in fracs]
                )
            ).alias("c"),
            "distinct_values",
        )
        .where((F.col("c.k") <= F.col("distinct_values")) & (F.size("c.centres") == F.col("c.k")))
        .select("customer_id", "c.k", "c.centres")
    )
    centres = materialize(centres)
    moving = True
    while moving:
        stepped = materialize(_step(values, centres, tol))
        centres = stepped.drop("moved")
        moving = not stepped.where(F.col("moved")).isEmpty()
    final = _assign(values, centres)
    clusters = final.groupBy("customer_id", "k", "cluster").agg(
        F.sum("w").cast("bigint").alias("size"),
        (F.sum(F.col("quantity") * F.col("w")) / F.sum("w")).alias("center"),
        F.sum(F.col("w") * (F.col("quantity") - F.col("centre")) * (F.col("quantity") - F.col("centre"))).alias("wss_c"),
    )
    clusters = materialize(clusters)
    # A k whose Lloyd run emptied a group is not a k-group fit; it is left out.
    totals = (
        clusters.groupBy("customer_id", "k")
        .agg(F.sum("wss_c").alias("wss_k"), F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") == F.col("k"))
    )
    w = Window.partitionBy("customer_id").orderBy("k")
    nxt = F.lead("wss_k").over(w)
    stops = totals.withColumn("stop", nxt.isNull() | (nxt > (1 - min_gain) * F.col("wss_k")))
    chosen = stops.where("stop").groupBy("customer_id").agg(F.min("k").alias("k"))
    # The centres per customer are re-numbered 1..k in ascending order.
    out = clusters.join(chosen, ["customer_id", "k"])
    order = Window.partitionBy("customer_id").orderBy("center")
    return out.select(
        "customer_id",
        F.col("k").cast("bigint").alias("k"),
        F.row_number().over(order).cast("bigint").alias("cluster"),
        "size",
        "center",
        F.col("wss_c").alias("wss"),
    )
