"""Gaussian kernel density curves per group, exact or from binned values.

For each (tier, metric) group with at least two values the bandwidth is
Silverman's rule, ``h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5)``, falling
back to sd, then to the absolute value, then to 1 when that minimum is 0.
The curve is evaluated on ``points`` evenly spaced values from the
metric's minimum to its maximum over all groups.

Exact mode collapses equal values into weights and sums every kernel
term. Binned mode first reduces each group to the count, mean and extremes
of at most ``bins`` bins, so that neither the kernel sum nor the quartiles
need every value again. Either way each task adds up its own kernel terms
and hands on ``points`` sums per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.common import materialize
from cohortkit.operators.ranking import BucketSpec, exact_ranks

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
GROUP = ("tier", "metric")
#: Values whose kernel terms a task computes at a time.
CHUNK = 2048


def _bandwidth(n: Column, sd: Column, iqr: Column, first: Column) -> Column:
    lo = F.least(sd, iqr / 1.34)
    lo = F.when(lo == 0, sd).otherwise(lo)
    lo = F.when(lo == 0, F.abs(first)).otherwise(lo)
    lo = F.when(lo == 0, F.lit(1.0)).otherwise(lo)
    return 0.9 * lo * F.pow(n.cast("double"), -0.2)


def _exact_quartiles(values: DataFrame) -> DataFrame:
    """Type-7 (linear) 25% and 75% quantiles per group from exact ranks."""
    keyed = values.withColumn("tier_null", F.col("tier").isNull()).withColumn(
        "tier_key", F.coalesce(F.col("tier"), F.lit(""))
    )
    ranked = exact_ranks(
        keyed, [BucketSpec("value", "v")], key="customer_id", group_by=("tier_null", "tier_key", "metric")
    )
    rank, n = F.col("v_rank"), F.col("v_n").cast("double")
    pos = {}
    for p in (0.25, 0.75):
        h = (n - 1) * p + 1
        pos[p] = (F.floor(h), F.ceil(h), h - F.floor(h))
    wanted = None
    for lo, hi, _ in pos.values():
        cond = (rank == lo) | (rank == hi)
        wanted = cond if wanted is None else (wanted | cond)
    picks = ranked.where(wanted)
    aggs = []
    for p, (lo, hi, frac) in pos.items():
        tag = int(p * 100)
        aggs += [
            F.max(F.when(rank == lo, F.col("value"))).alias(f"lo{tag}"),
            F.max(F.when(rank == hi, F.col("value"))).alias(f"hi{tag}"),
            F.max(frac).alias(f"f{tag}"),
        ]
    q = picks.groupBy("tier", "metric").agg(*aggs)
    return q.select(
        "tier",
        "metric",
        (F.col("lo25") + F.col("f25") * (F.col("hi25") - F.col("lo25"))).alias("q25"),
        (F.col("lo75") + F.col("f75") * (F.col("hi75") - F.col("lo75"))).alias("q75"),
    )


def _group_stats(values: DataFrame) -> DataFrame:
    """Size and bandwidth of every group of at least two values."""
    stats = values.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("least")
    )
    return _with_bandwidth(stats, _exact_quartiles(values))


def _with_bandwidth(stats: DataFrame, quartiles: DataFrame) -> DataFrame:
    quartiles = quartiles.select(F.col("tier").alias("q_tier"), F.col("metric").alias("q_metric"), "q25", "q75")
    same = F.col("tier").eqNullSafe(F.col("q_tier")) & (F.col("metric") == F.col("q_metric"))
    h = _bandwidth(F.col("n"), F.col("sd"), F.col("q75") - F.col("q25"), F.col("least"))
    return stats.where("n >= 2").join(quartiles, same).select(*GROUP, "n", h.alias("h"))


def _grid(values: DataFrame, points: int) -> DataFrame:
    return values.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).withColumn(
        "step", (F.col("hi") - F.col("lo")) / F.lit(max(points - 1, 1))
    )


def _kernel_sum(weighted: DataFrame, stats: DataFrame, grid: DataFrame, points: int) -> DataFrame:
    """Sum weighted Gaussian kernels of (tier, metric, value, w) at the grid."""
    # stats has one row per (tier, metric) and grid one per metric: a handful of rows.
    joined = weighted.join(F.broadcast(grid), "metric").join(
        F.broadcast(stats).withColumnRenamed("tier", "s_tier").withColumnRenamed("metric", "s_metric"),
        (F.col("metric") == F.col("s_metric")) & F.col("tier").eqNullSafe(F.col("s_tier")),
    )
    columns = ("tier", "metric", "n", "h", "lo", "step")

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, sums = np.arange(points), {}
        for batch in batches:
            for group, part in batch.fillna({"tier": ""}).groupby(["no_tier", *columns]):
                _, _, _, _, h, lo, step = group
                total = sums.setdefault(group, np.zeros(points))
                value, w = part["value"].to_numpy(), part["w"].to_numpy()
                for i in range(0, len(value), CHUNK):
                    z = (lo + places * step - value[i : i + CHUNK, None]) / h
                    total += w[i : i + CHUNK] @ np.exp(-0.5 * z * z)
        for (no_tier, tier, *others), total in sums.items():
            named = dict(zip(columns, [None if no_tier else tier, *others], strict=True))
            yield pd.DataFrame({**named, "point": places + 1, "k": total})

    summed = (
        joined.select(F.col("tier").isNull().alias("no_tier"), *columns, "value", "w")
        .mapInPandas(partial_sums, "tier string, metric string, n long, h double, lo double, step double, point long, k double")
        .groupBy(*columns, "point")
        .agg(F.sum("k").alias("k"))
    )
    return summed.select(
        "tier",
        "metric",
        "point",
        (F.col("lo") + (F.col("point") - 1).cast("double") * F.col("step")).alias("x"),
        (F.col("k") * INV_SQRT_2PI / (F.col("n") * F.col("h"))).alias("density"),
    )


def tier_density(values: DataFrame, points: int = 512) -> DataFrame:
    """Exact kernel density per (tier, metric) of long values.

    ``values`` has customer_id, tier, metric and value columns; null values
    are dropped.
    """
    vals = materialize(values.where(F.col("value").isNotNull()).select("customer_id", *GROUP, "value"))
    stats = _group_stats(vals)
    grid = _grid(vals, points)
    weighted = vals.groupBy(*GROUP, "value").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _kernel_sum(weighted, stats, grid, points)


def _binned_quartiles(binned: DataFrame) -> DataFrame:
    """25% and 75% quantiles per group from bins; within a bin, values count as evenly spaced between its extremes."""
    inside = Window.partitionBy(*GROUP)
    before = F.coalesce(F.sum("w").over(inside.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = binned.withColumn("before", before).withColumn("n", F.sum("w").over(inside))
    step = F.when(F.col("w") > 1, (F.col("most") - F.col("least")) / (F.col("w") - 1)).otherwise(0.0)

    def at(rank: Column) -> Column:
        here = (F.col("before") < rank) & (rank <= F.col("before") + F.col("w"))
        return F.max(F.when(here, F.col("least") + (rank - F.col("before") - 1) * step))

    def quantile(share: float) -> Column:
        place = (F.col("n") - 1) * share + 1
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + F.max(place - F.floor(place)) * (high - low)

    return placed.groupBy(*GROUP).agg(quantile(0.25).alias("q25"), quantile(0.75).alias("q75"))


def binned_tier_density(values: DataFrame, points: int = 512, bins: int = 4096) -> DataFrame:
    """Kernel density per (tier, metric) from binned values.

    One aggregation reduces every group to at most ``bins`` evenly spaced
    bins over the metric's range. The bandwidth's quartiles and the kernel sum
    come from these, whatever the data size; no value is ranked.
    """
    vals = materialize(values.where(F.col("value").isNotNull()).select(*GROUP, "value"))
    stats = vals.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("least")
    )
    grid = _grid(vals, points)
    share = (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    place = F.when(F.col("hi") > F.col("lo"), F.least(F.floor(share * bins), F.lit(bins - 1))).otherwise(0)
    # One row per metric.
    binned = materialize(
        vals.join(F.broadcast(grid), "metric")
        .groupBy(*GROUP, place.alias("bin"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("w"),
            F.avg("value").alias("value"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )
    return _kernel_sum(binned, _with_bandwidth(stats, _binned_quartiles(binned)), grid, points)
