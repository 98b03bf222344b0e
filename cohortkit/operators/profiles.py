"""Tier profiles, relative importance, log scales and normalised features.

All inputs are customer tables (one row per customer). Aggregates by tier
produce at most four rows, so the population figures are derived from the
tier rows with a window over that tiny table instead of a second scan or a
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scores import TIER_LEVELS, decimal_label, level_order, positive_log
from cohortkit.operators.common import materialize

METRICS = ("recency_days", "frequency", "spend", "tenure_days")
METRIC_ORDER = {m: i + 1 for i, m in enumerate(METRICS)}
# Display names of the metrics in the importance heatmap, in order.
IMPORTANCE_NAMES = (("recency", "Recency"), ("frequency", "Frequency"), ("spend", "Monetary"), ("tenure", "Tenure"))
# Heatmap rows run from the lowest tier up.
HEATMAP_TIER_LEVELS = ("Bronze", "Silver", "Gold")


def _strict_avg(c: str) -> Column:
    """Mean that is null as soon as one value is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def tier_profile(rfm: DataFrame) -> DataFrame:
    """Mean of each metric per tier; any missing value makes that mean null."""
    return rfm.groupBy("tier").agg(
        _strict_avg("recency_days").alias("r_mean"),
        _strict_avg("frequency").alias("f_mean"),
        _strict_avg("spend").alias("m_mean"),
        _strict_avg("tenure_days").alias("t_mean"),
    )


def _tier_sums(rfm: DataFrame) -> DataFrame:
    out = [F.count(F.lit(1)).alias("n")]
    for m in METRICS:
        out += [F.sum(F.col(m).cast("double")).alias(f"{m}_sum"), F.count(m).alias(f"{m}_cnt")]
    return rfm.groupBy("tier").agg(*out)


def _means(sums: DataFrame, over: Window | None) -> list[Column]:
    def total(c):
        return F.sum(c).over(over) if over is not None else F.col(c)

    cols = []
    for m, name in zip(METRICS, ("recency", "frequency", "spend", "tenure")):
        s, c, n = total(f"{m}_sum"), total(f"{m}_cnt"), total("n")
        if m == "spend":
            cols.append(F.when(c > 0, s / c).alias(name))
        else:
            cols.append(F.when((c == n) & (n > 0), s / c).alias(name))
    return cols


def tier_means(rfm: DataFrame) -> DataFrame:
    """Per tier: strict means of recency, frequency, tenure; spend mean skipping nulls."""
    sums = _tier_sums(rfm)
    names = ("recency_mean", "frequency_mean", "spend_mean", "tenure_mean")
    return sums.select("tier", *[c.alias(n) for c, n in zip(_means(sums, None), names)])


def population_means(rfm: DataFrame) -> DataFrame:
    """The four means over all customers (spend skips nulls)."""
    out = []
    for m, name in zip(METRICS, ("recency", "frequency", "spend", "tenure")):
        v = F.col(m).cast("double")
        if m == "spend":
            out.append(F.avg(v).alias(name))
        else:
            out.append(_strict_avg(m).cast("double").alias(name))
    return rfm.agg(*out)


def relative_importance(rfm: DataFrame) -> DataFrame:
    """Tier mean / population mean - 1 for each metric, for the three tiers.

    The population means are sums over all tier rows (the null tier
    included), taken with a window over the handful of tier rows.
    """
    sums = _tier_sums(rfm)
    everyone = Window.partitionBy()
    tier_cols = _means(sums, None)
    pop_cols = _means(sums, everyone)
    staged = sums.select(
        "tier",
        *[c.alias(f"t_{n}") for c, (n, _) in zip(tier_cols, IMPORTANCE_NAMES)],
        *[c.alias(f"p_{n}") for c, (n, _) in zip(pop_cols, IMPORTANCE_NAMES)],
    )
    ratios = [
        F.when(F.col(f"p_{n}") != 0, F.col(f"t_{n}") / F.col(f"p_{n}") - 1).alias(n) for n, _ in IMPORTANCE_NAMES
    ]
    return staged.where(F.col("tier").isin(*TIER_LEVELS)).select("tier", *ratios)


def importance_heatmap(importance: DataFrame) -> DataFrame:
    """Long (tier, metric, value) with a two-decimal label and display orders."""
    renamed = importance.select("tier", *[F.col(n).alias(label) for n, label in IMPORTANCE_NAMES])
    labels = [label for _, label in IMPORTANCE_NAMES]
    long = renamed.unpivot("tier", labels, "metric", "value")
    return long.select(
        "tier",
        "metric",
        "value",
        decimal_label(F.col("value"), 2).alias("label"),
        level_order(F.col("tier"), HEATMAP_TIER_LEVELS).alias("tier_order"),
        level_order(F.col("metric"), labels).alias("metric_order"),
    )


def log_metrics(rfm: DataFrame, preset: str = "single") -> DataFrame:
    """Log-scaled metrics for distribution charts.

    ``single``: ln(R), ln(F + 1), ln(M), raw T. ``faceted``: ln(R), ln(F),
    ln(M + 1), raw T. The log of zero, a negative number or null is null.
    """
    r, f, m = F.col("recency_days"), F.col("frequency"), F.col("spend")
    if preset == "single":
        logs = (positive_log(r), positive_log(f + 1), positive_log(m))
    elif preset == "faceted":
        logs = (positive_log(r), positive_log(f), positive_log(m + 1))
    else:
        raise ValueError(f"unknown preset {preset!r}; use 'single' or 'faceted'")
    return rfm.select(
        "customer_id",
        "tier",
        logs[0].alias("log_recency"),
        logs[1].alias("log_frequency"),
        logs[2].alias("log_spend"),
        F.col("tenure_days").cast("double").alias("tenure_days"),
    )


def metrics_long(rfm: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per customer and metric, value as double, nulls kept."""
    wide = rfm.select("customer_id", "tier", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["customer_id", "tier"], list(metrics), "metric", "value")


def normalize(rfm: DataFrame, metrics: Sequence[str] = METRICS, round_to: int = 1) -> DataFrame:
    """Per metric: a = ln(x + 1); y = round(a - mean(a), 1) half to even;
    z = (y - mean(y)) / sd(y) with the sample sd.

    Means and sd skip nulls. When sd is 0 or fewer than two values remain,
    the whole column is null. The statistics are two one-row aggregates;
    the input is materialised so it is computed once.
    """
    base = materialize(
        rfm.select(
            "customer_id",
            "tier",
            *[F.when(F.col(m) + 1 > 0, F.log1p(F.col(m).cast("double"))).alias(m) for m in metrics],
        )
    )
    a_mean = base.agg(*[F.avg(m).alias(m) for m in metrics]).first()
    centred = base.select(
        "customer_id",
        "tier",
        *[
            (F.bround(F.col(m) - F.lit(a_mean[m]), round_to) if a_mean[m] is not None else F.lit(None).cast("double")).alias(m)
            for m in metrics
        ],
    )
    stats = centred.agg(
        *[F.avg(m).alias(f"{m}_mean") for m in metrics],
        *[F.stddev_samp(m).alias(f"{m}_sd") for m in metrics],
        *[F.count(m).alias(f"{m}_n") for m in metrics],
    ).first()
    out = []
    for m in metrics:
        mean, sd, n = stats[f"{m}_mean"], stats[f"{m}_sd"], stats[f"{m}_n"]
        if n is None or n < 2 or sd is None or sd == 0:
            out.append(F.lit(None).cast("double").alias(m))
        else:
            out.append(((F.col(m) - F.lit(mean)) / F.lit(sd)).alias(m))
    return centred.select("customer_id", "tier", *out)


def snake_profile(norm: DataFrame, by: str = "tier", metrics: Sequence[str] = METRICS) -> DataFrame:
    """Mean normalised value per group and metric, skipping nulls."""
    means = norm.groupBy(by).agg(*[F.avg(m).alias(m) for m in metrics])
    long = means.unpivot(by, list(metrics), "metric", "value")
    return long.withColumn("metric_order", level_order(F.col("metric"), list(metrics)))
