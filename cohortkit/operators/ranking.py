"""Exact equal-count buckets (SQL ``ntile``) without a single-partition window.

``ntile(k) OVER (ORDER BY metric, key)`` over a whole table makes Spark
move every row into one partition. Here all metrics are ranked in parallel:

1. Every row appears once per metric. The rows are partitioned by range of
   ``(group, metric, value, key)`` and sorted within each partition. The unique
   key splits a value that a third of all rows share over several partitions.
2. The rows are written once with their partition and their position in it.
3. The number of rows in earlier partitions, added to the position, is the rank.

Ties in the metric are broken by the key ascending with a null key last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.scores import ntile_of_rank
from cohortkit.operators.common import materialize


@dataclass(frozen=True)
class BucketSpec:
    """Rank ``metric`` into equal-count buckets written to column ``out``."""

    metric: str
    out: str
    descending: bool = False


def exact_ranks(
    df: DataFrame, specs: Sequence[BucketSpec], key: str = "customer_id", group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``{out}_rank`` (1-based) and ``{out}_n`` for every spec: the row's
    position in ``(metric [desc], key asc nulls last)`` order among the rows
    of its group with a non-null metric, and the number of those rows.

    A null metric gets a null rank. ``key`` must be a unique integer column
    within a group (null allowed once); group columns must not be null.
    """
    line = [*group_by, "__metric"]
    order = [F.col(c).asc() for c in line]
    known = F.lit(False)
    for i, s in enumerate(specs):
        value = F.when(F.col("__metric") == i, F.col(s.metric))
        order.append(value.desc_nulls_last() if s.descending else value.asc_nulls_last())
        known = known | value.isNotNull()
    order.append(F.col(key).asc_nulls_last())
    placed = materialize(
        df.withColumn("__metric", F.explode(F.array(*[F.lit(i) for i in range(len(specs))])))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
    )

    parts = placed.groupBy(*line, "__part").agg(
        F.min("__row").alias("first"), F.count(F.lit(1)).alias("rows"), F.count(F.when(known, 1)).alias("known")
    )
    whole = Window.partitionBy(*line)
    before = F.sum("rows").over(whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        *line,
        "__part",
        (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("__shift"),
        F.sum("known").over(whole).alias("__n"),
    )
    ranks = []
    for i, s in enumerate(specs):
        this = F.col("__metric") == i
        rank = F.when(this & F.col(s.metric).isNotNull(), F.col("__row") + F.col("__shift"))
        ranks += [F.max(rank).alias(f"{s.out}_rank"), F.max(F.when(this, F.col("__n"))).alias(f"{s.out}_n")]
    # Sorted rows change group, metric or partition at most once per group, metric and partition: a small table.
    return placed.join(F.broadcast(starts), [*line, "__part"]).groupBy(*df.columns).agg(*ranks)


def quantile_buckets(
    df: DataFrame,
    specs: Sequence[BucketSpec],
    key: str = "customer_id",
    buckets: int = 4,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add one bucket column per spec: ``ntile(buckets)`` over
    ``(metric [desc], key asc nulls last)`` among the rows of each group
    whose metric is not null; a null metric gets a null bucket.
    """
    ranked = exact_ranks(df, specs, key=key, group_by=group_by)
    for s in specs:
        rank, n = F.col(f"{s.out}_rank"), F.col(f"{s.out}_n")
        ranked = ranked.withColumn(s.out, F.when(rank.isNotNull(), ntile_of_rank(rank, n, buckets))).drop(
            f"{s.out}_rank", f"{s.out}_n"
        )
    return ranked
