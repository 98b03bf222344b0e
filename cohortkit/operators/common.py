"""Materialisation helper shared by multi-pass operators."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later passes.

    With a checkpoint folder configured on the session (the cluster's shared
    ``spark.checkpoint.dir``) the rows are written there and the lineage is
    cut, so a lost executor does not recompute the upstream scan. Without
    one, the rows are persisted to memory and local disk instead.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        # Cache first so the checkpoint write does not recompute the plan.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
