"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node`` and ``component``, for ``links`` (a, b).

    Every pass joins each node to its smallest neighbour and contracts the
    links accordingly, so at least half of the nodes that still have links
    disappear; passes go on until no link is left. Repeated links, links both
    ways and links of a node to itself are fine; nodes without a link to
    another are not in the result.
    """
    left = links.where("a <> b")
    left = saved(left.select("a", "b").union(left.select("b", "a")).distinct(), "links")
    labels = left.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not left.isEmpty():
        smaller = saved(
            left.groupBy("a").agg(F.min("b").alias("to")).where("to < a").select(F.col("a").alias("old"), "to"), "smaller-neighbours"
        )
        labels = saved(
            labels.join(smaller, F.col("component") == F.col("old"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            "labels",
        )
        for end in ("a", "b"):
            left = left.join(smaller, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("to", end)).select("a", "b")
        left = saved(left.where("a <> b").distinct(), "links")
    return labels
