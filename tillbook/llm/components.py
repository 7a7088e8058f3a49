"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for links (``a``, ``b``).

    Each round gives a node the smallest label among its neighbours' and its own, then the label
    of that label, so labels travel ever longer ways. Every round is written to shared storage.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        offered = both.join(labels, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "component")
        nearest = labels.union(offered).groupBy("node").agg(F.min("component").alias("component"))
        of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = written(nearest.join(of_label, "component").select("node", F.least("component", "next").alias("component")), "labels")
        moved = after.join(labels.withColumnRenamed("component", "old"), "node").filter("component <> old")
        if moved.isEmpty():
            return after
        labels = after
