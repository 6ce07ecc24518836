"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.sources.store import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node linked to a smaller one.

    ``links`` has the columns ``a`` and ``b``, numbers or text; rows with a NULL
    are ignored.

    Each round hangs every node's larger neighbours onto its smallest one,
    then does the same for the smaller neighbours, which shortens every path
    by a constant factor, until each node hangs directly on its smallest
    one.  A round keeps no more links than it got; only minima per node are
    aggregated, so a node with very many links is spread like any other rows.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct().checkpoint()
    )
    seen = None
    while True:
        ends = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        smallest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (
            ends.where("other > node").join(smallest, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        ).distinct()
        lowest = larger.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        joined = larger.join(lowest, larger["hi"] == lowest["node"])
        edges = (
            joined.where("lo <> least")
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .union(lowest.select("node", "least"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state
