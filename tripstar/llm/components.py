"""Connected components of a graph given as links between long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.tables import stored


def _point_to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the smallest id among the node and its others."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(smallest, "node").withColumn("low", F.least("low", "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node of ``links`` (columns ``a`` and ``b``).

    Alternates two star steps: nodes first hand their larger neighbours, then
    their smaller ones, to the smallest neighbour known. The links shrink to
    one star per component in a number of steps that grows with the logarithm
    of the component size. Null ends, self links and repeated links add
    nothing; an empty input gives an empty result.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _point_to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        smaller = _point_to_smallest(larger.where("node <> other").distinct())
        edges = stored(
            smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other")).where("node <> other").distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
