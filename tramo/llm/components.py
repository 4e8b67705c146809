"""Connected components of a large graph, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramo.llm.common import saved


def _toward_minimum(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node around it.

    ``edges`` are (high, low).  With ``to_larger`` only a node's larger
    neighbours move, otherwise its smaller neighbours and the node itself.
    Minima are combined before the shuffle, and no neighbour list is built.
    """
    around = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if to_larger:
        around = around.union(edges.select("low", "high"))
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    if to_larger:
        least = least.withColumn("least", F.least("node", "least"))
        moved = around.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = (
            around.join(least, "node")
            .select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; edges are (high, low), high > low.

    A component is named by its smallest node.  Alternates the two steps above
    until nothing changes; every round roughly halves the distance to the
    smallest node.  Each round is written to the shared checkpoint folder.
    """
    edges, before = saved(edges.distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = saved(_toward_minimum(_toward_minimum(edges, True), False), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
