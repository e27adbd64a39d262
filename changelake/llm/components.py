"""Connected components of a link table, by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored


def _toward_smallest(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Re-hang the neighbours of every node ``u`` on its smallest neighbour."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    hung = edges.join(smallest, "u")
    if keep_self:
        rows = hung.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    else:
        rows = hung.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return rows.where("u <> v").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; component is its smallest node.

    Large and small stars alternate: neighbours above a node, then all its
    neighbours below, move to the smallest one in reach.  Each pass keeps at most
    one row per link, so a component of any size is never held in one place, and
    the number of passes grows with the logarithm of the longest chain.  Links of
    a node to itself and links with nulls are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = stored(edges.distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_smallest(both, keep_self=False)
        edges = stored(_toward_smallest(large, keep_self=True), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
