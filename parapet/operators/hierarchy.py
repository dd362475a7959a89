"""Transitive closure of a parent-child hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.session import checkpoint_observing


def build_ancestor_closure(
    nodes: DataFrame, node_column: str, parent_column: str
) -> DataFrame:
    """Return one row per ``member`` and ``ancestor``, including each node as its own ancestor.

    Each iteration doubles the maximum path length, so a hierarchy of depth ``d`` takes about ``log2(d)``
    iterations. A path ends at an unknown parent, and each pair appears once even if there are cycles.
    """
    self_paths = nodes.selectExpr(
        f"{node_column} AS member", f"{node_column} AS ancestor", "0L AS hops"
    )
    parents = nodes.selectExpr(
        f"{node_column} AS member", f"{parent_column} AS ancestor", "1L AS hops"
    )
    closure = self_paths.unionByName(
        parents.join(self_paths.select("ancestor"), "ancestor", "left_semi")
    )
    max_hops = 1
    while True:
        frontier = closure.where(F.col("hops") == max_hops).selectExpr(
            "member", "ancestor AS via"
        )
        extensions = closure.selectExpr(
            "member AS via", "ancestor", f"hops + {max_hops} AS hops"
        )
        paths = closure.unionByName(frontier.join(extensions, "via").drop("via"))
        max_hops *= 2
        closure, metrics = checkpoint_observing(
            paths.groupBy("member", "ancestor").agg(F.min("hops").alias("hops")),
            hops=F.max("hops"),
        )
        if metrics["hops"] != max_hops:
            return closure.drop("hops")
