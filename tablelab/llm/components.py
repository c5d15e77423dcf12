"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.context import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of `edges` (a, b); a component is named by its smallest node.

    Every node starts as its own component. A round gives each node the smallest component among its
    neighbours and hooks the component it leaves onto the smaller one, then replaces each component by
    the component of the node that names it, so long chains shrink by half. Rounds end when nothing changes.
    Each round reads and writes checkpointed tables, so a lost executor costs one round at most, and
    joins on a hot node can be split because both sides come straight from storage. An empty table of
    edges gives an empty result.
    """
    links = cut_lineage(
        edges.where("a <> b")
        .select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        .distinct()
    )
    state = cut_lineage(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = links.join(state, F.col("b") == F.col("node")).select("a", F.col("component").alias("offer"))
        offers = near.join(state, F.col("a") == F.col("node")).where("offer < component")
        hooks = offers.select(F.explode(F.array("node", "component")).alias("to"), "offer")
        best = cut_lineage(hooks.groupBy("to").agg(F.min("offer").alias("offer")))
        if best.isEmpty():
            return state
        moved = cut_lineage(
            state.join(best, F.col("node") == F.col("to"), "left").select("node", F.least("component", "offer").alias("component"))
        )
        names = moved.select(F.col("node").alias("name"), F.col("component").alias("root"))
        state = cut_lineage(
            moved.join(names, F.col("component") == F.col("name"), "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        )
