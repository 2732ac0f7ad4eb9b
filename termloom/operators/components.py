"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import IterativeLookupJoin, lookup_join
from termloom.plans.sized import Sized, checkpoint

_JOINS_PER_PASS = 3


def connected_components(edges: DataFrame) -> Sized:
    """Label each node with the smallest node in its connected component: ``[node, root]``.

    Implements FastSV (Zhang, Azad and Hu 2020). Each node has a parent no larger than itself. In each iteration, a node
    and its parent are hooked to the minimum grandparent among the node and its neighbours. This halves the length of
    parent chains, so a path of n edges converges in about log n iterations. Every broadcast goes through the driver,
    so the parent table is broadcast only if its total size across all iterations is small.

    :param edges: materialized ``[node, neighbour]`` edges, treated as undirected.
    """
    symmetric = edges.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )
    parents = checkpoint(
        symmetric.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("root"))
    )
    estimated_joins = _JOINS_PER_PASS * parents.rows.bit_length()

    def alias_parents(node_col: str, root_col: str) -> Sized:
        return parents.repeated(estimated_joins).select(
            F.col("node").alias(node_col), F.col("root").alias(root_col)
        )

    with_self_loops = symmetric.unionByName(
        parents.frame.select("node", F.col("node").alias("neighbour"))
    )
    with IterativeLookupJoin(with_self_loops, "neighbour") as edge_join:
        while parents.totals.get("changed", parents.rows):
            grandparents = lookup_join(
                alias_parents("neighbour", "next").frame,
                alias_parents("next", "offer"),
                "next",
            )
            current = alias_parents("node", "root")
            min_labels = (
                edge_join.join(current.derive(grandparents))
                .groupBy("node")
                .agg(F.min("offer").alias("offer"))
            )
            node_and_parent = F.explode(F.array("node", "root")).alias("node")
            candidates = min_labels.join(current.hinted, "node").select(
                node_and_parent, "offer"
            )
            grouped = parents.frame.unionByName(
                candidates, allowMissingColumns=True
            ).groupBy("node")
            updated = grouped.agg(
                F.min("offer").alias("root"), F.min("root").alias("old")
            )
            parents = checkpoint(
                updated, changed=F.count_if(F.col("root") != F.col("old"))
            ).select("node", "root")
    return parents
