"""Edge weights from each node to its neighbouring communities, aggregated locally within each edge partition."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.cooccurrence import sum_by_key, run_starts
from termloom.plans.sized import Sized, checkpoint
from termloom.plans.tiles import Tile, Tiles, home_of, tile_count

# A node is a hub if its edges would fill more than this fraction of a tile.
HUB_SHARE = 0.25
# Weight of a community's tie-breaker (``lot``, from 0 to 1) in its score. A node's current community uses 1.
TIE_BREAK = 1e-6

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PartitionedAdjacency(ExitStack):
    """Materialized symmetric edges ``[node, other, weight]``, partitioned into `Tiles` until the ``with`` block exits.

    Edges are partitioned by node, except for a hub's, which are partitioned by the other endpoint (Chen et al. 2015).
    Every node gets a zero-weight self-loop, so it is linked to its own community and its tile receives its attributes.
    """

    def __init__(self, edges: Sized):
        super().__init__()
        n_tiles = tile_count(edges)
        nodes = edges.frame.groupBy("node").agg(
            F.sum("weight").alias("degree"), F.count("*").alias("edges")
        )
        #: ``[node, degree, edges]``
        self.nodes = checkpoint(nodes)
        # There are at most 1 / HUB_SHARE hubs per tile, so it is safe to collect them to the driver.
        hub_nodes = self.nodes.frame.where(
            F.col("edges") > HUB_SHARE * edges.rows / n_tiles
        ).select("node")
        self._hubs = hubs = np.array(
            [node for (node,) in hub_nodes.collect()] if n_tiles > 1 else [], np.int64
        )

        def assign_tiles(cells: Mapping[str, np.ndarray]) -> np.ndarray:
            return home_of(
                np.where(np.isin(cells["column"], hubs), cells["row"], cells["column"]),
                n_tiles,
            )

        cells = edges.frame.select("other", "node", "weight").union(
            self.nodes.frame.select("node", "node", F.lit(0))
        )
        self._tiles = self.enter_context(
            Tiles(cells.toDF("row", "column", "value"), n_tiles, assign_tiles)
        )

    def ties(self, members: DataFrame) -> DataFrame:
        """Given ``[node, community]``, return partial sums of node-to-community weights: ``[node, target, weight]``."""

        def sum_tile_weights(tile: Tile, node_attrs: pa.Table) -> dict:
            community = tile.per_row(node_attrs, "community", np.int64).ravel()
            column, member, weight, _ = _sum_community_weights(tile, community)
            return {
                "node": tile.column_ids[column],
                "target": community[member],
                "weight": weight,
            }

        table = members.select(
            F.col("node").alias("row"), F.col("community").cast("long")
        )
        return self._tiles.visit(
            self._tiles.to_tiles(table),
            sum_tile_weights,
            "node bigint, target bigint, weight double",
        )

    def options(self, members: DataFrame, null_model_scale: float) -> DataFrame:
        """Return each node's current and best-scoring communities: ``[node, target, volume, weight, pull]``.

        Hubs keep all their candidates. ``pull`` is the weight excluding the node's self-loop. A community's score is
        its ``pull`` minus `null_model_scale` times the node's degree times the volume of the other members.

        :param members: ``[node, degree, community, volume, lot]``, where the last two describe the community.
        """
        hubs = self._hubs
        numeric_names = ("degree", "volume", "lot")

        def select_candidates(tile: Tile, node_attrs: pa.Table) -> dict:
            community = tile.per_row(node_attrs, "community", np.int64).ravel()
            degree, volume, tie_breaker = (
                tile.per_row(node_attrs, name, np.float64).ravel()
                for name in numeric_names
            )
            column, member, weight, non_loop_weight = _sum_community_weights(
                tile, community
            )
            # A hub may have no row in this tile. Its scores are then meaningless, but all its candidates are kept.
            node = np.minimum(
                np.searchsorted(tile.row_ids, tile.column_ids), len(tile.row_ids) - 1
            )[column]
            is_current = community[member] == community[node]
            score = non_loop_weight - degree[node] * null_model_scale * (
                volume[member] - is_current * degree[node]
            )
            score += np.where(is_current, 1.0, tie_breaker[member]) * TIE_BREAK
            is_best = score == np.maximum.reduceat(score, run_starts(column))[column]
            mask = is_current | is_best | np.isin(tile.column_ids, hubs)[column]
            keys = {
                "node": tile.column_ids[column[mask]],
                "target": community[member[mask]],
            }
            return keys | {
                "volume": volume[member[mask]],
                "weight": weight[mask],
                "pull": non_loop_weight[mask],
            }

        numeric_cols = (F.col(name).cast("double") for name in numeric_names)
        table = members.select(
            F.col("node").alias("row"), F.col("community").cast("long"), *numeric_cols
        )
        schema = "node bigint, target bigint, volume double, weight double, pull double"
        partials = self._tiles.visit(
            self._tiles.to_tiles(table), select_candidates, schema
        ).groupBy("node", "target")
        return partials.agg(
            F.max("volume").alias("volume"),
            F.sum("weight").alias("weight"),
            F.sum("pull").alias("pull"),
        )


def _sum_community_weights(tile: Tile, community: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum by column and row `community`. Return the column, a member row, and weights with and without self-loops."""
    _, members, community_idx = np.unique(
        community, return_index=True, return_inverse=True
    )
    non_loop_values = tile.value * (
        tile.row_ids[tile.row] != tile.column_ids[tile.column]
    )
    keys, weight, non_loop_weight = sum_by_key(
        tile.column * len(members) + community_idx[tile.row],
        tile.value,
        non_loop_values,
    )
    column, target_idx = np.divmod(keys, len(members))
    return column, members[target_idx], weight, non_loop_weight
