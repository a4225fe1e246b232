"""Pairwise comparison within groups using bounded-size tiles, and connected components without listing every pair."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.corpus import stored
from payoutlake.operators.graph import find_connected_components

TILE_COLUMNS = ["tile_row", "tile_column"]


def replicate_to_tiles(
    members: DataFrame, num_rows: Column, num_columns: Column, is_row: Column
) -> DataFrame:
    """Replicate each member (`node`) to the tiles that need it in its group's `num_rows` by `num_columns` grid.

    Tiles are identified by `TILE_COLUMNS`. For any member that satisfies `is_row` and any member of the same group,
    exactly one tile has the first `on_row` and the second `on_column`.
    """
    assigned_row = F.when(is_row, F.pmod(F.xxhash64("node"), num_rows))
    assigned_column = F.pmod(F.xxhash64("node"), num_columns)

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("tile_row"), column.alias("tile_column"))

    column_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1), lambda row: make_tile(row, assigned_column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1),
        lambda column: make_tile(assigned_row, column),
    )
    replicated = members.select(
        "*",
        F.inline(
            F.when(is_row, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    return replicated.withColumns(
        {
            "on_row": assigned_row.eqNullSafe(F.col("tile_row")),
            "on_column": assigned_column == F.col("tile_column"),
        }
    )


def assign_single_tile(members: DataFrame) -> DataFrame:
    """Assign all members to one tile. Much cheaper than `replicate_to_tiles` for groups that fit in a single tile."""
    return members.withColumns(
        dict.fromkeys(TILE_COLUMNS, F.lit(0))
        | dict.fromkeys(["on_row", "on_column"], F.lit(True))
    )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component within a tile, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component of each `node`, given two-column `edges`."""
    node_groups = nodes.select("node", id_column).join(
        find_connected_components(edges), "node"
    )
    members = stored(node_groups)
    component_ids = stored(
        members.groupBy("group").agg(F.min(id_column).alias("component_id"))
    )
    node_components = members.join(component_ids, "group").select(
        "node", "component_id"
    )
    return nodes.join(node_components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
