"""Exact k-nearest-neighbour search in low-dimensional space.

The space is partitioned into cells with a bounded number of points, and Spark groups the points by cell. Each point
is first searched against its own cell. This bounds its search radius, and it is then routed to the other cells within
that radius.

The partitioning is built level by level: each oversized cell is split in its own task, using a k-d tree built from a
small sample. Cell sizes stay bounded regardless of the number of points, and no points are collected to the driver.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.functions.shipping import pickle_by_value
from payoutlake.operators.ranking import top_n_per_key
from payoutlake.sources.scratch import materialise, materialise_with_metrics

# When splitting a cell: the sample size per child cell, and the approximate number of child cells per level.
_SAMPLES_PER_CELL = 32
_FAN_OUT = 500

_POINTS_PER_TASK = 200_000

# Maximum jitter, applied only for partitioning, so that clusters of identical points can still be split.
# A neighbour can be missed only if it would be nearer by less than a few times this distance.
_JITTER = 1e-10

_DISTANCES_PER_BATCH = 50_000


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = 2000
) -> DataFrame:
    """Return the `count` nearest neighbours per point (`id`, `vector`) as `id`, `neighbour`, `distance`, `position`."""
    jittered = F.transform(
        "vector", lambda value, axis: value + F.xxhash64("id", axis) * (_JITTER / 2**63)
    )
    indexed_points = materialise(
        points.select("id", "vector", jittered.alias("place"), F.lit("").alias("cell"))
    )
    levels = []

    def route_to_own_cell(
        tree: _KDTree, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(rows)), tree.cells_of(
            _vectors_to_matrix(rows["place"], dimensions)
        )

    def route_within_radius(
        tree: _KDTree, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        return tree.cells_within(
            _vectors_to_matrix(rows["vector"], dimensions), rows["reach"].to_numpy()
        )

    while (
        trees := _split_oversized_cells(
            indexed_points, dimensions, count + 1, cell_size
        )
    ) is not None:
        levels.append(trees)
        indexed_points = _route_to_child_cells(
            indexed_points, trees, dimensions, route_to_own_cell
        )

    candidates = _search(
        indexed_points.drop("place").withColumn("reach", F.lit(math.inf)),
        indexed_points,
        dimensions,
        count,
    )
    if levels:
        local_candidates = materialise(candidates)
        radii = local_candidates.groupBy("id").agg(F.max("distance").alias("reach"))
        query_points = indexed_points.select(
            "id", "vector", F.col("cell").alias("home"), F.lit("").alias("cell")
        )
        query_points = materialise(query_points.join(radii, "id"))
        for trees in levels:
            query_points = _route_to_child_cells(
                query_points, trees, dimensions, route_within_radius
            )
        candidates = local_candidates.unionByName(
            _search(
                query_points.filter("cell != home"), indexed_points, dimensions, count
            )
        )
    return top_n_per_key(candidates, ["id"], ["distance", "neighbour"], count)


def _split_oversized_cells(
    residents: DataFrame, dimensions: int, least: int, cell_size: int
) -> DataFrame | None:
    """Return a k-d tree and `size` for each cell with over twice `cell_size` points, or None if there are none."""
    cell_size = max(cell_size, _SAMPLES_PER_CELL, 2 * least)
    sizes = (
        residents.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 2 * cell_size)
    )
    oversized_cells, metrics = materialise_with_metrics(sizes, cells=F.count("*"))
    if not metrics["cells"]:
        return None

    def build_cell_tree(sample: pa.Table) -> pa.Table:
        tree = _build_kd_tree(_vectors_to_matrix(sample["place"], dimensions), least)
        arrays = {name: [array.ravel()] for name, array in tree._asdict().items()}
        return pa.table(
            {"cell": sample["cell"][:1], "size": sample["size"][:1], **arrays}
        )

    sample_fraction = _SAMPLES_PER_CELL / F.greatest(
        F.col("size") / _FAN_OUT, F.lit(cell_size)
    )
    samples = residents.join(oversized_cells, "cell").filter(
        F.pmod(F.xxhash64("id", "cell"), 2**40) < sample_fraction * 2**40
    )
    schema = "cell string, size long, low array<double>, high array<double>, first_child array<long>"
    split_trees = (
        samples.groupBy("cell")
        .applyInArrow(build_cell_tree, schema)
        .filter("size(first_child) > 1")
    )
    trees, metrics = materialise_with_metrics(split_trees, cells=F.count("*"))
    return trees if metrics["cells"] else None


def _route_to_child_cells(
    rows: DataFrame, trees: DataFrame, dimensions: int, route: Callable
) -> DataFrame:
    """Assign the rows of each split cell to child cells. `route` returns the row indices and their leaf indices."""

    def assign_child_cells(cell_rows: pa.Table, tree_table: pa.Table) -> pa.Table:
        cell_rows = cell_rows.drop_columns("task")
        if not len(cell_rows):
            return cell_rows
        first_child = pc.list_flatten(tree_table["first_child"]).to_numpy()
        tree = _KDTree(
            _vectors_to_matrix(tree_table["low"], dimensions),
            _vectors_to_matrix(tree_table["high"], dimensions),
            first_child,
        )
        row_indices, leaf_indices = route(tree, cell_rows)
        cell_ids = pa.array(
            [f"{tree_table['cell'][0]}/{node}" for node in range(len(first_child))]
        )
        return cell_rows.take(row_indices).set_column(
            cell_rows.column_names.index("cell"), "cell", cell_ids.take(leaf_indices)
        )

    num_tasks = F.ceil(F.col("size") / _POINTS_PER_TASK)
    salt = F.pmod(F.hash("id"), num_tasks).alias("task")
    salted_rows = rows.join(trees.select("cell", "size"), "cell").select(
        *rows.columns, salt
    )
    replicated_trees = trees.withColumn(
        "task", F.explode(F.sequence(F.lit(0), num_tasks - 1))
    )
    routed = (
        salted_rows.groupBy("cell", "task")
        .cogroup(replicated_trees.groupBy("cell", "task"))
        .applyInArrow(assign_child_cells, rows.schema)
    )
    return materialise(routed.unionByName(rows.join(trees, "cell", "left_anti")))


class _KDTree(NamedTuple):
    """A k-d tree with per-node bounds `low` and `high`. Its leaves, whose `first_child` is 0, are the cells."""

    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        while (left_child := self.first_child[nodes]).any():
            nodes = np.where(
                left_child == 0,
                nodes,
                left_child + (points > self.high[left_child]).any(axis=1),
            )
        return nodes

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        leaf_matches = []
        while len(point_indices):
            nearest = points[point_indices].clip(self.low[nodes], self.high[nodes])
            in_radius = (
                np.linalg.norm(points[point_indices] - nearest, axis=1) + _JITTER
                < radii[point_indices]
            )
            left_child = self.first_child[nodes]
            is_leaf_match = in_radius & (left_child == 0)
            should_descend = in_radius & (left_child > 0)
            leaf_matches.append(
                np.stack([point_indices[is_leaf_match], nodes[is_leaf_match]])
            )
            point_indices = np.tile(point_indices[should_descend], 2)
            nodes = np.concatenate(
                [left_child[should_descend], left_child[should_descend] + 1]
            )
        return tuple(np.concatenate(leaf_matches, axis=1))


def _build_kd_tree(sample: np.ndarray, least: int) -> _KDTree:
    """Build a k-d tree by repeated binary splits, keeping at least `least` sample points in each leaf."""
    infinite_bound = np.full(sample.shape[1], math.inf)
    nodes = []
    queue = deque([(-infinite_bound, infinite_bound, sample)])
    while queue:
        low, high, points = queue.popleft()
        split = _choose_split(points, least)
        nodes.append((low, high, len(nodes) + 1 + len(queue) if split else 0))
        if split:
            axis, threshold = split
            is_axis = np.arange(len(low)) == axis
            is_left = points[:, axis] <= threshold
            queue.append((low, np.where(is_axis, threshold, high), points[is_left]))
            queue.append((np.where(is_axis, threshold, low), high, points[~is_left]))
    return _KDTree(*map(np.array, zip(*nodes, strict=True)))


def _choose_split(points: np.ndarray, least: int) -> tuple[int, float] | None:
    """Return the axis and threshold for splitting a node at the midpoint of its widest dimension.

    A median split would create long, thin cells around outliers, and each outlier would have to search all of them.
    """
    if len(points) <= max(_SAMPLES_PER_CELL, 2 * least):
        return None
    axis = np.ptp(points, axis=0).argmax()
    values = np.sort(points[:, axis])
    threshold = np.clip(
        (values[0] + values[-1]) / 2, values[least - 1], values[-least - 1]
    )
    return (axis, threshold) if threshold < values[-least] else None


def _search(
    visitors: DataFrame, residents: DataFrame, dimensions: int, count: int
) -> DataFrame:
    """For each query point in `visitors`, find the nearest `residents` in its cell within the search radius `reach`."""

    def search_cell(query_points: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("neighbour")
        # Fetch one extra neighbour, since a point matches itself in its own cell.
        nearest, distances = _find_k_nearest(
            _vectors_to_matrix(query_points["vector"], dimensions),
            _vectors_to_matrix(candidates["location"], dimensions),
            min(count + 1, len(candidates)),
        )
        in_radius = np.nonzero(distances < query_points["reach"].to_numpy()[:, None])
        columns = [
            query_points["id"].take(in_radius[0]),
            candidates["neighbour"].take(nearest[in_radius]),
            distances[in_radius],
        ]
        return pa.table(columns, names=["id", "neighbour", "distance"])

    id_type = residents.schema["id"].dataType.simpleString()
    candidates = residents.select("id", "vector", "cell").toDF(
        "neighbour", "location", "host_cell"
    )
    cogrouped = visitors.groupBy("cell").cogroup(candidates.groupBy("host_cell"))
    pairs = cogrouped.applyInArrow(
        search_cell, f"id {id_type}, neighbour {id_type}, distance double"
    )
    return pairs.filter("id != neighbour")


@pickle_by_value
def _find_k_nearest(
    points: np.ndarray, others: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    nearest = np.zeros((len(points), count), np.int64)
    distances = np.zeros((len(points), count))
    batch_size = max(1, _DISTANCES_PER_BATCH // len(others))
    coords_by_axis = np.ascontiguousarray(others.T)
    for start in range(0, len(points), batch_size):
        batch = slice(start, start + batch_size)
        squared_distances = sum(
            (points[batch, axis, None] - values) ** 2
            for axis, values in enumerate(coords_by_axis)
        )
        nearest[batch] = np.argpartition(squared_distances, count - 1, axis=1)[
            :, :count
        ]
        distances[batch] = np.sqrt(
            np.take_along_axis(squared_distances, nearest[batch], axis=1)
        )
    return nearest, distances


def _vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
