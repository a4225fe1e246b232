"""Find near-duplicate vectors with a pivot-permutation index and verify them by exact cosine similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from payoutlake.llm.corpus import stored, materialize_with_metrics, join_findings
from payoutlake.llm.tiles import (
    TILE_COLUMNS,
    assign_single_tile,
    replicate_to_tiles,
    find_local_roots,
    with_connected_components,
)

# Two vectors form a candidate pair if they share at least this many of their nearest pivots.
_MIN_SHARED_PIVOTS = 2
_PIVOTS_PER_ROOT = 4
_ROWS_PER_BATCH = 512

# Safety margin for cosine bounds, much larger than any floating-point rounding error.
_MARGIN = 1e-9

_TILE_MEMBER_COLUMNS = [
    "dimensions",
    "list",
    *TILE_COLUMNS,
    "on_row",
    "on_column",
    "node",
    "copies",
    "embedding",
    "permutation",
]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    top_k: int = 10,
    max_pivots: int = 8192,
    tile_rows: int = 4096,
) -> DataFrame:
    """Link rows of `vectors` (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `min_cosine`.

    Adds `n_links` (number of other rows linked directly), `component_id` (smallest id in the connected component) and
    `kept` (whether the row has that id). There are no false positives. A link is found if the vectors share two of
    their `top_k` nearest pivots; raise `top_k` for lower thresholds. At most `max_pivots` vectors are sampled as pivots.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    lengths are never linked. A row with a null id has no links and no component, and is kept. Rows with duplicate ids
    are treated as separate vectors. Other columns pass through, and empty input gives empty output.

    Identical vectors are deduplicated first. Those within half the threshold angle of a pivot form its *core*. They
    are all linked by the triangle inequality, so a large near-duplicate cluster is counted without pairwise comparison.
    An inverted list with more than `tile_rows` non-core vectors is split by a second pivot, and lists that are still
    too long are compared in tiles. Tasks emit counts and a spanning forest, never all pairs.
    """
    join_key = {"fingerprint": _fingerprint()}
    valid_df = (
        vectors.select("vec_id", "embedding")
        .withColumns(join_key)
        .filter("fingerprint is not null")
    )
    deduped_df = valid_df.groupBy("fingerprint").agg(
        F.min("vec_id").cast("long").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    nodes, metrics = materialize_with_metrics(
        deduped_df.withColumn("node", F.monotonically_increasing_id()),
        count=F.count("*"),
    )

    sample_size = min(
        max_pivots, math.ceil(_PIVOTS_PER_ROOT * math.sqrt(metrics["count"]))
    )
    sample = (
        nodes.orderBy("fingerprint")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots = choose_pivots(sample, min_cosine)
    index = stored(
        assign_pivots(
            nodes.select("node", "copies", "embedding"), pivots, top_k, min_cosine
        )
    )
    tiles = _build_inverted_list_tiles(index.filter("core is null"), tile_rows).select(
        *_TILE_MEMBER_COLUMNS
    )
    tiles = tiles.union(
        _build_core_tiles(index, tile_rows).select(*_TILE_MEMBER_COLUMNS)
    ).groupBy("dimensions", "list", *TILE_COLUMNS)
    tile_links = tiles.applyInArrow(
        lambda tile: _tile_links(tile, min_cosine), "node long, root long, links long"
    )
    links = stored(tile_links.unionByName(_core_links(index)))

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_connected_components(
        nodes.drop("embedding"), links.select("node", "root"), "vec_id"
    )
    return join_findings(
        vectors,
        stored(components.join(link_counts, "node", "left")),
        _result_columns,
        join_key,
    )


def choose_pivots(sample: pa.ChunkedArray, min_cosine: float) -> np.ndarray:
    """Normalize `sample`, drop vectors close to an earlier one, and move each to the centroid of its near-duplicates.

    Otherwise a large near-duplicate cluster would yield many pivots, and its members' nearest pivots would differ.
    """
    unit_vectors = _l2_normalize(_to_padded_matrix(sample.combine_chunks()))
    pivots = [unit_vectors[:0]]
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        batch = unit_vectors[start : start + _ROWS_PER_BATCH]
        cosines = batch @ unit_vectors.T
        is_separated = ~np.tril(
            cosines >= _scaled_angle_cosine(min_cosine, 1.5), start - 1
        ).any(axis=1)
        pivots.append((batch + (cosines >= min_cosine) @ unit_vectors)[is_separated])
    return _l2_normalize(np.concatenate(pivots))


def assign_pivots(
    vectors: DataFrame, pivots: np.ndarray, top_k: int, min_cosine: float
) -> DataFrame:
    """Add `dimensions` and `permutation`, the indices of each vector's `top_k` nearest pivots, nearest first.

    `core` is the nearest pivot if the vector lies in its core. The vector can only link to the cores of the first
    `n_close` pivots. With fewer than `top_k` pivots, every permutation is padded with the same placeholder indices.
    """
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(
        np.pad(pivots, [(0, max(0, top_k - len(pivots))), (0, 0)])
    )

    @F.arrow_udf("permutation array<int>, core int, n_close int")
    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        pivot_ids, cosines = _nearest_pivots(embeddings, pivots_bc.value, top_k)
        return to_struct_array(
            permutation=to_list_array(
                pivot_ids.ravel(), top_k * np.arange(len(embeddings) + 1)
            ),
            core=pa.array(
                pivot_ids[:, 0],
                mask=cosines[:, 0] < _scaled_angle_cosine(min_cosine, 0.5) + _MARGIN,
            ),
            n_close=(cosines >= _scaled_angle_cosine(min_cosine, 1.5) - _MARGIN).sum(
                axis=1, dtype=np.int32
            ),
        )

    assigned_df = vectors.withColumn("position", rank_pivots("embedding"))
    return assigned_df.select(
        *vectors.columns, F.size("embedding").alias("dimensions"), "position.*"
    )


def _nearest_pivots(
    embeddings: pa.Array, pivots: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivots (selected in float32) and their float64 cosines, most similar first."""
    pivots_f32 = pivots.astype(np.float32).T
    width = pivots.shape[1]
    pivot_ids = np.empty((len(embeddings), top_k), np.int32)
    cosines = np.empty((len(embeddings), top_k))
    for start in range(0, len(embeddings), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        batch = _l2_normalize(_to_padded_matrix(embeddings[batch_slice], width))[
            :, :width
        ]
        pivot_ids[batch_slice] = np.argpartition(
            -batch.astype(np.float32) @ pivots_f32, top_k - 1
        )[:, :top_k]
        cosines[batch_slice] = np.einsum(
            "vd,vpd->vp", batch, pivots[pivot_ids[batch_slice]]
        )
    order = np.argsort(-cosines)
    return np.take_along_axis(pivot_ids, order, 1), np.take_along_axis(
        cosines, order, 1
    )


def _scaled_angle_cosine(cosine: float, factor: float) -> float:
    """Return the cosine after scaling the angle by `factor`, capping the angle at pi."""
    return math.cos(min(math.pi, factor * math.acos(cosine)))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fingerprint() -> Column:
    """Return a 128-bit hash of the row's vector, or null if the row is not eligible for linking."""
    # This also rejects null elements: array_contains returns null, not false, for an array that has any.
    is_complete = ~F.array_contains("embedding", F.lit(math.nan).cast("float"))
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_complete & (max_abs > 0) & (max_abs < math.inf)
    )
    return F.when(
        is_valid,
        F.struct(
            *(
                F.xxhash64(F.lit(half), "embedding").alias(half)
                for half in ("high", "low")
            )
        ),
    )


def _to_padded_matrix(embeddings: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, scaling each row by a power of two so products can't overflow."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=min_width)))
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _core_links(index: DataFrame) -> DataFrame:
    """Compute the equivalent of `_tile_links` within each core from row counts, without comparing vectors."""
    group_keys = ["dimensions", "core"]
    members = index.filter("core is not null")
    cores = stored(
        members.groupBy(*group_keys).agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return (
        members.join(cores, group_keys)
        .select("node", "root", link_count)
        .filter("links > 0")
    )


def _build_core_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles with a core's members as columns and nearby vectors as rows. Their `list` ids are negative."""
    group_keys = ["dimensions", "pivot"]
    is_outside_core = ~F.col("pivot").eqNullSafe(F.col("core"))
    # Members of two different cores are compared under the higher pivot id.
    candidates = index.withColumn(
        "pivot", F.explode(F.slice("permutation", 1, F.col("n_close")))
    )
    postings = candidates.filter("core is null or core <= pivot")
    grids = postings.groupBy(*group_keys).agg(
        F.ceil(F.count_if(is_outside_core) / tile_rows).alias("rows"),
        F.ceil(F.count_if(~is_outside_core) / tile_rows).alias("columns"),
    )
    members = postings.join(
        stored(grids.filter("rows > 0 and columns > 0")), group_keys
    )
    tiled_df = replicate_to_tiles(
        members, F.col("rows"), F.col("columns"), is_outside_core
    )
    core_tiles = tiled_df.withColumns(
        {
            "list": F.array(-1 - F.col("pivot")),
            "on_column": F.col("on_column") & ~is_outside_core,
        }
    )
    return core_tiles.filter("on_row or on_column")


def _build_inverted_list_tiles(index: DataFrame, tile_rows: int) -> DataFrame:
    """Split the inverted lists into tiles. Each `list` is keyed by one pivot id, or by two in ascending order."""
    # A pair is compared under its lowest shared pivot ids, so a vector's highest pivot id is never the first key.
    pivots = F.array_remove("permutation", F.array_max("permutation"))
    postings = index.withColumn("first", F.explode(pivots))

    def with_block_counts(df: DataFrame, *pivot_cols: str) -> DataFrame:
        keyed_df = df.withColumn("list", F.array(*pivot_cols))
        sizes = keyed_df.groupBy("dimensions", "list").agg(
            F.ceil(F.count("*") / tile_rows).alias("blocks")
        )
        return keyed_df.join(
            stored(sizes.filter("blocks > 1")), ["dimensions", "list"], "left"
        ).fillna({"blocks": 1})

    lists = with_block_counts(postings, "first")
    second_pivot = F.explode(
        F.filter("permutation", lambda pivot: pivot > F.col("first"))
    )
    sublists = with_block_counts(
        lists.filter("blocks > 1").drop("blocks").withColumn("second", second_pivot),
        "first",
        "second",
    )
    tiled_df = replicate_to_tiles(
        sublists.drop("second"), F.col("blocks"), F.col("blocks"), F.lit(True)
    )
    return assign_single_tile(lists.filter("blocks = 1")).unionByName(
        tiled_df.filter("tile_row <= tile_column")
    )


def _tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node in a tile with its local component `root` and the number of rows it links to."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    list_pivots = tile["list"][0].as_py()
    on_row = tile["on_row"].to_numpy()
    columns = np.flatnonzero(tile["on_column"].to_numpy())
    vectors = _to_padded_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)

    pivots, pivot_idx = np.unique(
        tile["permutation"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    pivot_idx = pivot_idx.reshape(len(tile), -1)
    postings = np.zeros((len(pivots), len(columns)), np.int16)
    postings[pivot_idx[columns], np.arange(len(columns))[:, None]] = 1
    # Pairs that share a lower pivot id than this list's belong to another list; a large negative weight excludes them.
    postings[
        (pivots < list_pivots[-1]) & (pivots != list_pivots[0])
    ] *= -pivot_idx.shape[1]

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows in np.array_split(
        np.flatnonzero(on_row), len(tile) // _ROWS_PER_BATCH + 1
    ):
        shared_counts = sum(postings[pivot] for pivot in pivot_idx[rows].T)
        is_candidate = (shared_counts >= _MIN_SHARED_PIVOTS) & (
            (rows[:, None] < columns) | ~on_row[columns]
        )
        is_similar = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
            >= min_cosine
        )
        row, column = np.nonzero(is_candidate & is_similar)
        np.add.at(link_counts, rows[row], copies[columns[column]])
        np.add.at(link_counts, columns[column], copies[rows[row]])
        roots = find_local_roots(len(tile), roots[rows[row]], roots[columns[column]])[
            roots
        ]
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _result_columns(found: Column) -> dict[str, Column]:
    component_id = F.coalesce(found.component_id, F.col("vec_id").cast("long"))
    return {
        "n_links": F.zeroifnull(found.copies - 1) + F.zeroifnull(found.links),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
