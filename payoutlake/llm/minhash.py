"""Detect near-duplicate documents with min-max hashing, and verify candidates on their full shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutlake.llm.arrays import (
    chain,
    distinct,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    document_key,
    select_key_and_text,
    apply_chunked_udf,
    stored,
    materialize_lookup,
    materialize_with_metrics,
    join_findings,
    temp_column_name,
)
from payoutlake.llm.tiles import (
    TILE_COLUMNS,
    replicate_to_tiles,
    with_connected_components,
)
from payoutlake.llm.words import LOWERCASE_SPLIT_ON_WHITESPACE, split_words

BAND_WIDTH = 6

_CHUNK_BYTES = 1 << 20
_SHINGLES_PER_BATCH = 2048
_LEADER_COMPONENT = -1
_RESULT_COLUMNS = ["n_shingles", "component_id", "kept"]
_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint struct<high: long, low: long>, buckets array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    `miss_rate` bounds the false negative probability for a pair exactly at the threshold. `tile_shingles` limits the
    number of shingles on each side of a task's comparison and does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6
    tile_shingles: int = 500_000


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents into connected components. Links are verified, so there are no false positives.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than one shingle becomes a single shingle.
    Adds `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether the document has that id).

    Null or empty text has no shingles and no links. Rows with a null id have no links or component and are kept.
    Rows that share an id are each evaluated on their own text. Texts are never truncated, other columns pass through,
    and empty input produces empty output.

    Identical shingle sets are deduplicated first. Each member of an LSH bucket is then compared with the bucket's
    leader, which resolves a cluster of near duplicates in linear time. Only members that do not match the leader are
    compared with its other followers, in tiles of bounded size. Bucket sizes are not capped.
    """
    results = _compute_dedup_results(documents, similarity)
    return join_findings(
        documents,
        results,
        lambda found: {name: found[name] for name in _RESULT_COLUMNS},
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with the input schema. Duplicate rows appear once."""
    results, metrics = materialize_with_metrics(
        _compute_dedup_results(documents, similarity),
        repeated=F.count_if(F.col("count") > 1),
    )
    temp_column = temp_column_name()
    key = document_key()
    if metrics["repeated"]:
        row_number = F.row_number().over(
            Window.partitionBy(*key.values()).orderBy("doc_id")
        )
        documents = (
            documents.withColumn(temp_column, row_number)
            .filter(F.col(temp_column) == 1)
            .drop(temp_column)
        )
    keys_to_drop = materialize_lookup(
        results.filter("not kept").select(F.struct(*KEY_COLUMNS).alias(temp_column))
    )
    return documents.join(
        keys_to_drop,
        [value == F.col(temp_column)[column] for column, value in key.items()],
        "left_anti",
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as 64-bit hashes in ascending order."""
    words = split_words(texts, LOWERCASE_SPLIT_ON_WHITESPACE)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = hashes[starts]
    for offset in range(1, shingle_words):
        shingles = chain(
            shingles,
            hashes.take(starts + offset, mode="clip")
            * np.repeat(word_counts > offset, shingle_counts),
        )
    return [
        distinct(doc_shingles)
        for doc_shingles in np.split(
            mix64(shingles), lengths_to_offsets(shingle_counts)[1:-1]
        )
    ]


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the set's minimum under each permutation, followed by its maximum under each.

    Two sets share a minimum or a maximum each with probability equal to their Jaccard similarity, so the signature
    needs half the hash evaluations of standard MinHash. Because no element is both the minimum and the maximum, the
    estimate also has slightly lower variance.
    """
    minima = np.full_like(multipliers, 0xFFFFFFFF)
    maxima = np.zeros_like(multipliers)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        permuted = np.multiply.outer(
            multipliers, shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        )
        minima = np.minimum(minima, permuted.min(axis=1))
        maxima = np.maximum(maxima, permuted.max(axis=1))
    return np.concatenate([minima, maxima])


def permutation_multipliers(min_percent: int, miss_rate: float) -> np.ndarray:
    """Return odd multipliers that permute 32-bit hashes. Each group of `BAND_WIDTH` yields one min and one max band."""
    band_miss_rate = max(1 - (min_percent / 100) ** BAND_WIDTH, miss_rate)
    num_band_pairs = math.ceil(math.log(miss_rate) / math.log(band_miss_rate) / 2)
    return (
        mix64(np.arange(1, 1 + num_band_pairs * BAND_WIDTH, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )


def _compute_dedup_results(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `_RESULT_COLUMNS` and the row `count` for each document key (`KEY_COLUMNS`)."""
    shingle_words = similarity.shingle_words
    min_percent = similarity.min_percent
    multipliers = permutation_multipliers(min_percent, similarity.miss_rate)
    sketch = apply_chunked_udf(
        lambda texts: _build_sketches(shingle_sets(texts, shingle_words), multipliers),
        _SKETCH_SCHEMA,
        size=_CHUNK_BYTES,
    )
    sketches = stored(
        select_key_and_text(documents)
        .select(*KEY_COLUMNS, sketch.alias("sketch"))
        .select(*KEY_COLUMNS, "sketch.*")
    )
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representative = F.min(F.struct(*KEY_COLUMNS, "n_shingles", "buckets")).alias(
        "first"
    )
    unique_sketches = (
        sketches.filter(is_comparable).groupBy("fingerprint").agg(representative)
    )
    nodes = stored(
        unique_sketches.select(
            F.monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
        )
    )

    followers = _assign_bucket_leaders(nodes)
    node_shingles = _materialize_shingle_sets(
        documents, nodes.join(followers, "node", "left_semi"), shingle_words
    )
    leader_pairs = _verify_leader_links(
        followers.filter("node != leader"), node_shingles, min_percent
    )
    leader_links = leader_pairs.filter("linked").select("node", "leader")
    links = stored(
        leader_links.union(
            _link_unmatched_followers(
                leader_pairs, node_shingles, min_percent, similarity.tile_shingles
            )
        )
    )

    components = stored(
        with_connected_components(nodes, links, "doc_id").select(
            "fingerprint", "component_id"
        )
    )
    component_id = F.when(is_comparable, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    clustered = sketches.join(components, "fingerprint", "left").withColumn(
        "component_id", component_id
    )
    return (
        clustered.withColumn("kept", F.expr("doc_id <=> component_id"))
        .groupBy(*KEY_COLUMNS, *_RESULT_COLUMNS)
        .count()
    )


def _build_sketches(sets: list[np.ndarray], multipliers: np.ndarray) -> pa.Array:
    signatures = np.stack(
        [min_max_signature(shingles, multipliers) for shingles in sets]
    )
    bands = signatures.reshape(len(sets), -1, BAND_WIDTH)
    buckets = np.arange(bands.shape[1], dtype=np.uint64)
    for band_row in range(BAND_WIDTH):
        buckets = chain(buckets, bands[:, :, band_row])
    high, low = (
        np.array([(shingles.sum(), mix64(shingles).sum()) for shingles in sets])
        .view(np.int64)
        .T
    )
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets]),
        fingerprint=to_struct_array(high=high, low=low),
        buckets=to_list_array(
            buckets.view(np.int64).ravel(), bands.shape[1] * np.arange(len(sets) + 1)
        ),
    )


def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each `node` in a shared bucket with that bucket's `leader`, which may be the node itself.

    The leader is the member with the largest total size across its shared buckets. Among near duplicates this is the
    one closest to the original, so it leads most of their buckets and is linked to most of them.
    """
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = stored(memberships.groupBy("bucket").count().filter("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    shared_memberships = stored(
        memberships.join(bucket_sizes, "bucket").select(
            "bucket", "node", total_bucket_size.alias("company")
        )
    )
    leaders = stored(
        shared_memberships.groupBy("bucket").agg(
            F.max(F.struct("company", "node")).node.alias("leader")
        )
    )
    return stored(
        shared_memberships.join(leaders, "bucket").select("node", "leader").distinct()
    )


def _materialize_shingle_sets(
    documents: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def build_shingle_arrays(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    texts = (
        select_key_and_text(documents)
        .join(materialize_lookup(nodes.select(*KEY_COLUMNS, "node")), KEY_COLUMNS)
        .dropDuplicates(["node"])
    )
    return stored(
        texts.select(
            "node",
            apply_chunked_udf(
                build_shingle_arrays, "array<long>", size=_CHUNK_BYTES
            ).alias("shingles"),
        )
    )


def _is_similar(
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
    min_percent: int,
) -> Column | np.ndarray:
    """Check whether Jaccard similarity is at least `min_percent`. `total_size` is the sum of both set sizes."""
    return 100 * intersection_size >= min_percent * (total_size - intersection_size)


def _verify_leader_links(
    followers: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return each follower with its shingle set `size` and whether it matches its leader (`linked`)."""
    pairs = followers.join(node_shingles, "node").join(
        node_shingles.toDF("leader", "theirs"), "leader"
    )
    sizes = pairs.select(
        "node",
        "leader",
        F.size("shingles").cast("long").alias("size"),
        F.size("theirs").alias("their_size"),
        F.size(F.array_intersect("shingles", "theirs")).cast("long").alias("common"),
    )
    is_linked = _is_similar(
        F.col("common"), F.col("size") + F.col("their_size"), min_percent
    )
    return stored(sizes.select("node", "leader", "size", is_linked.alias("linked")))


def _link_unmatched_followers(
    leader_pairs: DataFrame,
    node_shingles: DataFrame,
    min_percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Return enough links to connect each follower that does not match its leader to the followers similar to it."""

    def select_unresolved_groups(followers: DataFrame) -> DataFrame:
        size_in_blocks = F.col("size") / tile_shingles
        groups = followers.groupBy("leader").agg(
            F.ceil(F.sum(F.when(~F.col("linked"), size_in_blocks))).alias("rows"),
            F.ceil(F.sum(size_in_blocks)).alias("columns"),
            F.count("*").alias("members"),
        )
        return followers.join(
            stored(groups.filter("rows > 0 and members > 1")), "leader"
        )

    candidates = select_unresolved_groups(leader_pairs).select(*leader_pairs.columns)
    members = select_unresolved_groups(
        _prune_by_size(candidates, node_shingles, min_percent)
    ).join(node_shingles, "node")
    tiles = replicate_to_tiles(
        members, F.col("rows"), F.col("columns"), ~F.col("linked")
    ).groupBy("leader", *TILE_COLUMNS)
    return tiles.applyInArrow(
        lambda tile: _tile_links(tile, min_percent), "node long, target long"
    )


def _prune_by_size(
    followers: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Keep followers whose set sizes allow a link between an unmatched follower and another with the same leader.

    Shingles unique to one follower cannot be in an intersection, and the rest give an upper bound (`reach`) on the size
    of a similar set. This prunes buckets of documents that only share a passage, as well as heavily edited copies.
    Both would otherwise take quadratic time.
    """
    shingles = node_shingles.join(followers, "node", "left_semi").select(
        "node", F.explode("shingles").alias("shingle")
    )
    node_ranges = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unshared_counts = stored(node_ranges.filter("node = last").groupBy("node").count())

    size = F.col("size")
    shared_count = F.col("size") - F.zeroifnull("count")
    candidates = followers.join(unshared_counts, "node", "left").filter(
        100 * shared_count >= min_percent * size
    )
    candidates = candidates.withColumn(
        "reach", (100 + min_percent) * shared_count / min_percent - size
    )
    bounds = candidates.groupBy("leader").agg(
        F.min("size").alias("smallest"),
        F.max(F.when(~F.col("linked"), F.col("reach"))).alias("farthest"),
    )
    with_bounds = candidates.join(stored(bounds), "leader")
    return with_bounds.filter(
        "smallest <= reach and (size <= farthest or not linked)"
    ).select(*followers.columns)


def _tile_links(tile: pa.Table, min_percent: int) -> pa.Table:
    nodes = tile["node"].to_numpy()
    pairs = np.array(list(_spanning_pairs(tile, min_percent)), np.int64).reshape(-1, 2)
    return pa.table({"node": nodes[pairs[:, 0]], "target": nodes[pairs[:, 1]]})


def _spanning_pairs(tile: pa.Table, min_percent: int) -> Iterator[tuple[int, int]]:
    """Yield only the similar pairs that merge separate components, so a tile yields fewer pairs than it has members.

    Unmatched followers already merged into the leader's component are skipped. Any follower that still needs a link
    to one of them finds it in its own comparison.
    """
    sets = tile["shingles"].combine_chunks()
    on_column = tile["on_column"].to_numpy()
    encoded = sets.flatten().dictionary_encode()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingle_ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    components = np.where(
        tile["linked"].to_numpy(), _LEADER_COMPONENT, np.arange(len(tile))
    )
    for probe in np.flatnonzero(tile["on_row"].to_numpy()):
        if components[probe] == _LEADER_COMPONENT:
            continue
        probe_mask = np.zeros(len(encoded.dictionary), bool)
        probe_mask[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        intersection_sizes = np.add.reduceat(
            probe_mask.take(shingle_ids), offsets[:-1], dtype=np.int64
        )
        is_similar = _is_similar(intersection_sizes, sizes + sizes[probe], min_percent)
        matches = np.flatnonzero(
            is_similar & on_column & (components != components[probe])
        )
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components_to_merge = np.append(matched_components, components[probe])
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
        yield from ((probe, target) for target in matches[first_indices])
