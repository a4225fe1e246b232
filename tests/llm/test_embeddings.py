"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payoutlake.llm.embeddings import (
    choose_pivots,
    assign_pivots,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import assert_same_rows, find_component_ids

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def links(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def brute_force(vectors):
    adjacency = links(vectors)
    component_ids = find_component_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("tile_rows", [60, 4096])
def test_link_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 32))
    neighbours = [
        centres[0] + 0.22 * rng.normal(size=(130, 32)),
        centres[1:30] + 0.2 * rng.normal(size=(29, 32)),
    ]
    duplicates = [*[neighbours[0][:2]] * 20, 2 * centres[40:42]]
    vectors = rng.permutation(np.vstack([centres, *neighbours, *duplicates])).astype(
        np.float32
    )
    result_df = find_near_duplicate_vectors(table(spark, vectors), tile_rows=tile_rows)
    assert_same_rows(result_df.drop("embedding"), brute_force(vectors))


def test_links_within_between_and_outside_cores_are_counted_once(spark):
    rng = np.random.default_rng(2)
    angles = rng.uniform(0, 2.5, 400)
    arc = np.column_stack(
        [np.cos(angles), np.sin(angles), 0.03 * rng.normal(size=(400, 6))]
    )
    vectors = np.vstack([arc, arc[:50]])
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, vectors), tile_rows=16).drop(
            "embedding"
        ),
        brute_force(vectors),
    )


def test_large_near_duplicate_cluster_is_assigned_to_one_core(spark):
    rng = np.random.default_rng(3)
    vectors = np.ones(64) + 0.1 * rng.normal(size=(30_000, 64))
    vectors_df = table(spark, vectors)
    pivots = choose_pivots(pa.chunked_array([list(vectors[:100])]), 0.95)
    assert_same_rows(
        assign_pivots(vectors_df, pivots, 10, 0.95).groupBy("core").count(),
        [(0, 30_000)],
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df)
        .groupBy("n_links", "component_id")
        .count(),
        [(29_999, 0, 30_000)],
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.repeat([0.9501, 0.9499], 1000)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    link_counts = (
        find_near_duplicate_vectors(table(spark, vectors))
        .orderBy("vec_id")
        .toPandas()
        .n_links
    )
    assert (
        link_counts[:1000].mean() >= 0.98
        and link_counts.max() == 1
        and not link_counts[1000:2000].any()
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0]), (24, [1.0])],
        SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        vectors_df.withColumns({"fingerprint": F.lit("mine"), "kept": F.lit("stale")})
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 23, 24, None]
    ]
    linked = [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)]
    assert_same_rows(
        result_df.where("fingerprint = 'mine'").select(
            "vec_id", "n_links", "component_id", "kept"
        ),
        singletons + linked,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
