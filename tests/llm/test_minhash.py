"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from payoutlake.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    min_max_signature,
    find_near_duplicates,
    permutation_multipliers,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    assert_same_rows,
    find_component_ids,
    split_lowercase_words,
    with_edge_case_rows,
    words,
)


def brute_force(rows, width):
    def get_shingles(text):
        tokens = split_lowercase_words(text)
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        } - {()}

    sets = [get_shingles(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    valid_indices = [
        i for i, doc_id in enumerate(ids) if doc_id is not None and sets[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    components = find_component_ids(ids, edges)
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(ids, sets, components, strict=True)
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by changing a few words of an earlier one, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    variants = [words(seed, 90)]
    for variant_id in range(count):
        variants.append(list(rng.choice(variants)))
        for i in rng.sample(range(90), rng.randint(1, 6)):
            variants[-1][i] = f"changed{variant_id}"
    return [" ".join(tokens) for tokens in variants]


@pytest.mark.parametrize(("width", "tile_shingles"), [(2, 2000), (5, 500_000)])
def test_components_match_brute_force(spark, width, tile_shingles):
    shared_passage_texts = [
        f"{generate_text(7, 70)} {generate_text(seed, 25)}" for seed in range(100, 120)
    ]
    threshold_texts = [
        " ".join(map(str, range(size + width - 1))) for size in (100, 80, 63)
    ]
    short_texts = ["One", "one two", "ONE  two\n", "two one", "É", "é"]
    rows = with_edge_case_rows(
        [
            *generate_near_duplicates(1, 120),
            *generate_near_duplicates(2, 20),
            *shared_passage_texts,
            *threshold_texts,
            *short_texts,
        ]
    )
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(width, tile_shingles=tile_shingles)
    )
    assert_same_rows(result_df.drop("text"), brute_force(rows, width))


def test_edited_and_truncated_copies_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for variant_id in range(250):
        tokens = [f"word{i}" for i in range(rng.randint(45, 60))]
        for i in rng.sample(range(len(tokens)), rng.randint(0, 6)):
            tokens[i] = f"changed{variant_id}"
        texts.append(" ".join(tokens))
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(2, tile_shingles=1500)
    )
    assert_same_rows(result_df.drop("text"), brute_force(rows, 2))


def test_keeps_one_row_per_component_and_compares_long_texts_in_full(spark):
    prefix = generate_text(1, 40_000)
    rows = [
        (3, prefix),
        (3, prefix),
        (4, f"{prefix} more"),
        (5, f"{prefix} {generate_text(2, 20_000)}"),
    ]
    rows += [(6, ""), (7, ""), (8, None)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"),
        [(3,), (5,), (6,), (7,), (8,)],
    )


def test_signatures_estimate_jaccard_similarity():
    multipliers = permutation_multipliers(80, 1e-6)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (2000, 5)).astype(np.uint64)
    signatures = (
        [min_max_signature(hashes, multipliers) for hashes in (union, union[1:])]
        for union in unions
    )
    estimates = [np.mean(left == right) for left, right in signatures]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.003)
    assert np.var(estimates) < 0.8 * 0.2 / (2 * len(multipliers))
