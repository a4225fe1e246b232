"""Test decontamination against a brute-force n-gram scan."""

import re
from collections import defaultdict

import pytest

from payoutlake.llm.decontamination import decontaminate
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    assert_same_rows,
    with_edge_case_rows,
    words,
)


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(split(text)) - 9, 1) if split(text) else 0):
            ngram_index[split(text)[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        tokens = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[tokens[start : start + length]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 700, "benchmark_bytes": 600}],
    ids=["whole", "in blocks"],
)
def test_hits_match_brute_force_scan(spark, sizes):
    items = [
        (2, generate_text(1, 30)),
        (10, generate_text(1, 14)),
        (10, generate_text(2, 10)),
    ]
    items += [(3, "KA, lo"), (None, "one"), (4, None), (5, "?")]
    texts = [
        f"{generate_text(seed, 20)} {'; '.join(words(1, seed)).title()} {generate_text(seed + 50, seed)}"
        for seed in range(3, 32)
    ]
    partial_matches = [" ".join(words(2, 10)[:5]), " ".join(words(2, 10)[5:])] * 3
    rows = with_edge_case_rows(
        [
            *texts,
            *partial_matches,
            f"{generate_text(2, 10)} {generate_text(2, 10)}",
            "ka lo " * 40_000,
        ]
    )
    result_df = decontaminate(
        documents(spark, rows), documents(spark, [*items, items[0]], "item_id"), **sizes
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        list(brute_force(rows, items)),
    )


def test_removes_overlapping_matches_as_single_span(spark):
    benchmark_df = documents(spark, [(1, "b c d é")], "item_id")
    (row,) = decontaminate(
        documents(spark, [(1, "ä: B, c-d é! f")]), benchmark_df, window=3
    ).collect()
    assert (row.text, row.spans, row.n_hit) == ("ä: ! f", [(4, 13)], 4)


def test_empty_benchmark_leaves_documents_unchanged(spark):
    rows = with_edge_case_rows([generate_text(1, 20), generate_text(2, 20)])
    assert_same_rows(
        decontaminate(documents(spark, rows), documents(spark, [], "item_id")).select(
            "doc_id", "text"
        ),
        rows,
    )
