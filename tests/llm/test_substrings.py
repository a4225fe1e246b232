"""Tests for suffix-array deduplication against a brute-force index of all sliding windows."""

import random
from itertools import groupby

import pytest

from payoutlake.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    generate_text,
    assert_same_rows,
    with_edge_case_rows,
)

COLUMNS = ["doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes", "text"]


def brute_force(rows, window):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        data = (text or "").encode()
        min_doc_ids.update(
            (data[i : i + window], doc_id) for i in range(len(data) - window + 1)
        )
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(0 if doc_id is None else len(data) - window + 1):
            if min_doc_ids[data[i : i + window]] < doc_id:
                removal_mask[i : i + window] = b"\x01" * window
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        masked_bytes = bytes(
            0xFF if removed else byte
            for byte, removed in zip(data, removal_mask, strict=True)
        )
        cleaned_text = masked_bytes.decode(errors="ignore")
        yield doc_id, len(data), sum(removal_mask), sum(
            removed for removed, _ in groupby(removal_mask)
        ), kept_bytes, text and cleaned_text


@pytest.mark.parametrize(
    "settings",
    [
        {"window": 50},
        {"window": 50, "shard_bytes": 1500, "block_bytes": 9000},
        {"window": 9, "shard_bytes": 3000},
    ],
)
def test_removed_bytes_match_brute_force(spark, settings):
    rng = random.Random(2)
    source = generate_text(1, 400)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 45, 48, 50, 52, 120, 600])]

    excerpt_texts = [
        "".join(
            sample_excerpt() + rng.choice(["é", "è", "語", "誤", ""]) for _ in range(5)
        )
        for _ in range(40)
    ]
    shared_passage_texts = [
        f"{generate_text(seed, 3)} {generate_text(5, 20)} {generate_text(-seed, 3)} {generate_text(5, 20)}"
        for seed in range(10, 50)
    ]
    periodic_texts = [
        "ab" * 3000,
        "ba" * 700,
        "\x00" * 60,
        "\x00" * 49 + "x",
        "z" * 200,
        *["y" * 49, "w" * 50] * 2,
    ]
    rows = with_edge_case_rows(
        [
            *excerpt_texts,
            *shared_passage_texts,
            *periodic_texts,
            *[generate_text(6, 40)] * 30,
        ]
    )
    result_df = remove_repeated_passages(documents(spark, rows), **settings)
    assert_same_rows(
        result_df.selectExpr(*COLUMNS), list(brute_force(rows, settings["window"]))
    )


def test_handles_long_texts_with_many_spans(spark):
    original = generate_text(1, 100_000)
    rows = [(1, original), (2, original.replace("kaka", "#"))]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).selectExpr(*COLUMNS),
        list(brute_force(rows, 50)),
    )
