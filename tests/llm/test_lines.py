"""Tests for line deduplication against brute-force document frequency counts."""

import random
from collections import defaultdict

import pytest

from payoutlake.llm.lines import remove_common_lines
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    assert_same_rows,
    with_edge_case_rows,
)


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.usefixtures("as_if_large")
def test_removed_lines_match_brute_force(spark):
    rng = random.Random(1)
    pool = [
        *(generate_text(seed, 9) for seed in range(25)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "🙂" * 39,
        "",
        "short",
    ]
    transforms = [str, str.upper, " \t{}\r".format, " {}".format]
    lines = [rng.choice(transforms)(rng.choice(pool)) for _ in range(480)]
    rows = with_edge_case_rows(
        ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    )
    expected = list(brute_force(rows))
    assert 0 < sum(row[3] for row in expected) < len(lines)
    assert_same_rows(remove_common_lines(documents(spark, rows)), expected)


def test_keeps_repeated_line_below_document_frequency_threshold(spark):
    rows = [(doc_id, "\n".join(["x" * 40] * 3)) for doc_id in (1, 2, 3, 4, 4, None)]
    assert remove_common_lines(documents(spark, rows)).filter("n_dropped > 0").isEmpty()


def test_reassembles_text_with_many_lines(spark):
    common_line = "x" * 40
    rows = [
        (0, "\n".join(f"{number}\n{common_line}" for number in range(60_000))),
        *((n, common_line) for n in range(1, 5)),
    ]
    assert_same_rows(
        remove_common_lines(documents(spark, rows)), list(brute_force(rows))
    )
