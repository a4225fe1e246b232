"""Tests for licence scanning against brute-force shingle containment. The notices around the templates are synthetic."""

import random
import re

import pytest

from payoutlake.llm.license_templates import TEMPLATE_SCHEMA, TEMPLATES
from payoutlake.llm.licenses import scan_licenses
from tests.llm.corpora import (
    documents,
    generate_text,
    assert_same_rows,
    with_edge_case_rows,
    words,
)


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def contains(text, template):
    text_shingles = shingles(text)
    length = len(shingles(template))
    template_shingles = set(shingles(template))
    windows = (
        (
            text_shingles[start : start + 3 * length]
            for start in range(0, len(text_shingles), length)
        )
        if length
        else []
    )
    return any(
        len(template_shingles.intersection(window)) / len(template_shingles) >= 0.8
        for window in windows
    )


@pytest.mark.usefixtures("as_if_large")
def test_candidate_retrieval_finds_all_matches(spark):
    rng = random.Random(3)
    templates = {
        f"L{size}": generate_text(size, size) for size in (2, 3, 5, 9, 18, 19, 40, 150)
    } | {"L0": None}

    def add_noise(template):
        return " ".join(
            "other" if rng.random() < 0.06 else word
            for word in (template or "").split()
        )

    notices = [
        " ".join(map(add_noise, rng.sample(list(templates.values()), 3)))
        for _ in range(40)
    ]
    scattered_text = f" {generate_text(1, 40)} ".join(
        " ".join(shingle) for shingle in shingles(templates["L9"])
    )
    rows = with_edge_case_rows(
        [
            *(
                f"{generate_text(-i, i)} {notice}"
                for i, notice in enumerate(notices, 200)
            ),
            scattered_text,
        ]
    )
    templates_df = spark.createDataFrame(
        [(name, name, None, text) for name, text in templates.items()] * 2,
        TEMPLATE_SCHEMA,
    )
    expected = [
        (doc_id, sorted(name for name in templates if contains(text, templates[name])))
        for doc_id, text in rows
    ]
    assert_same_rows(
        scan_licenses(documents(spark, rows), templates_df).select(
            "doc_id", "licenses"
        ),
        expected,
    )


def test_each_builtin_template_matches_only_its_own_license(spark):
    rows = [
        (i, f"{generate_text(i, i)}\n{template[3].upper()}.\n{generate_text(0, 9)}")
        for i, template in enumerate(TEMPLATES)
    ]
    expected = [(i, [name], terms) for i, (name, _, terms, _) in enumerate(TEMPLATES)]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses", "terms"),
        expected,
    )


def test_detects_notices_at_end_of_long_text(spark):
    text = " ".join(
        [
            *words(1, 100_000),
            "Released under the MIT License.",
            *["All rights reserved."] * 2000,
        ]
    )
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert (
        row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
        and row.terms == "reserved"
    )
    *reserved_matches, mit_match = row.matches
    assert (mit_match.first_word, mit_match.end_word, mit_match.containment) == (
        100_002,
        100_005,
        1,
    )
    assert [match.first_word for match in reserved_matches] == list(
        range(100_005, 106_005, 3)
    )


def test_multiple_notices_are_matched_independently(spark):
    names = bsd2, bsd3 = "BSD-2-Clause", "BSD-3-Clause"
    templates = {
        name: max(
            (text for license_id, *_, text in TEMPLATES if license_id == name), key=len
        )
        for name in names
    }
    rows, expected = [], {}
    for gap in (0, 7, 1000):
        for notices in ([bsd3, bsd2], [bsd2, bsd3], [bsd2] * 5):
            text, spans = "", []
            for name in notices:
                first_word = len(re.findall(r"\w+", text))
                spans.append(
                    (name, first_word, first_word + len(shingles(templates[name])) + 2)
                )
                text += f"{templates[name]} {generate_text(gap, gap)} "
            expected[len(rows)] = sorted(spans)
            rows.append((len(rows), text))
    for row in scan_licenses(documents(spark, rows * 2)).collect():
        assert [
            (match.license, match.first_word, match.end_word) for match in row.matches
        ] == expected[row.doc_id]
        assert row.licenses == sorted({name for name, *_ in expected[row.doc_id]})
