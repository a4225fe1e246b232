"""Tests for the reports on the sample corpus, against reference SQL where available and brute force otherwise."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from payoutlake.llm import queries
from payoutlake.llm.__main__ import main
from payoutlake.llm.corpus import read_table
from payoutlake.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, get_tokenizer_path
from payoutlake.sources.inputs import input_path
from payoutlake.sqltext import statement
from tests.compare import assert_same_table
from tests.llm import test_substrings
from tests.llm.corpora import assert_same_rows

pytestmark = pytest.mark.usefixtures("generated_code")

STATEMENTS = {
    "common_line_digests": queries.line_dedup,
    "benchmark_overlap": queries.benchmark_decontamination,
    "near_duplicate_groups": queries.minhash_dedup,
}


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return sorted(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="module")
def ids(corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in corpus
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, ID_TYPE))


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(input_path(small_dir, table)).create_view(table)
        expected = conn.sql(statement(name)).to_arrow_table()
    assert_same_table(STATEMENTS[name](spark, small_dir).toArrow(), expected)


def test_suffix_array_dedup_report(spark, small_dir, corpus):
    cleaned_rows = test_substrings.brute_force(corpus, 50)
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes, _ in cleaned_rows
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)


def test_token_files_report(spark, small_dir, ids):
    offsets = np.cumsum([0, *(len(tokens) + 1 for tokens in ids.values())]).tolist()
    expected = [
        (doc_id, offsets[i], len(tokens) + 1, checksum([*tokens, 1]))
        for i, (doc_id, tokens) in enumerate(ids.items())
    ]
    assert_same_rows(queries.token_files(spark, small_dir), expected)


def test_sequence_packing_report(spark, small_dir, ids):
    pieces = queries.sequence_packing(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            [*ids[piece.doc_id], 2][piece.start : piece.start + piece.length]
        )
    total = sum(len(tokens) + 1 for tokens in ids.values())
    assert (
        sum(piece.length for piece in pieces)
        == total
        > 0.97 * 4096 * len({piece.sequence_id for piece in pieces})
    )


def test_license_scan_report_via_cli(spark, small_dir, corpus, tmp_path):
    notices = [
        "MIT License",
        "Apache License",
        "General Public License",
        "CC BY-NC",
        "All rights reserved",
    ]
    expected = [
        (doc_id, sum(notice in text for notice in notices)) for doc_id, text in corpus
    ]
    main(["license_scan", "--data", small_dir, "--output", f"{tmp_path}/report"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report").selectExpr("doc_id", "size(licenses)"),
        expected,
    )
