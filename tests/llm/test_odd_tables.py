"""Tests for how operators and stages handle empty input, passthrough columns and column name collisions."""

import pytest
from pyspark.sql import functions as F

from payoutlake.llm.corpus import rewrite_text
from payoutlake.llm.decontamination import decontaminate
from payoutlake.llm.licenses import scan_licenses
from payoutlake.llm.lines import remove_common_lines
from payoutlake.llm.minhash import find_near_duplicates
from payoutlake.llm.packing import pack
from payoutlake.llm.substrings import remove_repeated_passages
from payoutlake.llm.suffix_tree import fit_suffix_tree, score_documents
from payoutlake.llm.token_files import read_token_files, write_token_files
from payoutlake.llm.tokens import DEFAULT_TOKENIZER, get_tokenizer_path
from payoutlake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import documents, generate_text, with_edge_case_rows

# Each operator, paired with one of the columns it adds.
OPERATORS = {
    "lines": (remove_common_lines, "n_lines"),
    "decontamination": (
        lambda df: decontaminate(df, df.withColumn("item_id", df.doc_id)),
        "spans",
    ),
    "minhash": (find_near_duplicates, "kept"),
    "substrings": (remove_repeated_passages, "spans"),
    "toxicity": (
        lambda df: score_toxicity(
            df, fit_toxicity(df, df.withColumn("toxic", F.lit(0)))
        ),
        "score",
    ),
    "licenses": (scan_licenses, "matches"),
    "suffix tree": (lambda df: score_documents(df, fit_suffix_tree(df)), "score"),
}
INTERNAL_COLUMN_NAMES = [
    "text_hash",
    "node",
    "block",
    "count",
    "label",
    "position",
    "start",
    "source",
    "ids",
    "group",
    "a.b c",
]


def documents_with_internal_columns(spark):
    df = documents(
        spark, with_edge_case_rows([generate_text(1, 30), generate_text(2, 30)])
    )
    return df.withColumns({name: F.lit("mine") for name in INTERNAL_COLUMN_NAMES})


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_column(spark, name):
    operator, output_column = OPERATORS[name]
    df = documents_with_internal_columns(spark).withColumn(
        output_column, F.lit("stale")
    )
    result = operator(df).toArrow()
    assert (
        result.column_names[: len(df.columns)] == df.columns
        and result.column_names.count(output_column) == 1
    )
    assert (
        len(result) == df.count() and "stale" not in result[output_column].to_pylist()
    )
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_and_all_null_input(spark, name, rows):
    assert len(OPERATORS[name][0](documents(spark, rows)).collect()) == len(rows)


def test_token_outputs_ignore_extra_columns(spark, tmp_path):
    df = documents_with_internal_columns(spark)
    tokenizer_path = get_tokenizer_path(DEFAULT_TOKENIZER)
    write_token_files(df, str(tmp_path), tokenizer_path, end_id=1)
    written_total = (
        read_token_files(spark, str(tmp_path)).agg(F.sum("n_tokens")).first()
    )
    assert (
        written_total
        == pack(df, tokenizer_path, end_id=2).agg(F.sum("n_tokens")).first()
    )
    assert pack(df.limit(0), tokenizer_path, end_id=2).isEmpty()


def test_rewrite_text_updates_n_chars_only_for_changed_rows(spark):
    df = documents(spark, [(doc_id, f"é\n{'x' * 40}") for doc_id in range(5)])
    result_df = rewrite_text(
        df.withColumns({"n_chars": F.lit(-1), "n_lines": F.lit("mine")}),
        remove_common_lines,
    )
    assert sorted(result_df.drop("text").collect()) == [
        *((doc_id, 1, "mine") for doc_id in range(4)),
        (4, -1, "mine"),
    ]
