"""Tests for the corpus pipeline, using synthetic documents with one test case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payoutlake.llm.corpus import read_table, stored
from tests.llm.corpora import documents, generate_text
from tests.llm.test_toxicity import text

FOOTER = generate_text(900, 12)
LEAK = generate_text(901, 25)
TOXIC_DOC_IDS = range(0, 120, 6)


def write_tables(spark, data_dir, rows):
    extra_columns = {
        "n_chars": F.length("text"),
        **{name: F.lit("mine") for name in ("score", "kept", "n_hit", "spans")},
    }
    documents(spark, rows).withColumns(extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, [(1, LEAK)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted():
    base_docs = {doc_id: text(doc_id, doc_id in TOXIC_DOC_IDS) for doc_id in range(120)}
    footer_docs = {
        doc_id: f"{generate_text(doc_id, 60)}\n{FOOTER}" for doc_id in range(200, 206)
    }
    duplicates = {
        300: generate_text(300, 200),
        301: generate_text(300, 200),
        302: generate_text(300, 195),
    }
    return (
        base_docs
        | footer_docs
        | duplicates
        | {
            400: f"before {LEAK} after",
            500: None,
            501: "",
            None: generate_text(502, 50),
        }
    )


def test_each_stage_changes_only_its_target_documents(spark, planted, tmp_path):
    data_dir = write_tables(spark, tmp_path, [*planted.items(), (1, planted[1])])
    expected, docs_df = dict(planted), read_table(spark, data_dir, "documents")
    changes_by_stage = {
        "toxicity": (TOXIC_DOC_IDS, {}),
        "line_dedup": (
            [],
            {doc_id: generate_text(doc_id, 60) for doc_id in range(200, 205)},
        ),
        "near_dedup": ([301, 302], {}),
        "decontamination": ([], {400: "before  after"}),
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs_df.schema
        docs_df = stored(stage(spark, docs_df, data_dir))
        dropped_ids, updates = changes_by_stage[name]
        expected = {
            doc_id: doc_text
            for doc_id, doc_text in expected.items()
            if doc_id not in dropped_ids
        } | updates
        assert (
            dict(docs_df.select("doc_id", "text").collect()) == expected
            and docs_df.schema == schema
        )
    valid_df = docs_df.filter(
        "n_chars <=> length(text) and concat(score, kept, n_hit, spans) = repeat('mine', 4)"
    )
    assert valid_df.count() == len(expected)

    coverage_df = (
        corpus_pipeline.run(spark, data_dir)
        .groupBy("doc_id")
        .agg((F.sum("length") == F.max("doc_tokens")))
    )
    assert dict(coverage_df.collect()) == dict.fromkeys(expected, True)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
