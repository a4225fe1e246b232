"""Tests for toxicity scoring, including accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payoutlake.llm import queries
from payoutlake.llm.corpus import read_table
from payoutlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def text(seed, is_toxic):
    """Generate an 80-word text. If toxic, three of its words are variants of a made-up insult."""
    rng, tokens = random.Random(seed), words(seed, 80)
    for i in rng.sample(range(80), 3 * is_toxic):
        tokens[i] = f"Zorgl{tokens[i]}!"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, text(seed, seed % 6 == 0)) for seed in range(200)]
    labels = [(seed, int(seed % 6 == 0)) for seed in range(203)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 0), (999, 1)]
    return fit_toxicity(
        documents(spark, [*rows, rows[1], (200, None), (201, "")]),
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_drops_unseen_toxic_variants_and_keeps_non_toxic_texts(spark, model):
    rows = [(seed, text(seed, seed % 2)) for seed in range(1000, 1100)]
    assert {
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    } == set(range(1000, 1100, 2))


def test_both_class_models_are_valid_probability_distributions(model):
    n_contexts = len(model.backoffs)
    assert (model.weights.sum() + model.backoffs.sum()).tolist() == pytest.approx(
        [n_contexts, n_contexts]
    )
    assert (model.backoffs > 0).all(axis=None) and (model.weights >= 0).all(axis=None)


def test_large_vocabulary_is_not_truncated(spark):
    vocabulary = [f"{number:08x}"[::-1] for number in range(260_000)]
    rows = [(i, " ".join(vocabulary[i::20])) for i in range(20)]
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(20)], LABELS_SCHEMA)
    large_model = fit_toxicity(documents(spark, rows), labels_df)
    tokens = {word[:length] for word in vocabulary for length in range(4, 9)}
    assert (
        len(large_model.weights)
        >= large_model.vocabulary
        == len(tokens) + 1
        > 1_000_000
    )


def test_edge_case_texts_are_not_toxic_and_long_texts_are_scored_in_full(spark, model):
    long_text = generate_text(1, 200_000)
    rows = [
        *((None, edge_case) for edge_case in EDGE_CASE_TEXTS),
        (1, long_text),
        (2, long_text + " zorgl ka" * 10_000),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).drop("text").collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [2]


@pytest.mark.parametrize("label", [None, 0, 1])
def test_drops_nothing_when_a_class_is_missing_from_labels(spark, label):
    docs_df = documents(
        spark, with_edge_case_rows([text(seed, seed % 2) for seed in range(20)])
    )
    degenerate_model = fit_toxicity(
        docs_df, docs_df.select("doc_id", F.lit(label).cast("int").alias("toxic"))
    )
    assert drop_toxic(docs_df, degenerate_model).count() == docs_df.count()


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    scored_df = queries.toxicity(spark, medium_dir).where("held_out")
    labeled_pdf = scored_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    toxic, non_toxic = (
        labeled_pdf.score[labeled_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (
        np.mean(toxic[:, None] > non_toxic) > 0.85
        and np.mean(toxic >= 0.5) > 0.6
        and np.mean(non_toxic >= 0.5) < 0.03
    )
