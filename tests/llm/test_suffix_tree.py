"""Tests for the suffix tree language model against a dictionary-based reference implementation."""

import importlib
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from payoutlake.llm import queries, suffix_tree
from payoutlake.llm.corpus import CHUNK_BYTES, stored
from payoutlake.llm.suffix_tree import fit_suffix_tree, score_documents
from tests.llm.corpora import documents, split_lowercase_words, with_edge_case_rows

END_TOKEN = None


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        self.retained = {(), *self.best_subtree(())[1]}

    @staticmethod
    def events(text):
        tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
        return [(tokens[max(0, i - 3) : i], tokens[i]) for i in range(1, len(tokens))]

    def share(self, context, token, n_held_out=0):
        counts = self.counts[context]
        return (counts[token] - bool(context) - n_held_out) / (
            counts.total() + (not context) - n_held_out
        )

    def backoff(self, context):
        repeated_tokens = [
            token for token, count in self.counts[context].items() if count > 1
        ]
        residual_mass, parent_residual_mass = (
            1 - sum(self.share(node, token) for token in repeated_tokens)
            for node in (context, context[1:])
        )
        return residual_mass / parent_residual_mass

    def gain(self, context):
        def likelihood_ratio(token, count):
            if count <= 2:
                return self.backoff(context)
            return self.share(context, token, 1) / self.share(context[1:], token, 1)

        return sum(
            count * math.log(likelihood_ratio(token, count))
            for token, count in self.counts[context].items()
        )

    def best_subtree(self, context):
        children = [
            node
            for node in self.counts
            if node and node[1:] == context and self.counts[node].total() >= 5
        ]
        retained_subtrees = [
            subtree for subtree in map(self.best_subtree, children) if subtree[0] > 0
        ]
        net_gain = sum(child_gain for child_gain, _ in retained_subtrees) + (
            self.gain(context) - 3 if context else 0
        )
        return net_gain, [
            context,
            *(node for _, nodes in retained_subtrees for node in nodes),
        ]

    def probability(self, context, token):
        if not context:
            return max(self.counts[()][token], 1) / (self.counts[()].total() + 1)
        if context not in self.retained:
            return self.probability(context[1:], token)
        if self.counts[context][token] > 1:
            return self.share(context, token)
        return self.backoff(context) * self.probability(context[1:], token)

    def scores(self, text):
        event_counts = Counter(self.events(text))
        unigram_counts = self.counts[()]
        base_total = unigram_counts.total() + len(unigram_counts) + 1
        return (
            event_counts.total(),
            sum(
                count
                for (_, token), count in event_counts.items()
                if unigram_counts[token]
            ),
            sum(
                count * math.log10((unigram_counts[token] + 1) / base_total)
                for (_, token), count in event_counts.items()
            ),
            sum(
                count * math.log10(self.probability(*event))
                for event, count in event_counts.items()
            ),
        )


def generate_sentences(seed, count):
    """Generate text from phrases in which the next word depends on the previous one to three words."""
    rng = random.Random(seed)
    phrases = [
        "red fox runs",
        "old fox sleeps",
        "a b c d",
        "e b c f",
        "The end",
        "É",
        "é",
    ]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(150)}"]) for _ in range(count)
    )


def test_scores_match_reference_model(spark):
    train_rows = with_edge_case_rows(
        [generate_sentences(seed, seed) for seed in range(1, 50)]
    )
    eval_rows = with_edge_case_rows(
        [
            *(generate_sentences(seed, 12) for seed in range(100, 120)),
            "unseen fox",
            generate_sentences(0, 60_000),
        ]
    )
    reference = ReferenceSuffixTree(text for _, text in train_rows)
    model = fit_suffix_tree(documents(spark, train_rows))
    depths = model.contexts.toPandas().depth
    assert (
        Counter(depths) == Counter(map(len, reference.retained)) and depths.max() == 3
    )
    assert (model.tokens, model.vocabulary) == (
        reference.counts[()].total(),
        len(reference.counts[()]),
    )

    result = score_documents(
        documents(spark, eval_rows), model, block_bytes=100_000
    ).collect()
    assert len(result) == len(eval_rows)
    for _, text, *scores in result:
        assert scores == pytest.approx(reference.scores(text))
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.counts[()], "unseen"]
        ) == pytest.approx(1)


def test_context_with_five_occurrences_is_retained_in_large_corpus(spark, monkeypatch):
    # Simulate a corpus so large that its n-gram prefilters are saturated and accept everything.
    saturated_filter = spark.sparkContext.broadcast(np.full(8, 255, np.uint8))
    monkeypatch.setattr(
        "payoutlake.llm.suffix_tree._sieve", lambda *_: saturated_filter
    )
    phrases = ["red fox runs", "old fox sleeps", "a b c d", "e b c f"]
    train_texts = [*phrases * 5, *["filler " * 10_000] * 60]
    reference = ReferenceSuffixTree(train_texts)
    model = fit_suffix_tree(documents(spark, list(enumerate(train_texts))))
    assert ("red",) in reference.retained
    assert model.contexts.count() == len(reference.retained)
    for _, text, *scores in score_documents(
        documents(spark, list(enumerate(phrases))), model
    ).collect():
        assert scores == pytest.approx(reference.scores(text))


def test_scoring_does_not_shuffle_text_column(spark, monkeypatch, capsys):
    def explain_and_store(df):
        df.explain("formatted")
        return stored(df)

    docs_df = stored(documents(spark, [(1, "two words"), (2, None)]))
    model = fit_suffix_tree(docs_df, max_depth=0)
    monkeypatch.setattr("payoutlake.llm.suffix_tree.stored", explain_and_store)
    assert sorted(
        score_documents(docs_df, model).select("doc_id", "n_known").collect()
    ) == [(1, 3), (2, 1)]
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if re.search(r"\btext#", columns)
    ]


def test_worker_batch_size_and_peak_memory_are_bounded(spark, monkeypatch):
    # Nearly two blocks of synthetic words in one partition. Almost all bigrams are unique, the worst case for memory.
    words = F.expr(
        "transform(sequence(1, 500), at -> concat('w', hex(4096 + pmod(xxhash64(id, at), 50000))))"
    )
    text = F.concat_ws(" ", F.lit("red fox"), words)
    docs_df = stored(
        spark.range(5000).select("id", text).toDF("doc_id", "text")
    ).coalesce(1)
    batch_sizes, memory_peaks = (
        spark.sparkContext.accumulator([], AddingAccumulatorParam([])) for _ in range(2)
    )
    original_map_in_arrow = type(docs_df).mapInArrow

    def profiled_map_in_arrow(df, func, schema):
        def record_batch_size(batch):
            batch_sizes.add([batch.nbytes])
            return batch

        def trace_memory(batches):
            # Import pandas before tracing, or Arrow would load it during a new worker's first block.
            importlib.import_module("pandas")
            tracemalloc.start()
            yield from func(map(record_batch_size, batches))
            memory_peaks.add([tracemalloc.get_traced_memory()[1]])
            tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", profiled_map_in_arrow)
    scored_df = score_documents(docs_df, fit_suffix_tree(docs_df, max_depth=1))
    assert scored_df.agg(F.sum("n_known")).first()[0] == 5000 * 503
    assert max(memory_peaks.value) < 10 * CHUNK_BYTES
    assert max(batch_sizes.value) < 1.1 * CHUNK_BYTES


def test_hashes_differing_only_in_low_bits_are_counted_separately():
    hashes = np.array([2**64 - 1, 3, 2, 2**64 - 2, 3, 2**63, 2, 3], np.uint64)
    ngrams, indices, counts = suffix_tree._sum_counts_by_ngram(hashes)
    assert (
        ngrams.tolist()
        == hashes[indices].tolist()
        == [2, 3, 2**63, 2**64 - 2, 2**64 - 1]
    )
    assert counts.tolist() == [2, 3, 1, 1, 1]


def test_model_fitted_on_empty_corpus_returns_zero_scores(spark):
    scored_df = score_documents(
        documents(spark, [(1, "two words")]), fit_suffix_tree(documents(spark, []))
    )
    assert scored_df.collect() == [(1, "two words", 3, 0, 0.0, 0.0)]


def test_held_out_log_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    held_out_df = queries.language_model_scores(spark, medium_dir).where("held_out")
    base_score, score = held_out_df.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0
