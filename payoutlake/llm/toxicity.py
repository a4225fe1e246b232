"""Score toxicity by comparing Kneser-Ney language models of toxic and ordinary text.

Independently fitted models would differ mostly through sampling noise in rare words, languages and topics, so the two
models share their counts. An n-gram gets class-specific counts only to the extent that its document frequency differs
significantly between the classes. All other n-grams, including every rare one, inherit the class ratios of the
lower-order n-gram they back off to.

Each word is tokenized into a few prefixes of increasing length, so that inflected forms share their stem's tokens.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutlake.llm.arrays import chain, segment_ids, iter_batch_chunks
from payoutlake.llm.corpus import (
    apply_chunked_udf,
    stored,
    materialize_with_metrics,
    document_weight_bytes,
    with_derived_columns,
)
from payoutlake.llm.words import LOWERCASE_SPLIT_ON_PUNCTUATION, split_words

NGRAM_ORDER = 2
PREFIX_BYTES = (4, 7)
DISCOUNT = 0.75

# G statistic at which a difference between the classes is given even odds. Corresponds to a p-value of 0.0001.
BALANCED_PSEUDOCOUNT = 15.1

# Scores are the posterior probability of toxicity for a text of this many tokens, regardless of actual length.
REFERENCE_TOKEN_COUNT = 1000

_CLASSES = ["ordinary", "toxic"]
_BOUNDARY_TOKEN = np.uint64(1)
_CHUNK_BYTES = 1 << 20
_SLOTS = 64


class ToxicityModel(NamedTuple):
    """Per-class discounted n-gram probabilities (`weights`) and context `backoffs`, both indexed by hash."""

    weights: pd.DataFrame
    backoffs: pd.DataFrame
    vocabulary: int
    prior_odds: float


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, documents_per_class: int = 2000
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    Up to `documents_per_class` documents per class are sampled by hash and used without truncation. The models keep all
    unigrams, and all bigrams with a continuation count above one, so the broadcast size depends only on the sample.

    Labels with a null ID, a null value or no matching document are ignored. A document with several labels is toxic if
    any label is, and identical texts are deduplicated. If either class has no examples, the prior favours non-toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    matched = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    matched, metrics = materialize_with_metrics(
        matched, ordinary=F.count_if(~F.col("label")), toxic=F.count_if("label")
    )
    ordinary, toxic = (
        matched.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(documents_per_class)
        for label in (False, True)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(ordinary.union(toxic)), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    sample = stored(deduplicated.groupBy("text").agg(F.max("label").alias("label")))

    prior_odds = (
        (metrics["toxic"] + 0.5) / (metrics["ordinary"] + 1)
        if metrics["ordinary"]
        else 0.01
    )
    return ToxicityModel(*_fit_models(sample), prior_odds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `margin` (toxic minus ordinary log-likelihood per token), `score` (0 to 1) and `predicted` (1 if score >= 0.5).

    Scores depend only on the text, so every row is scored regardless of its ID. A null or empty text is scored on its end
    token alone. Texts are not truncated, other columns are preserved, and empty input gives empty output. No shuffle occurs.
    """

    def build_score_columns(margin: Column) -> dict[str, Column]:
        score = _margin_to_probability(margin, model)
        return {
            "margin": margin,
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
        }

    return with_derived_columns(
        documents,
        _log_likelihood_margin(documents.sparkSession, model),
        build_score_columns,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents with a toxicity score below `threshold`, preserving the input schema."""
    return documents.where(
        _margin_to_probability(
            _log_likelihood_margin(documents.sparkSession, model), model
        )
        < threshold
    )


def compute_log_likelihoods(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return each text's mean log-probability per token under the ordinary and toxic models."""
    tokens, offsets = _hash_tokens(texts)
    probability = np.full((len(tokens), 2), 1 / (model.vocabulary + 1))
    for contexts, ngrams in _iter_ngrams(tokens, offsets, NGRAM_ORDER):
        probability *= _lookup_with_default(model.backoffs, contexts, default=1)
        probability += _lookup_with_default(model.weights, ngrams, default=0)
    return (
        np.add.reduceat(np.log(probability), offsets[:-1]) / np.diff(offsets)[:, None]
    )


def _lookup_with_default(
    table: pd.DataFrame, keys: np.ndarray, default: float
) -> np.ndarray:
    return np.vstack([table.to_numpy(), [default, default]]).take(
        table.index.get_indexer(keys), axis=0
    )


def _log_likelihood_margin(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(
                compute_log_likelihoods(texts, ToxicityModel(*broadcast_model.value))
            ).ravel()
        )

    return apply_chunked_udf(compute_margins, "double", size=_CHUNK_BYTES)


def _margin_to_probability(margin: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-REFERENCE_TOKEN_COUNT * margin - math.log(model.prior_odds)))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = split_words(texts, LOWERCASE_SPLIT_ON_PUNCTUATION).prefixes(*PREFIX_BYTES)
    return np.insert(
        tokens.hashes(), tokens.offsets[1:], _BOUNDARY_TOKEN
    ), tokens.offsets + np.arange(len(tokens.offsets))


def _iter_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token context and n-gram hashes for orders 1 to `max_order`, left-padding texts with boundary tokens."""
    contexts = np.zeros_like(tokens)
    start_context = np.zeros(1, np.uint64)
    for _ in range(max_order):
        ngrams = chain(contexts, tokens)
        start_context = chain(start_context, _BOUNDARY_TOKEN)
        yield contexts.view(np.int64), ngrams.view(np.int64)
        contexts = np.roll(ngrams, 1)
        contexts[offsets[:-1]] = start_context


def _fit_models(sample: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, int]:
    hash_columns = [
        f"{name}_{order}"
        for order in range(1, NGRAM_ORDER + 2)
        for name in ("context", "gram")
    ]
    events = sample.withColumn("document", F.hash("text")).mapInArrow(
        _extract_ngram_events,
        ", ".join(
            [
                "document int",
                "label boolean",
                *(f"{name} long" for name in hash_columns),
            ]
        ),
    )
    class_sizes = np.full((2, 2), 0.5)
    for label, *size in (
        sample.groupBy("label")
        .agg(F.count("*"), F.sum(document_weight_bytes()))
        .collect()
    ):
        class_sizes[:, int(label)] += size
    shares = class_sizes / class_sizes.sum(axis=1, keepdims=True)
    # An n-gram and its backoff n-grams end in the same token, so they hash to the same bucket.
    buckets = events.withColumn("slot", F.pmod("gram_1", F.lit(_SLOTS))).groupBy("slot")
    counts = buckets.applyInPandas(
        lambda pdf: _count_ngrams_by_class(pdf, *shares),
        "gram long, context long, count long, ordinary double, toxic double",
    )
    counts, metrics = materialize_with_metrics(
        counts, vocabulary=F.count_if(F.col("context") == 0)
    )

    class_sums = F.struct(*(F.sum(name).alias(name) for name in _CLASSES))
    context_totals = stored(counts.groupBy("context").agg(class_sums.alias("sum")))
    discounted = {
        name: F.try_divide(F.greatest(F.col(name) - DISCOUNT, F.lit(0)), f"sum.{name}")
        for name in _CLASSES
    }
    weights = (
        counts.where("count > 1 or context = 0")
        .join(context_totals, "context")
        .withColumns(discounted)
        .drop("sum")
    )
    weights_pdf = weights.drop("count").toArrow().sort_by("gram").to_pandas().fillna(0)
    # Probability mass removed by discounting or pruning goes to the lower-order context.
    backoffs = 1 - weights_pdf.groupby("context")[_CLASSES].sum()
    return weights_pdf.set_index("gram")[_CLASSES], backoffs, metrics["vocabulary"]


def _extract_ngram_events(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per token, holding its context and n-gram hashes up to order `NGRAM_ORDER` + 1."""
    for chunk in iter_batch_chunks(batches, "text", _CHUNK_BYTES):
        tokens, offsets = _hash_tokens(chunk["text"])
        events = chunk.select(["document", "label"]).take(segment_ids(np.diff(offsets)))
        for order, (contexts, ngrams) in enumerate(
            _iter_ngrams(tokens, offsets, NGRAM_ORDER + 1), 1
        ):
            events = events.append_column(f"context_{order}", pa.array(contexts))
            events = events.append_column(f"gram_{order}", pa.array(ngrams))
        yield events


def _count_ngrams_by_class(
    events: pd.DataFrame, document_shares: np.ndarray, text_shares: np.ndarray
) -> pd.DataFrame:
    """Return each n-gram's continuation `count` (the number of distinct preceding tokens), overall and per class.

    Per-class counts are scaled to the size of the full sample. Events are deduplicated within each class, keeping the
    first document, so that near-duplicate texts don't count as independent evidence.
    """
    events = events.sort_values("document").drop_duplicates(
        ["label", f"gram_{NGRAM_ORDER + 1}"]
    )
    backoff_ratios = np.ones((len(events), 2))
    counts_by_order = []
    for order in range(1, NGRAM_ORDER + 1):
        ngram_col = f"gram_{order}"
        ngrams, first_indices, ngram_ids = np.unique(
            events[ngram_col], return_index=True, return_inverse=True
        )
        count = np.bincount(ngram_ids[~events.duplicated(f"gram_{order + 1}")])
        cell_ids = 2 * ngram_ids + events["label"].to_numpy()
        _, event_ratios = _compute_class_ratios(cell_ids, text_shares)
        doc_counts, doc_ratios = _compute_class_ratios(
            cell_ids[~events.duplicated([ngram_col, "document"])], document_shares
        )
        g_statistic = 2 * (
            doc_counts * np.log(np.where(doc_counts > 0, doc_ratios, 1))
        ).sum(axis=1, keepdims=True)
        confidence = 1 / (1 + np.exp((BALANCED_PSEUDOCOUNT - g_statistic) / 2))
        smoothed_ratios = (
            confidence * event_ratios + (1 - confidence) * backoff_ratios[first_indices]
        )
        columns = {
            "gram": ngrams,
            "context": events[f"context_{order}"].to_numpy()[first_indices],
            "count": count,
        }
        counts_by_order.append(
            pd.DataFrame(
                columns | dict(zip(_CLASSES, count * smoothed_ratios.T, strict=True))
            )
        )
        backoff_ratios = smoothed_ratios[ngram_ids]
    return pd.concat(counts_by_order)


def _compute_class_ratios(
    cell_ids: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's per-class counts and their observed-to-expected ratios, given the class `shares`."""
    counts = np.bincount(cell_ids, minlength=(cell_ids.max() | 1) + 1).reshape(-1, 2)
    return counts, counts / (counts.sum(axis=1, keepdims=True) * shares)
