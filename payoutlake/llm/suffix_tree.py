"""A variable-order, word-level language model, implemented as a probabilistic suffix tree.

The tree stores frequent contexts that predict the next token better than their own suffix does. Both the tree and its
next-token counts grow with the corpus, so they stay distributed: during scoring, each block of documents looks up only
the n-grams it contains.

Text is split into words on ASCII whitespace, with A-Z lowercased and an end token appended. The end token also serves
as the context of a text's first word. Tokens and n-grams are identified by 64-bit hashes. An n-gram's hash combines
the hashes of its context (all but the last token) and its suffix (all but the first token).
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.arrays import (
    chain,
    to_list_array,
    pack_binary,
    iter_chunks,
    iter_batch_chunks,
    is_run_start,
    to_struct_array,
    unpack_binary,
)
from payoutlake.llm.bundles import bundle_by_slot, with_sender_column, hash_to_slot
from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    CHUNK_BYTES,
    MATERIALIZE_CONF,
    assign_blocks,
    compute_partition_count,
    stored,
    materialize_with_metrics,
    document_weight_bytes,
    join_findings,
)
from payoutlake.llm.words import LOWERCASE_SPLIT_ON_WHITESPACE, split_words
from payoutlake.session import session_settings
from payoutlake.sources.scratch import create_scratch_folder, scratch_scope

_END_TOKEN = np.uint64(1)

# The bitmap filter only reduces shuffle volume. An undersized one has more false positives but gives the same results.
_BITMAP_FILTER_SLICES = 64
_MAX_SLICE_BYTES = 1 << 19
_BITMAP_FILTER_BYTES_PER_GRAM = 2

# Hashing a text's n-grams takes about 20 times its size in memory, so blocks are hashed in small chunks.
_CHUNK_BYTES = 1 << 19

# Emit a block's counts in small batches, because Spark retains the last batch while the next block is counted.
_GRAMS_PER_BATCH = 1 << 17

# Lookup requests and responses per block and slot. Each block's `documents` go in one metadata row with a negative slot.
_BUNDLE_SCHEMA = "slot long, values binary, documents array<struct<doc_id long, text_hash long, n_tokens long>>, block long"


class SuffixTree(NamedTuple):
    """A fitted probabilistic suffix tree.

    Attributes:
        contexts: One row per node, with its hash (`context`), its `depth`, and the `backoff` factor applied to its
            parent's probabilities.
        words: The `count` of each token, keyed by `gram`.
        lifts: One row per `gram` consisting of a node at `depth` and a token that follows it more than once. `lift` is
            the ratio of the token's probability to its backoff probability.
        tokens: The total number of training tokens.
        vocabulary: The number of distinct training tokens.
    """

    contexts: DataFrame
    words: DataFrame
    lifts: DataFrame
    tokens: int
    vocabulary: int


def fit_suffix_tree(
    documents: DataFrame, max_depth: int = 3, min_count: int = 5, min_gain: float = 3.0
) -> SuffixTree:
    """Fit a model on the full text of all `documents`. Null text is treated as empty, and duplicate rows all count.

    A context of up to `max_depth` tokens is a candidate if it occurs at least `min_count` times, regardless of corpus
    size. It is retained if its next-token distribution diverges from its suffix's by a total of `min_gain` nats, or if
    it leads to longer contexts that do.

    Each node discounts its counts by one and redistributes the freed probability mass to tokens it has seen at most
    once, in proportion to its parent's probabilities. The root treats all unknown tokens as one token with count 1.

    Each depth takes one pass, which counts the tokens that follow the candidates and so finds the next candidates.
    """
    spark = documents.sparkSession
    num_slots = compute_partition_count(
        documents.agg(F.sum(document_weight_bytes())).first()[0], CHUNK_BYTES
    )
    model_dir = create_scratch_folder(spark)
    with scratch_scope(), session_settings(spark, _settings(CHUNK_BYTES)):
        ngram_counts = _count_ngrams(documents, 0, num_slots).select("gram", "count")
        words, metrics = materialize_with_metrics(
            ngram_counts, tokens=F.zeroifnull(F.sum("count")), vocabulary=F.count("*")
        )
        levels = [
            words.withColumns(
                {
                    "suffix": F.lit(0).cast("long"),
                    "suffix_count": F.lit(metrics["tokens"] + 1),
                }
            )
        ]
        levels_dir = create_scratch_folder(spark)
        candidates = []
        for depth in range(1, max_depth + 1):
            frequent_contexts = levels[-1].where(F.col("count") >= min_count)
            bitmap_filter = _sieve(frequent_contexts)
            # Materialize the counts to free their shuffle files (the largest) before the join adds its own.
            with scratch_scope():
                ngram_counts = stored(
                    _count_ngrams(documents, depth, num_slots, bitmap_filter)
                )
                bitmap_filter.unpersist()
                level = _write_union(
                    [_with_suffix_counts(ngram_counts, levels[-1])],
                    f"{levels_dir}/{depth}",
                )
            levels.append(
                level.withColumn("above", F.col("suffix_count") - int(depth > 1))
            )
            candidates.append(_compute_divergences(levels[-1], frequent_contexts))

        contexts = spark.range(1).selectExpr(
            "id as context", "1d as backoff", "0 as depth"
        )
        lifts = [spark.range(0).selectExpr("id as gram", "1d as lift", "0 as depth")]
        lift = (
            (F.col("count") - 1)
            / F.col("total")
            / (F.col("backoff") * F.col("above") / F.col("total_above"))
        )
        for depth, nodes in enumerate(_prune_tree(candidates, min_gain), 1):
            contexts = contexts.union(nodes.select("context", "backoff", F.lit(depth)))
            lifts.append(
                levels[depth].join(nodes, "context").select("gram", lift, F.lit(depth))
            )
        tables = {"contexts": [contexts], "words": [words], "lifts": lifts}
        return SuffixTree(
            **{
                name: _write_union(dfs, f"{model_dir}/{name}")
                for name, dfs in tables.items()
            },
            **metrics,
        )


def score_documents(
    documents: DataFrame, model: SuffixTree, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add `n_tokens`, `n_known` (the number of in-vocabulary tokens) and two log10 probabilities to each document.

    `score` conditions each token on the longest matching context in the tree. `base_score` is a baseline from a unigram
    model with add-one smoothing.

    Null or empty text is scored as just the end token. Rows are scored independently, regardless of id. Text is never
    truncated, other columns pass through, and empty input gives empty output. A model fitted on an empty corpus scores
    every text as 0.
    """
    blocked_docs, num_blocks = assign_blocks(documents, block_bytes)
    num_slots = max(
        -(-num_blocks // 2), compute_partition_count(8 * model.tokens, 2 * CHUNK_BYTES)
    )
    # Blocks are formed within the existing partitions. Sorting keeps their boundaries deterministic on task retries.
    blocked_docs = blocked_docs.sortWithinPartitions(*KEY_COLUMNS).withColumn(
        "block", F.monotonically_increasing_id()
    )

    # A token's probability is its root probability times the backoff of each matching context and the lift of each
    # n-gram ending in it. A text's score is therefore a sum over its n-grams, so only one depth is shuffled at a time.
    weights = _compute_ngram_weights(model)
    partial_scores = []
    for depth in range(model.contexts.agg(F.max("depth")).first()[0] + 1):
        depth_weights = weights.where(F.col("depth") == depth).drop(
            "depth", *(["base_score", "n_known"] if depth else [])
        )
        with session_settings(documents.sparkSession, _settings(block_bytes)):
            # Skip the filter for unigrams: nearly every word is in the vocabulary, so it would save nothing.
            bitmap_filter = _sieve(depth_weights) if depth else None
            partial_scores.append(
                stored(
                    _sum_weights_per_document(
                        blocked_docs,
                        depth_weights,
                        depth,
                        num_slots,
                        bitmap_filter,
                        block_bytes,
                    )
                )
            )
        if bitmap_filter:
            bitmap_filter.unpersist()
    n_tokens = F.max("n_tokens")
    by_document = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_scores
    ).groupBy(*KEY_COLUMNS)
    aggregations = {
        "n_tokens": n_tokens,
        "n_known": F.sum("n_known").cast("long"),
        "base_score": F.sum("base_score")
        - n_tokens * math.log10(model.tokens + model.vocabulary + 1),
        "score": F.sum("score") - n_tokens * math.log10(model.tokens + 1),
    }
    scores = by_document.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return join_findings(
        documents,
        stored(scores),
        lambda found: {name: found[name] for name in aggregations},
    )


def _settings(block_bytes: int) -> dict[str, str]:
    """Return Spark settings that limit each Arrow batch to one block, with row indices that fit in 15 bits.

    Parquet dictionary encoding is disabled because it doesn't help with hashes.
    """
    return {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(min(block_bytes, 1 << 30)),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str((1 << 15) - 1),
        "parquet.enable.dictionary": "false",
    }


def _write_union(dfs: list[DataFrame], path: str) -> DataFrame:
    """Write `dfs` to `path` and read back their union. They are written sequentially to limit peak shuffle usage."""
    spark, schema = dfs[0].sparkSession, dfs[0].schema
    with session_settings(spark, MATERIALIZE_CONF):
        for df in dfs:
            df.toDF(*schema.names).write.parquet(path, mode="append")
    return spark.read.schema(schema).parquet(path)


def _sieve(df: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap filter of every `gram` in `df`. False positives are rare unless it is saturated."""
    slice_bytes = min(
        compute_partition_count(
            _BITMAP_FILTER_BYTES_PER_GRAM * df.count(), _BITMAP_FILTER_SLICES
        ),
        _MAX_SLICE_BYTES,
    )

    def build_slice(bundles: pa.Table) -> pa.Table:
        bits = np.zeros(8 * slice_bytes, bool)
        bits[
            hash_to_slot(
                unpack_binary(bundles["gram"], np.uint64)[0],
                _BITMAP_FILTER_SLICES * len(bits),
            )
            % len(bits)
        ] = True
        return pa.table(
            {
                "slot": bundles["slot"][:1],
                "marks": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    bitmap = np.zeros((_BITMAP_FILTER_SLICES, slice_bytes), np.uint8)
    slices = _bundle_by_gram_slot(df.select("gram"), _BITMAP_FILTER_SLICES).groupBy(
        "slot"
    )
    with session_settings(df.sparkSession, MATERIALIZE_CONF):
        for slot, packed_bits in slices.applyInArrow(
            build_slice, "slot long, marks binary"
        ).collect():
            bitmap[slot] = np.frombuffer(packed_bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _might_contain(bitmap_filter: Broadcast, ngrams: np.ndarray) -> np.ndarray:
    bit_idx = hash_to_slot(ngrams, 8 * len(bitmap_filter.value))
    return (
        bitmap_filter.value[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1
    ).view(bool)


def _bundle_by_gram_slot(df: DataFrame, num_slots: int) -> DataFrame:
    """Hash-partition the numeric rows of `df` by `gram` and pack them into binary bundles per `slot`."""

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_ids = hash_to_slot(batch["gram"].to_numpy().view(np.uint64), num_slots)
            order = np.argsort(slot_ids)
            columns = {
                name: batch[name].to_numpy()[order] for name in batch.schema.names
            }
            yield from bundle_by_slot(slot_ids[order], **columns).to_batches()

    return df.mapInArrow(
        bundle_batches,
        ", ".join(["slot long", *(f"{name} binary" for name in df.columns)]),
    )


def _map_chunks(
    func: Callable[[pa.Array], tuple[np.ndarray, ...]], texts: pa.Array
) -> list[np.ndarray]:
    """Apply `func` to each chunk of `texts` and concatenate the corresponding output arrays."""
    return [
        np.concatenate(arrays)
        for arrays in zip(*map(func, iter_chunks(texts, _CHUNK_BYTES)), strict=True)
    ]


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, LOWERCASE_SPLIT_ON_WHITESPACE)
    return np.insert(
        words.hashes(), words.offsets[1:], _END_TOKEN
    ), words.offsets + np.arange(len(words.offsets))


def _hash_ngrams(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per token, whether it has a context of `depth` tokens, and its n-gram's context and suffix hashes.

    For a unigram, the context is 0 and the suffix is the token itself.
    """
    has_context = np.ones(len(tokens), bool)
    contexts = np.roll(tokens, 1) if depth else np.zeros_like(tokens)
    suffixes = tokens
    for lag in range(1, depth):
        suffixes = chain(contexts, suffixes)
        contexts = np.roll(suffixes, 1)
        # A context can't extend past the start of its text.
        has_context &= np.roll(tokens != _END_TOKEN, lag)
    return has_context, contexts, suffixes


def _count_ngrams(
    documents: DataFrame,
    depth: int,
    num_slots: int,
    bitmap_filter: Broadcast | None = None,
) -> DataFrame:
    """Count n-grams with a context of `depth` tokens, returning `gram`, `context`, `suffix` and `count`.

    N-grams that occur only once are dropped, except at depth 0.
    """

    def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        has_context, contexts, suffixes = _hash_ngrams(_tokenize(texts)[0], depth)
        indices = np.flatnonzero(
            has_context & _might_contain(bitmap_filter, contexts)
            if bitmap_filter
            else has_context
        )
        return contexts[indices], suffixes[indices]

    def count_block(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        contexts, suffixes = _map_chunks(extract_ngrams, texts)
        aggregated = _sum_counts_by_ngram(chain(contexts, suffixes))
        for start in range(0, len(aggregated[0]), _GRAMS_PER_BATCH):
            ngrams, indices, counts = (
                values[start : start + _GRAMS_PER_BATCH] for values in aggregated
            )
            bundles = bundle_by_slot(
                hash_to_slot(ngrams, num_slots),
                context=contexts[indices],
                suffix=suffixes[indices],
                count=counts.copy(),
            )
            yield from bundles.to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_chunks(batches, "text", CHUNK_BYTES):
            yield from count_block(block["text"])

    def merge_counts(bundles: pa.Table) -> pa.Table:
        dtypes = {"context": np.uint64, "suffix": np.uint64, "count": np.int32}
        contexts, suffixes, counts = (
            unpack_binary(bundles[name], dtype)[0] for name, dtype in dtypes.items()
        )
        ngrams, indices, counts = _sum_counts_by_ngram(
            chain(contexts, suffixes), counts
        )
        hashes = ngrams, contexts[indices], suffixes[indices]
        totals = pa.table(
            [*(values.view(np.int64) for values in hashes), counts], ["gram", *dtypes]
        )
        return totals.filter(counts > 1) if depth else totals

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "slot long, context binary, suffix binary, count binary"
    )
    return partial_counts.groupBy("slot").applyInArrow(
        merge_counts, "gram long, context long, suffix long, count long"
    )


def _sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and their original indices. This is faster than `np.argsort`."""
    # Replace the low bits of each hash with its index.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes[order]
    if np.all(hashes[:-1] <= hashes[1:]):
        return hashes, order
    # Some hashes differ only in the replaced bits and are still out of order.
    correction = np.argsort(hashes, kind="stable")
    hashes = hashes[correction]
    return hashes, order[correction]


def _sum_counts_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, one input index for each, and their summed `counts` (1 each by default)."""
    ngrams, order = _sort_hashes(ngrams)
    is_first = is_run_start(ngrams)
    ngrams = ngrams[is_first]
    counts = (
        np.broadcast_to(np.int32(1), len(order))
        if counts is None
        else counts[order].astype(np.int64)
    )
    counts = np.add.reduceat(counts, np.flatnonzero(is_first), dtype=counts.dtype)
    return ngrams, order[is_first], counts


def _with_suffix_counts(
    ngram_counts: DataFrame, lower_order_counts: DataFrame
) -> DataFrame:
    """Add `suffix_count` by joining each n-gram's suffix to `lower_order_counts`."""
    return ngram_counts.join(
        lower_order_counts.where("count > 1").selectExpr(
            "gram as suffix", "count as suffix_count"
        ),
        "suffix",
    )


def _compute_divergences(level: DataFrame, frequent_contexts: DataFrame) -> DataFrame:
    """Return a level's frequent contexts with `total`, `parent`, `total_above` (its total), `backoff` and `gain`.

    The parent assigns each n-gram of the level the probability `above` / `total_above`. A context's `gain` is its total
    count times its Kullback-Leibler divergence from the parent.

    The estimate is leave-one-out, since otherwise every sparse context would appear to diverge. A candidate with no
    repeated next token is omitted: it and all its descendants make the same predictions as its parent.
    """
    predicted_count = F.when(F.col("count") > 2, F.col("count"))
    sums = level.groupBy("context").agg(
        F.sum(F.col("count") - 1).alias("own"),
        F.sum("above").alias("above"),
        F.zeroifnull(F.sum(predicted_count)).alias("predicted"),
        F.zeroifnull(
            F.sum(
                predicted_count
                * F.log(F.try_divide(predicted_count - 2, F.col("above") - 1))
            )
        ).alias("log_ratio"),
    )
    totals = frequent_contexts.selectExpr(
        "gram as context",
        "suffix as parent",
        "count as total",
        "suffix_count as total_above",
    )
    total = F.col("total")
    parent_total = F.col("total_above")
    backoff = (1 - sums["own"] / total) / (1 - sums["above"] / parent_total)
    log_scale = F.log((parent_total - 1) / (total - 1))
    gain = (
        sums["log_ratio"]
        + sums["predicted"] * log_scale
        + (total - sums["predicted"]) * F.log(backoff)
    )
    return sums.join(totals, "context").select(
        *totals.columns, backoff.alias("backoff"), gain.alias("gain")
    )


def _prune_tree(levels: list[DataFrame], min_gain: float) -> list[DataFrame]:
    """Return the subtree that maximizes total gain, with a penalty of `min_gain` per node.

    Both the input and the result have one DataFrame per depth.
    """
    positive_gain_levels = []
    for level in reversed(levels):
        nodes = level.withColumn("worth", F.col("gain") - min_gain)
        if positive_gain_levels:
            child_gains = (
                positive_gain_levels[-1]
                .groupBy(F.col("parent").alias("context"))
                .agg(F.sum("worth").alias("below"))
            )
            nodes = nodes.join(child_gains, "context", "left").withColumn(
                "worth", F.col("worth") + F.zeroifnull("below")
            )
        positive_gain_levels.append(
            stored(nodes.where("worth > 0").drop("gain", "below"))
        )
    retained_levels = []
    for nodes in reversed(positive_gain_levels):
        if retained_levels:
            nodes = stored(
                nodes.join(
                    retained_levels[-1].selectExpr("context as parent"),
                    "parent",
                    "left_semi",
                )
            )
        retained_levels.append(nodes.drop("parent", "worth"))
    return retained_levels


def _compute_ngram_weights(model: SuffixTree) -> DataFrame:
    """Return the contribution of each `gram` of `depth` + 1 tokens to `score`, `base_score` and `n_known`.

    An n-gram that is also a context node has a second row for its backoff weight.
    """
    weight_exprs = (
        "log10(count) as score",
        "log10(count + 1) as base_score",
        "1d as n_known",
    )
    words = model.words.selectExpr("gram", "0 as depth", *weight_exprs)
    lifts = model.lifts.selectExpr("gram", "depth", "log10(lift) as score")
    backoffs = model.contexts.selectExpr("context", "depth - 1", "log10(backoff)")
    return words.unionByName(lifts.union(backoffs), allowMissingColumns=True).fillna(
        0, ["base_score", "n_known"]
    )


def _sum_weights_per_document(
    documents: DataFrame,
    weights: DataFrame,
    depth: int,
    num_slots: int,
    bitmap_filter: Broadcast | None,
    block_bytes: int,
) -> DataFrame:
    """Return each document's `n_tokens` and the summed `weights` of its n-grams with a context of `depth` tokens."""
    weight_columns = weights.drop("gram").columns

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_chunks(batches, "text", block_bytes):
            yield from _build_lookup_requests(
                block, depth, bitmap_filter, num_slots
            ).to_batches()

    by_slot = (
        documents.mapInArrow(emit_requests, _BUNDLE_SCHEMA)
        .groupBy("slot")
        .cogroup(_bundle_by_gram_slot(weights, num_slots).groupBy("slot"))
    )
    responses = by_slot.applyInArrow(
        lambda requests, slot_weights: _lookup_weights(
            requests, slot_weights, weight_columns
        ),
        _BUNDLE_SCHEMA,
    )
    return responses.groupBy("block").applyInArrow(
        lambda block_responses: _score_blocks(block_responses, weight_columns),
        ", ".join(
            [
                *(f"{name} long" for name in [*KEY_COLUMNS, "n_tokens"]),
                *(f"{name} double" for name in weight_columns),
            ]
        ),
    )


def _build_lookup_requests(
    block: pa.RecordBatch, depth: int, bitmap_filter: Broadcast | None, num_slots: int
) -> pa.Table:
    """Build lookup requests for a block's distinct n-grams that may be in the model, plus one metadata row.

    The metadata lets the responses be aggregated without the texts. It encodes each occurrence, in hash order, as twice
    its document index, plus 1 if it is the first occurrence of that n-gram.
    """

    def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, offsets = _tokenize(texts)
        has_context, contexts, suffixes = _hash_ngrams(tokens, depth)
        ngrams = chain(contexts, suffixes)
        indices = np.flatnonzero(
            has_context & _might_contain(bitmap_filter, ngrams)
            if bitmap_filter
            else has_context
        )
        return (
            ngrams[indices],
            np.diff(np.searchsorted(indices, offsets)),
            np.diff(offsets),
        )

    ngrams, ngrams_per_doc, tokens_per_doc = _map_chunks(extract_ngrams, block["text"])
    ngrams, order = _sort_hashes(ngrams)
    is_first = is_run_start(ngrams)
    doc_idx = np.arange(len(block), dtype=np.min_scalar_type(2 * len(block)))
    occurrences, ngrams = (
        np.repeat(doc_idx, ngrams_per_doc)[order] << 1 | is_first,
        ngrams[is_first],
    )

    metadata = pa.table(
        {
            "slot": [~block["block"][0].as_py()],
            "values": pack_binary(occurrences, np.array([0, len(occurrences)])),
        }
    )
    bundles = pa.concat_tables(
        [metadata, bundle_by_slot(hash_to_slot(ngrams, num_slots), values=ngrams)]
    )
    documents = to_struct_array(
        **{name: block[name] for name in KEY_COLUMNS}, n_tokens=tokens_per_doc
    )
    document_lists = to_list_array(
        documents, np.append(0, np.full(len(bundles), len(block)))
    )
    return with_sender_column(
        block, "block", bundles.append_column("documents", document_lists)
    ).combine_chunks()


def _lookup_weights(
    requests: pa.Table, slot_weights: pa.Table, weight_columns: list[str]
) -> pa.Table:
    if not len(requests) or requests["slot"][0].as_py() < 0:
        return requests
    ngrams, offsets = unpack_binary(requests["values"], np.int64)
    codes, keys = pd.factorize(unpack_binary(slot_weights["gram"], np.int64)[0])
    sums = np.column_stack(
        [
            np.bincount(
                codes, unpack_binary(slot_weights[name], float)[0], len(keys) + 1
            )
            for name in weight_columns
        ]
    )
    weights = pack_binary(
        sums[pd.Index(keys).get_indexer(ngrams)].ravel(), offsets * len(weight_columns)
    )
    return requests.set_column(requests.column_names.index("values"), "values", weights)


def _score_blocks(responses: pa.Table, weight_columns: list[str]) -> pa.Table:
    # Sorting by slot puts the metadata row first, followed by the responses in request order, which is hash order.
    responses = responses.sort_by("slot")
    documents = responses["documents"][0].values
    occurrences = unpack_binary(
        responses["values"][:1], np.min_scalar_type(2 * len(documents))
    )[0].astype(np.int64)
    ngram_weights = unpack_binary(responses["values"][1:], np.float64)[0].reshape(
        -1, len(weight_columns)
    )
    doc_idx = occurrences >> 1
    ngram_idx = np.cumsum(occurrences & 1) - 1
    sums = [
        np.bincount(doc_idx, weights[ngram_idx], len(documents)).astype(float)
        for weights in ngram_weights.T
    ]
    return pa.table(
        [*documents.flatten(), *sums], [*KEY_COLUMNS, "n_tokens", *weight_columns]
    )
