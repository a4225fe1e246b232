"""Detect and remove benchmark passages that have leaked into training text."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from payoutlake.llm.corpus import (
    compute_partition_count,
    apply_chunked_udf,
    stored,
    document_weight_bytes,
    with_derived_columns,
    temp_column_name,
)
from payoutlake.llm.fm_index import FMIndex
from payoutlake.llm.spans import SPANS_TYPE, covered_length, merge_spans, remove_spans
from payoutlake.llm.words import LOWERCASE_SPLIT_ON_PUNCTUATION, split_words

_ARRAY_FIELD_TYPES = {
    "word_spans": SPANS_TYPE,
    "byte_spans": SPANS_TYPE,
    "item_ids": "array<string>",
}
_OCCURRENCES_SCHEMA = ", ".join(
    ["n_words long", *(f"{name} {dtype}" for name, dtype in _ARRAY_FIELD_TYPES.items())]
)

# The separator symbol that stops matches from crossing documents, and the first symbol assigned to a word.
_BORDER, _FIRST_WORD = 1, 2


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every n-gram of `window` words that also appears in a `benchmark` item (`item_id`, `text`).

    Shorter items are matched in full. Words are split on non-alphanumeric ASCII characters, and A-Z are lowercased.
    Replaces `text` and adds `n_words`, `n_hit` (number of words removed), `item_ids` (matched ids, as sorted strings)
    and `spans` (byte ranges removed). Matches are computed on the input text and never cross documents.

    Null or empty text has no words, in both documents and items. Rows are processed independently, regardless of id.
    Duplicate item ids are listed once; matches of an item with a null id are removed but not listed. Text is never
    truncated, other columns pass through, empty input gives empty output, and an empty benchmark removes nothing.

    Each task builds and searches an FM-index over `shard_bytes` of text at a time, so the corpus is never shuffled.
    The benchmark is broadcast in blocks of about `benchmark_bytes`, and each block takes one pass over the corpus.
    """
    temp_col = temp_column_name()
    blocks = _broadcast_benchmark_blocks(benchmark, window, benchmark_bytes)
    searched_df = documents.withColumn(temp_col, _search(next(blocks), shard_bytes))
    for block in blocks:
        searched_df = with_derived_columns(
            stored(searched_df),
            _search(block, shard_bytes),
            lambda new: _merge_occurrences(temp_col, new),
        )
    result_df = searched_df.withColumns(_result_columns(F.col(temp_col))).drop(temp_col)
    return result_df.withColumn("text", remove_spans(F.col("text"), F.col("spans")))


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_blocks = compute_partition_count(
        items.agg(F.sum(document_weight_bytes())).first()[0], block_bytes
    )
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _build_ngram_index(block_items, window)
        )


def _build_ngram_index(items: pa.Table, window: int) -> dict:
    """Return the n-grams of `items` as slices of their word id array."""
    words = split_words(items["text"], LOWERCASE_SPLIT_ON_PUNCTUATION)
    word_ids, vocabulary = words.numbered()
    word_counts = np.diff(words.offsets)
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - window + 1, 1), 0)
    return {
        "vocabulary": vocabulary,
        "words": word_ids,
        "starts": concat_ranges(words.offsets[:-1], ngram_counts),
        "lengths": np.repeat(np.minimum(word_counts, window), ngram_counts),
        "items": segment_ids(ngram_counts),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search(ngrams: Broadcast, shard_bytes: int) -> Column:
    return apply_chunked_udf(
        lambda texts: _find_occurrences(texts, ngrams.value),
        _OCCURRENCES_SCHEMA,
        size=shard_bytes,
    )


def _find_occurrences(texts: pa.Array, ngrams: dict) -> pa.Array:
    words = split_words(texts, LOWERCASE_SPLIT_ON_PUNCTUATION)
    word_ids, vocabulary = words.numbered()
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _BORDER))
    symbols = (
        pc.add(pc.index_in(ngrams["vocabulary"], vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(
        symbols[ngrams["words"]], ngrams["starts"], ngrams["lengths"]
    )

    # Deduplicate so that an n-gram shared by several items is located only once.
    matches = pd.DataFrame(
        {
            "row": rows,
            "times": counts,
            "length": ngrams["lengths"],
            "item": ngrams["items"],
        }
    )
    matches = matches[counts > 0].drop_duplicates()
    distinct = matches.drop(columns="item").drop_duplicates()
    hits = distinct.iloc[segment_ids(distinct["times"].to_numpy())]
    hits = hits.assign(
        at=index.locate(
            concat_ranges(distinct["row"].to_numpy(), distinct["times"].to_numpy())
        )
    ).sort_values("at")

    doc_range = np.arange(len(texts) + 1)
    doc_idx = (
        np.searchsorted(words.offsets + doc_range, hits["at"].to_numpy(), "right") - 1
    )
    first_word = hits["at"].to_numpy() - doc_idx
    last_word = first_word + hits["length"].to_numpy() - 1
    items = (
        hits[["row", "length"]].assign(text=doc_idx).drop_duplicates().merge(matches)
    )
    items = items[["text", "item"]].drop_duplicates().sort_values("text")

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, origins: np.ndarray
    ) -> pa.Array:
        return to_list_array(
            to_struct_array(
                start=starts - origins[doc_idx], end=ends - origins[doc_idx]
            ),
            doc_idx.searchsorted(doc_range),
        )

    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_spans=build_spans(first_word, last_word + 1, words.offsets),
        byte_spans=build_spans(
            words.starts[first_word],
            words.starts[last_word] + words.lengths[last_word],
            words.origins,
        ),
        item_ids=to_list_array(
            ngrams["item_ids"].take(items["item"].to_numpy()),
            items["text"].searchsorted(doc_range),
        ),
    )


def _merge_occurrences(column: str, new_occurrences: Column) -> dict[str, Column]:
    merged = [
        F.concat(F.col(column)[field], new_occurrences[field]).alias(field)
        for field in _ARRAY_FIELD_TYPES
    ]
    return {column: F.struct(new_occurrences.n_words.alias("n_words"), *merged)}


def _result_columns(occurrences: Column) -> dict[str, Column]:
    return {
        "n_words": occurrences.n_words,
        "n_hit": covered_length(merge_spans(occurrences.word_spans)),
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(occurrences.item_ids))
        ),
        "spans": merge_spans(occurrences.byte_spans),
    }
