"""Exact round-trip tests for tokenization, Huffman coding, token files and sequence packing."""

import heapq
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payoutlake.llm import tokens
from payoutlake.llm.arrays import lengths_to_offsets
from payoutlake.llm.huffman import BLOCK_TOKENS, HuffmanCode, code_lengths
from payoutlake.llm.packing import (
    karmarkar_karp_partition,
    fill_windows,
    pack,
    explode_pieces,
)
from payoutlake.llm.token_files import read_token_files, write_token_files
from payoutlake.llm.tokens import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    TextEncoder,
    get_tokenizer_path,
)
from payoutlake.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

FRAGMENTS = [
    *" \n\t.,?!'^\x00\x01sJé7",
    "̌",
    "́",
    " ",
    "Σ",
    "Word",
    "x" * 15,
    "<|endoftext|>",
    "<|EndOfText|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoder(spark, path):
    return TextEncoder(spark, path, end_id=1)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
        | st.none(),
        min_size=1,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text, 1) for text in texts
    ]


def test_default_tokenizer_does_not_fall_back_to_full_text_encoding(
    encoder, monkeypatch
):
    encoder.encode(pa.array(["Olé, 42."]))
    fallback_texts = []
    monkeypatch.setattr(
        tokens, "_ids_of", lambda tokenizer, texts: fallback_texts.extend(texts) or []
    )
    encoder.encode(pa.array(["42. New wörds, olé!"]))
    assert not fallback_texts


def test_encoding_is_correct_after_cache_overflow(spark, path, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BITS", 4)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 300)
    small_cache_encoder = TextEncoder(spark, path, end_id=1)
    for seed in range(20):
        assert small_cache_encoder.encode(pa.array([generate_text(seed, 60)]))[
            0
        ].tolist() == ids_of(generate_text(seed, 60), 1)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    bpe_path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  words.\n"
    ids, _ = TextEncoder(spark, bpe_path, end_id=50256).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(bpe_path).encode(text).ids, 50256]


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=16), st.integers(4, 8))
def test_huffman_code_is_complete_when_length_limited_and_optimal_otherwise(
    counts, max_bits
):
    lengths = code_lengths(np.array([*counts, 0]), max_bits)
    assert (
        lengths.max() <= max_bits
        and lengths[-1] == 0
        and (0.5 ** lengths[:-1].astype(int)).sum() == 1
    )
    weights, optimal_cost = sorted(counts), 0
    while len(weights) > 1:
        heapq.heappush(
            weights, merged_weight := heapq.heappop(weights) + heapq.heappop(weights)
        )
        optimal_cost += merged_weight
    assert code_lengths(np.array(counts), 16) @ np.array(counts) == optimal_cost


def test_code_lengths_raises_when_max_bits_is_too_small():
    with pytest.raises(ValueError, match="max_bits"):
        code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize("alphabet", [1, 2, 40])
def test_blocks_decode_independently_from_checkpoints(alphabet):
    ids = np.random.default_rng(0).integers(0, alphabet, 3 + 3 * BLOCK_TOKENS)
    code = HuffmanCode(code_lengths(2 ** np.arange(alphabet), 24))
    data, offsets, checkpoints = code.encode(ids, np.array([0, 3, len(ids)]))
    for block, expected in enumerate(ids[3:].reshape(3, -1), 1):
        assert (
            code.decode(
                data, 8 * offsets[1] + checkpoints[[block]], np.array([BLOCK_TOKENS])
            )
            == expected
        ).all()


@pytest.mark.usefixtures("as_if_large")
def test_token_files_round_trip_preserves_ids_and_order(spark, path, ids_of, tmp_path):
    rows = with_edge_case_rows(
        [generate_text(seed, seed**2) for seed in range(1, 30)]
        + [generate_text(0, 50_000)]
    )
    write_token_files(documents(spark, rows), str(tmp_path), path, end_id=1)
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    expected = [(doc_id, ids_of(text, 1)) for doc_id, text in rows]
    assert sorted(
        ((row.doc_id, unpack_token_ids(row.ids)) for row in actual), key=repr
    ) == sorted(expected, key=repr)

    stream = unpack_token_ids(b"".join(row.ids for row in actual))
    range_rows = (
        read_token_files(spark, str(tmp_path), 7000, 9001).orderBy("start").collect()
    )
    assert (
        range_rows[0].start == 7000
        and unpack_token_ids(b"".join(row.ids for row in range_rows))
        == stream[7000:9001]
    )
    assert sum(
        file.stat().st_size for file in tmp_path.glob("documents/*.parquet")
    ) < 1.2 * len(stream)


def test_token_files_handle_empty_input(spark, path, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), path, end_id=1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_karmarkar_karp_matches_textbook_partitions():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 2), lengths)) == [
        14,
        16,
    ]
    assert sorted(np.bincount(karmarkar_karp_partition(lengths, 3), lengths)) == [
        8,
        11,
        11,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 200), min_size=1, max_size=60),
    st.integers(1, 64),
    st.sampled_from([0, 0.01, 0.9]),
)
def test_windows_are_non_empty_and_within_capacity(lengths, capacity, max_padding):
    offsets = lengths_to_offsets(lengths)
    boundaries, window_ids = fill_windows(offsets, capacity, max_padding)
    sizes = np.bincount(window_ids, np.diff(boundaries))
    assert (
        set(offsets) <= set(boundaries)
        and np.diff(boundaries).min() > 0
        and 0 < sizes.min() <= sizes.max() <= capacity
    )


@pytest.mark.parametrize("length", [1400, 2100, 3000])
def test_documents_are_split_when_padding_would_exceed_limit(length):
    offsets = lengths_to_offsets([length] * 400)
    assert fill_windows(offsets, 4096, 0.01)[1].max() + 1 <= 1.03 * offsets[-1] / 4096
    assert len(fill_windows(offsets, 4096, 0.6)[0]) == len(offsets)


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark, path, ids_of):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(seed, seed % 70) for seed in range(300)),
                generate_text(0, 30_000),
            ]
        )
    )
    sequences_df = pack(
        documents(spark, rows),
        path,
        end_id=2,
        capacity=256,
        pad_id=9,
        group_bytes=100_000,
    )
    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    pieces = explode_pieces(sequences_df).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            ids_by_document[piece.doc_id]
        ) and piece.length == len(unpack_token_ids(piece.ids))
        ids_by_document[piece.doc_id] += unpack_token_ids(piece.ids)
    assert ids_by_document == {doc_id: ids_of(text, 2) for doc_id, text in rows}

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(ids_by_document[piece.doc_id])
        ids_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    padded = {
        sequence_id: ids + [9] * (256 - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert {
        row.sequence_id: unpack_token_ids(row.ids) for row in sequences_df.collect()
    } == padded
    assert sum(map(len, ids_by_sequence.values())) > 0.98 * 256 * len(ids_by_sequence)


def test_packs_all_edge_case_rows_regardless_of_partitioning(spark, path, ids_of):
    rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 70)])
    baseline, repartitioned = (
        pack(documents(spark, rows).repartition(n), path, end_id=2).collect()
        for n in (1, 5)
    )
    assert baseline == repartitioned and sum(row.n_tokens for row in baseline) == sum(
        len(ids_of(text, 2)) for _, text in rows
    )


def test_packing_is_independent_of_row_order_and_batch_boundaries(spark, path):
    rows = [(seed, generate_text(seed, seed % 9)) for seed in range(200)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        forward, backward = (
            pack(documents(spark, rows[::step]), path, end_id=2).collect()
            for step in (1, -1)
        )
    assert forward == backward


def test_duplicate_rows_are_distributed_across_groups(spark, path, ids_of):
    rows = [(7, "one and the same")] * 3001 + [(None, None)] * 2000
    pieces = explode_pieces(
        pack(documents(spark, rows), path, end_id=2, capacity=64, group_bytes=20_000)
    ).toPandas()
    assert pieces.length.sum() == 3001 * len(ids_of(rows[0][1], 2)) + 2000
    assert (pieces.sequence_id // 2**32).value_counts().max() < len(rows) / 10
