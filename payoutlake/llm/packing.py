"""Pack documents into training sequences of nearly equal length."""

import heapq
from bisect import insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    runs,
    to_struct_array,
)
from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    select_key_and_text,
    compute_partition_count,
    document_weight_bytes,
)
from payoutlake.llm.tokens import ID_TYPE, TextEncoder

_PIECE_SCHEMA = (
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
)
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"

# After this many failed attempts, add a window regardless of padding. This guarantees that the search terminates.
_MAX_ATTEMPTS = 8

# Duplicate rows are distributed in batches, sized so that about this many fit in a group.
_BATCHES_PER_GROUP = 16


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    max_padding: float = 0.01,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, `ids` (little-endian unsigned 32-bit integers,
    padded with `pad_id`) and its `pieces` in order. A document is split only if it is longer than a sequence, or if
    the padding ratio would otherwise exceed `max_padding`.

    Null or empty text produces only `end_id`. Every row is packed, including those with null or duplicate ids. Texts
    are never truncated, other columns are dropped, and empty input produces no sequences.

    Documents are hash-partitioned into groups of about `group_bytes`, and each group is packed independently. This
    mixes the sources and makes the result independent of input partitioning and order, so a retried task produces the
    same sequences.
    """
    encoder = TextEncoder(documents.sparkSession, tokenizer_path, end_id)

    def pack_group(key: tuple[pa.Scalar, ...], batches: pa.Table) -> pa.Table:
        batches = batches.sort_by([(name, "ascending") for name in KEY_COLUMNS])
        rows = batches.take(segment_ids(batches["copies"].to_numpy()))
        token_ids, doc_offsets = encoder.encode(rows["text"].combine_chunks())
        piece_offsets, window_ids = fill_windows(doc_offsets, capacity, max_padding)
        sequences = _build_sequences(
            rows["doc_id"].combine_chunks(),
            token_ids,
            doc_offsets,
            piece_offsets,
            window_ids,
            capacity,
            pad_id,
        )
        return sequences.add_column(
            0,
            "sequence_id",
            pa.array((key[0].as_py() << 32) + np.arange(len(sequences))),
        )

    return (
        _assign_groups(select_key_and_text(documents), group_bytes)
        .groupBy("group")
        .applyInArrow(pack_group, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, each with its own slice of `ids`.

    A piece is the `length` tokens beginning at `start` in a document of `doc_tokens` tokens. It is located at `offset`
    in sequence `sequence_id`.
    """
    bytes_per_token = ID_TYPE.itemsize
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    return pieces.withColumn(
        "ids",
        F.substring(
            "ids",
            bytes_per_token * F.col("offset") + 1,
            bytes_per_token * F.col("length"),
        ),
    )


def karmarkar_karp_partition(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Assign each length to a window, balancing the totals with the multiway Karmarkar-Karp differencing method.

    Each length starts as its own partial partition. The two partitions with the largest spread between their maximum
    and minimum window loads are merged, pairing the fullest window of one with the emptiest of the other, until one
    remains. A partition is stored as a list of its non-empty windows in ascending order of load.
    """
    partitions = [
        (-length, piece, [(length, [piece])])
        for piece, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, larger = sorted((left, right), key=len)
        overlap = max(0, len(smaller) + len(larger) - num_windows)
        window_pairs = zip(larger[:overlap], reversed(smaller[:overlap]), strict=True)
        del larger[:overlap]
        merged = [
            (load + other_load, pieces + other_pieces)
            for (load, pieces), (other_load, other_pieces) in window_pairs
        ]
        for window in merged + smaller[overlap:]:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(partitions, (min_load - larger[-1][0], partition_id, larger))

    assignments = np.zeros(len(lengths), np.int64)
    for window, (_, pieces) in enumerate(partitions[0][2] if partitions else []):
        assignments[pieces] = window
    return assignments


def fill_windows(
    doc_offsets: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack documents into windows of at most `capacity` tokens. Return the piece offsets and each piece's window.

    Each full-length piece gets its own window. The rest are balanced over the fewest windows that could hold them, and
    a window is added whenever one overflows. Once adding a window would exceed `max_padding`, each window's overflow is
    first split off its longest piece, which gives the differencing method short pieces to balance with.
    """
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    piece_offsets = np.append(
        np.repeat(doc_offsets[:-1], piece_counts)
        + capacity * concat_ranges(0, piece_counts),
        doc_offsets[-1],
    )
    num_full_windows = np.count_nonzero(np.diff(piece_offsets) == capacity)
    num_windows = compute_partition_count(doc_offsets[-1], capacity) - num_full_windows
    max_windows = (
        int(doc_offsets[-1] / (capacity * (1 - max_padding))) - num_full_windows
    )
    for attempt in count(1):
        lengths = np.diff(piece_offsets)
        short_pieces = np.flatnonzero(lengths < capacity)
        assignments = karmarkar_karp_partition(lengths[short_pieces], num_windows)
        overflow = (
            np.bincount(assignments, lengths[short_pieces]).astype(np.int64) - capacity
        )
        if overflow.max(initial=0) == 0:
            window_ids = len(overflow) + np.cumsum(lengths == capacity) - 1
            window_ids[short_pieces] = assignments
            return piece_offsets, window_ids
        if num_windows < max_windows or attempt % _MAX_ATTEMPTS == 0:
            num_windows += 1
        else:
            sort_order = np.lexsort((-lengths[short_pieces], assignments))
            longest_pieces = short_pieces[sort_order[runs(assignments[sort_order])[0]]]
            piece_offsets = np.union1d(
                piece_offsets,
                piece_offsets[longest_pieces + 1]
                - np.clip(overflow, 0, lengths[longest_pieces]),
            )


def _assign_groups(documents: DataFrame, group_bytes: int) -> DataFrame:
    """Batch each row's `copies` and assign each batch a `group`. Text is shuffled here only if duplicate rows exist."""
    key_stats = documents.groupBy(*KEY_COLUMNS).agg(
        F.sum(document_weight_bytes()).alias("weight"), F.count("*").alias("count")
    )
    total_bytes, max_copies = key_stats.agg(F.sum("weight"), F.max("count")).first()
    with_counts = (
        documents.withColumn("count", F.lit(1))
        if max_copies == 1
        else documents.groupBy(*documents.columns).count()
    )

    batch_size = F.ceil(group_bytes / _BATCHES_PER_GROUP / document_weight_bytes())
    batches = with_counts.withColumn(
        "before", F.explode(F.sequence(F.lit(0), F.col("count") - 1, batch_size))
    )
    group_id = F.pmod(
        F.xxhash64(*KEY_COLUMNS, "before"),
        F.lit(compute_partition_count(total_bytes, group_bytes)),
    )
    return batches.select(
        *documents.columns,
        F.least(batch_size, F.expr("count - before")).alias("copies"),
        group_id.alias("group"),
    )


def _build_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    piece_offsets: np.ndarray,
    window_ids: np.ndarray,
    capacity: int,
    pad_id: int,
) -> pa.Table:
    sort_order = np.argsort(window_ids, kind="stable")
    window_ids = window_ids[sort_order]
    source_offsets = piece_offsets[sort_order]
    lengths = np.diff(piece_offsets)[sort_order]
    doc_indices = np.searchsorted(doc_offsets, source_offsets, "right") - 1
    first_piece_indices = lengths_to_offsets(np.bincount(window_ids))
    packed_offsets = lengths_to_offsets(lengths)
    target_offsets = (
        packed_offsets[:-1] - packed_offsets[first_piece_indices[window_ids]]
    )

    padded = np.full((len(first_piece_indices) - 1, capacity), pad_id, ID_TYPE)
    for window_id, target, source, length in zip(
        window_ids, target_offsets, source_offsets, lengths, strict=True
    ):
        padded[window_id, target : target + length] = token_ids[
            source : source + length
        ]
    pieces = to_struct_array(
        doc_id=doc_ids.take(doc_indices),
        start=source_offsets - doc_offsets[doc_indices],
        length=lengths,
        doc_tokens=np.diff(doc_offsets)[doc_indices],
        offset=target_offsets,
    )
    serialized_ids = pack_binary(
        padded.ravel(), capacity * np.arange(len(first_piece_indices))
    )
    token_counts = np.diff(packed_offsets[first_piece_indices])
    return pa.table(
        {
            "n_tokens": token_counts,
            "ids": serialized_ids,
            "pieces": to_list_array(pieces, first_piece_indices),
        }
    )
