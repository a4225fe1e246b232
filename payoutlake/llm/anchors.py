"""Candidate generation for suffix-array deduplication: find and group potentially duplicated text spans."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from payoutlake.llm.arrays import (
    chain,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    runs,
    is_run_start,
    unpack_binary,
)
from payoutlake.llm.bundles import bundle_by_slot, with_sender_column, hash_to_slot
from payoutlake.llm.corpus import KEY_COLUMNS, assign_blocks

# Documents are split into pages of this many window positions. All windows of a passage start in the same page.
PAGE_BYTES = 4096

_SLICE_BYTES = 1 << 16
_LOW_32_BITS_MASK = 0xFFFFFFFF


def find_shared_passages(
    documents_df: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Return candidate passages (`KEY_COLUMNS`, `start`, `data`) covering every duplicated window.

    All occurrences of a window share one `source`. Each document block sends its anchors (minimizer hashes) to their
    hash slots, emitting at most two records per anchor. Each slot returns a source for every anchor it received more
    than once.
    """
    if window_size < 8:
        raise ValueError("a window must have at least 8 bytes")
    blocks_df, num_blocks = assign_blocks(documents_df, block_bytes)
    blocks = blocks_df.groupBy("block")
    num_slots = -(-num_blocks // 2)
    anchors_df = blocks.applyInArrow(
        lambda block: _emit_anchor_records(block, window_size, num_slots),
        "slot long, records binary, block long",
    )
    sources_df = anchors_df.groupBy("slot").applyInArrow(
        _choose_sources, anchors_df.schema
    )
    return blocks.cogroup(sources_df.groupBy("block")).applyInArrow(
        lambda block, sources: _extract_passages(
            block, sources, window_size, num_slots
        ),
        "doc_id long, text_hash long, start long, source long, data binary",
    )


def _emit_anchor_records(block: pa.Table, window_size: int, num_slots: int) -> pa.Table:
    """Emit a block's anchor records, bundled by slot.

    Each record is the low 32 bits of an anchor followed by a 32-bit page hash. The anchor's high bits hold the slot.
    """
    anchor_runs = _find_anchor_runs(block, window_size, num_slots)
    doc_ids = block["doc_id"].to_numpy()[anchor_runs["row"]]
    page_hashes = mix64(
        chain(
            doc_ids.view(np.uint64),
            (anchor_runs["start"] // PAGE_BYTES).view(np.uint64),
        )
    )
    anchors = anchor_runs["anchor"]
    records = anchor_runs["anchor"] << 32 | page_hashes & _LOW_32_BITS_MASK

    order = np.argsort(anchors)
    run_starts, counts = runs(anchors[order])
    slot = (anchors[order[run_starts]] >> 32).view(np.int64)
    min_records = np.minimum.reduceat(records[order], run_starts)
    counts = np.minimum(counts, 2)
    return with_sender_column(
        block,
        "block",
        bundle_by_slot(np.repeat(slot, counts), records=np.repeat(min_records, counts)),
    )


def _choose_sources(told: pa.Table) -> pa.Table:
    records, offsets = unpack_binary(told["records"], np.uint64)
    sorted_records = np.sort(records)
    run_starts, counts = runs(sorted_records >> 32)
    sources = sorted_records[run_starts[counts > 1]]
    source_idx = pd.Index(sources >> 32).get_indexer(records >> 32)
    matched_idx = np.flatnonzero(source_idx >= 0)
    packed_sources = pack_binary(
        sources[source_idx[matched_idx]], matched_idx.searchsorted(offsets)
    )
    return pa.table(
        {"slot": told["slot"], "records": packed_sources, "block": told["block"]}
    )


def _extract_passages(
    block: pa.Table, sources: pa.Table, window_size: int, num_slots: int
) -> pa.Table:
    records, offsets = unpack_binary(sources["records"], np.uint64)
    anchors = (
        np.repeat(sources["slot"].to_numpy().view(np.uint64), np.diff(offsets)) << 32
        | records >> 32
    )
    anchors, unique_idx = np.unique(anchors, return_index=True)
    anchor_runs = _find_anchor_runs(block, window_size, num_slots)
    anchor_idx = pd.Index(anchors).get_indexer(anchor_runs["anchor"])
    row, start, end = (
        anchor_runs[name][anchor_idx >= 0] for name in ("row", "start", "end")
    )
    source = (
        records[unique_idx][anchor_idx[anchor_idx >= 0]] & _LOW_32_BITS_MASK
    ).view(np.int64)

    is_start = (
        is_run_start(source)
        | is_run_start(row)
        | is_run_start(start // PAGE_BYTES)
        | (start != np.roll(end, 1))
    )
    row, lengths = (
        row[is_start],
        end[np.roll(is_start, -1)] - start[is_start] + window_size - 1,
    )
    data, doc_offsets = unpack_binary(block["text"])
    passages = pack_binary(
        data[concat_ranges(doc_offsets[row] + start[is_start], lengths)],
        lengths_to_offsets(lengths),
    )
    keys = {name: block[name].take(row) for name in KEY_COLUMNS}
    return pa.table(
        keys | {"start": start[is_start], "source": source[is_start], "data": passages}
    )


def _find_anchor_runs(
    block: pa.Table, window_size: int, num_slots: int
) -> dict[str, np.ndarray]:
    """Find runs of windows sharing an `anchor` within a page, with their `row` index and `start`/`end` text offsets."""
    data, doc_offsets = unpack_binary(block["text"])
    window_counts = np.maximum(np.diff(doc_offsets) - window_size + 1, 0)
    page_counts = -(-window_counts // PAGE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[doc_offsets[:-1] + window_counts] = is_boundary[
        np.repeat(doc_offsets[:-1], page_counts)
        + PAGE_BYTES * concat_ranges(0, page_counts)
    ] = True

    starts = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - window_size + 1, _SLICE_BYTES):
        minimizers = _compute_minimizers(
            data[offset : offset + _SLICE_BYTES + window_size - 1], window_size
        )
        run_starts = np.flatnonzero(
            is_run_start(minimizers) | is_boundary[offset : offset + len(minimizers)]
        )
        starts.append(offset + run_starts)
        hashes.append(mix64(minimizers[run_starts]))

    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    ends = np.append(starts, len(data) - window_size + 1)[1:]
    row = np.repeat(np.arange(len(block)), np.diff(starts.searchsorted(doc_offsets)))
    valid_idx = np.flatnonzero(starts - doc_offsets[row] < window_counts[row])
    row, hashes = row[valid_idx], hashes[valid_idx]
    anchors = (
        hash_to_slot(hashes, num_slots).view(np.uint64) << 32
        | hashes & _LOW_32_BITS_MASK
    )
    return {
        "row": row,
        "start": starts[valid_idx] - doc_offsets[row],
        "end": ends[valid_idx] - doc_offsets[row],
        "anchor": anchors,
    }


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum shingle hash of each window, using shingles 3/5 of the window size (at least 8 bytes).

    Shorter shingles would match by chance too often, and longer ones would change the minimizer too often.
    """
    shingle_size = max(8, window_size * 3 // 5)
    hashes = _extend_sliding_aggregate(
        mix64(sliding_uint64(data)[: len(data) - 7].copy()), 8, shingle_size, chain
    )
    return _extend_sliding_aggregate(
        hashes, 1, window_size - shingle_size + 1, np.minimum
    )


def _extend_sliding_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend a sliding aggregate from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
