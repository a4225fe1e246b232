"""Exact substring deduplication across documents, using suffix arrays.

A suffix array finds duplicates within one shard, but comparing every pair of shards would take quadratic time. The
corpus is therefore partitioned by content, which co-locates identical windows (substrings of the target length):

1. A window's *anchor* is the minimum hash of its shorter substrings. Identical windows have the same anchor, and
   adjacent windows usually do too. A window whose anchor occurs only once can't be a duplicate.
2. An anchor's *source* is one page of text that contains it, the same for all its occurrences. The source rarely
   changes within a duplicated region, so windows are shuffled to their source's shard as whole passages.
3. Each shard builds a suffix array and a longest common prefix (LCP) array to group identical windows.
4. A source too large for one shard is salted across several. The sorted windows that survive local deduplication in
   those shards are then merged using binary search.

Hashes are only used for partitioning. Duplicates are identified by comparing the actual bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutlake.llm.anchors import find_shared_passages
from payoutlake.llm.arrays import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack_binary,
    runs,
    is_run_start,
    unpack_binary,
)
from payoutlake.llm.bundles import bundle_by_slot, with_sender_column, hash_to_slot
from payoutlake.llm.corpus import (
    KEY_COLUMNS,
    CHUNK_BYTES,
    compute_partition_count,
    stored,
    materialize_with_metrics,
    join_findings,
)
from payoutlake.llm.spans import (
    SPANS_TYPE,
    covered_length,
    let,
    merge_spans,
    remove_spans,
)
from payoutlake.llm.suffixes import build_lcp_array, build_suffix_array

_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SHARD_REPORT_SCHEMA = (
    f"{_SPAN_SCHEMA}, slot long, run binary, survivors binary, shard long"
)

# A survivor is a window found in no earlier document of its shard. `group` identifies the shard's distinct windows.
_SURVIVOR_DTYPE = np.dtype(
    [
        ("group", np.int32),
        ("doc_id", np.int64),
        ("text_hash", np.int64),
        ("start", np.int64),
    ]
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    shard_bytes: int = 1 << 20,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never span documents. Adds `n_bytes` (the original size),
    `n_removed`, `spans` (the maximal removed ranges) and `kept_bytes`, and replaces `text` with the complete characters
    in `kept_bytes`.

    Null or empty text counts as zero bytes and is unchanged. Rows that share an id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Text is never truncated, other columns pass through, and
    empty input gives empty output. `shard_bytes` and `block_bytes` bound the work per task and don't affect the result.
    """
    shared_passages = find_shared_passages(
        documents.filter("doc_id is not null"), window, block_bytes
    )
    passages, metrics = materialize_with_metrics(
        shared_passages, size=F.sum(F.length("data"))
    )
    sharded, num_slots = _assign_shards(
        passages,
        compute_partition_count(metrics["size"], shard_bytes),
        shard_bytes // 2,
    )
    reports = stored(
        sharded.groupBy("shard").applyInArrow(
            lambda table: _search(table, window, num_slots), _SHARD_REPORT_SCHEMA
        )
    )

    sorted_runs = (
        reports.filter("run is not null").select("slot", "shard", "run").groupBy("slot")
    )
    duplicate_groups = sorted_runs.applyInArrow(
        lambda table: _merge_shards(table, window), "shard long, groups binary"
    )
    survivors = (
        reports.filter("survivors is not null")
        .select("shard", "survivors")
        .groupBy("shard")
    )
    cross_shard_spans = survivors.cogroup(
        duplicate_groups.groupBy("shard")
    ).applyInArrow(
        lambda left, right: _cross_shard_duplicate_spans(left, right, window),
        _SPAN_SCHEMA,
    )

    duplicate_spans = (
        reports.filter("start is not null")
        .select(*cross_shard_spans.columns)
        .union(cross_shard_spans)
    )
    spans = duplicate_spans.groupBy(*KEY_COLUMNS).agg(
        merge_spans(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return join_findings(documents, spans, _result_columns)


def _assign_shards(
    passages: DataFrame, num_shards: int, part_bytes: int
) -> tuple[DataFrame, int]:
    """Assign each passage a `shard`, salting sources larger than `part_bytes` and flagging them as `is_spread`.

    Also returns the total number of parts across the salted sources (at least 1).
    """
    part_counts = passages.groupBy("source").agg(
        F.ceil(F.sum(F.length("data")) / part_bytes).alias("parts")
    )
    skewed_sources, metrics = materialize_with_metrics(
        part_counts.filter("parts > 1"), parts=F.sum("parts")
    )
    salt = F.pmod(F.xxhash64(*KEY_COLUMNS, "start"), "parts")
    shard = F.pmod(F.xxhash64("source", salt), F.lit(num_shards))
    is_spread = F.col("parts").isNotNull()
    columns = [
        *KEY_COLUMNS,
        "start",
        "data",
        shard.alias("shard"),
        is_spread.alias("is_spread"),
    ]
    return (
        passages.join(skewed_sources, "source", "left").select(*columns),
        metrics["parts"] or 1,
    )


def _search(passages: pa.Table, window: int, num_slots: int) -> pa.Table:
    """Return one shard's duplicate spans and, for salted sources, its survivors and their sorted windows."""
    passages = passages.sort_by(
        [(name, "ascending") for name in [*KEY_COLUMNS, "start"]]
    )
    data, offsets = unpack_binary(passages["data"])
    suffix_array = build_suffix_array(data, depth=window)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, window) < window)

    passage_ids = segment_ids(np.diff(offsets))
    full_window_idx = np.flatnonzero(
        (np.arange(window, len(data) + window) <= offsets[1:][passage_ids])[
            suffix_array
        ]
    )
    suffix_array = suffix_array[full_window_idx]
    group_ids = group_ids[full_window_idx]
    doc_ids, (group_starts, group_sizes) = passages["doc_id"].to_numpy()[
        passage_ids[suffix_array]
    ], runs(group_ids)
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), group_sizes
    )

    def locate_in_documents(positions: np.ndarray) -> dict[str, np.ndarray]:
        columns = {
            name: passages[name].to_numpy()[passage_ids[positions]]
            for name in [*KEY_COLUMNS, "start"]
        }
        return columns | {
            "start": columns["start"] + positions - offsets[passage_ids[positions]]
        }

    duplicate_positions = np.sort(suffix_array[is_duplicate])
    run_starts, run_lengths = runs(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    spans = locate_in_documents(duplicate_positions[run_starts])
    report = [pa.table(spans | {"end": spans["start"] + run_lengths + window - 1})]

    survivor_idx = np.flatnonzero(
        ~is_duplicate & passages["is_spread"].to_numpy()[passage_ids[suffix_array]]
    )
    if len(survivor_idx):
        survivors = np.rec.fromarrays(
            [
                group_ids[survivor_idx],
                *locate_in_documents(suffix_array[survivor_idx]).values(),
            ],
            dtype=_SURVIVOR_DTYPE,
        )
        distinct_idx = survivor_idx[is_run_start(group_ids[survivor_idx])]
        report.append(
            pa.table(
                {
                    "survivors": pack_binary(
                        survivors, lengths_to_offsets([len(survivors)])
                    )
                }
            )
        )
        report.append(
            _build_sorted_runs(
                data,
                suffix_array[distinct_idx],
                group_ids[distinct_idx],
                doc_ids[distinct_idx],
                window,
                num_slots,
            )
        )
    return with_sender_column(passages, "shard", _build_shard_report(report))


def _build_shard_report(tables: list[pa.Table]) -> pa.Table:
    optional_columns = pa.schema(
        {"slot": pa.int64(), "run": pa.binary(), "survivors": pa.binary()}
    ).empty_table()
    return pa.concat_tables(
        [*tables, optional_columns], promote_options="default"
    ).combine_chunks()


def _run_entry_dtype(window: int) -> np.dtype:
    return np.dtype(
        [("window", f"S{window}"), ("group", np.int32), ("doc_id", np.int64)]
    )


def _build_sorted_runs(
    data: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
    num_slots: int,
) -> pa.Table:
    """Hash-partition sorted windows into slots, preserving the sort order within each slot."""
    windows = (
        np.lib.stride_tricks.sliding_window_view(data, window)[starts]
        .view(f"S{window}")
        .ravel()
    )
    data_u64 = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, window - 8, 8), window - 8]:
        hashes = mix64(hashes + data_u64[starts + offset])
    slot_ids = hash_to_slot(hashes, num_slots)
    slot_order = np.argsort(slot_ids, kind="stable")
    return bundle_by_slot(
        slot_ids[slot_order],
        run=np.rec.fromarrays(
            [windows, group_ids, doc_ids], dtype=_run_entry_dtype(window)
        )[slot_order],
    )


def _merge_shards(sorted_runs: pa.Table, window: int) -> pa.Table:
    """Merge one slot's sorted runs pairwise and return, per shard, the window groups found in an earlier document."""
    entries, offsets = unpack_binary(sorted_runs["run"], _run_entry_dtype(window))
    windows = np.ascontiguousarray(entries["window"])
    pending = np.split(np.arange(len(entries)), offsets[1:-1])
    while len(pending) > 1:
        unpaired = [pending.pop()] if len(pending) % 2 else []
        pairs = zip(pending[::2], pending[1::2], strict=True)
        pending = [
            *(
                np.insert(left, windows[left].searchsorted(windows[right]), right)
                for left, right in pairs
            ),
            *unpaired,
        ]

    (order,) = pending
    doc_ids, (group_starts, group_sizes) = entries["doc_id"][order], runs(
        windows[order]
    )
    duplicate_idx = np.sort(
        order[
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
        ]
    )
    return pa.table(
        {
            "shard": sorted_runs["shard"],
            "groups": pack_binary(
                entries["group"][duplicate_idx], duplicate_idx.searchsorted(offsets)
            ),
        }
    )


def _cross_shard_duplicate_spans(
    shard_survivors: pa.Table, duplicate_groups: pa.Table, window: int
) -> pa.Table:
    """Return the spans of a shard's survivors that the cross-shard merge identified as duplicates."""
    survivors, _ = unpack_binary(shard_survivors["survivors"], _SURVIVOR_DTYPE)
    duplicates = survivors[
        np.isin(
            survivors["group"], unpack_binary(duplicate_groups["groups"], np.int32)[0]
        )
    ]
    duplicates = duplicates[
        np.lexsort((duplicates["start"], duplicates["text_hash"], duplicates["doc_id"]))
    ]
    is_span_start = is_run_start(duplicates[KEY_COLUMNS]) | is_run_start(
        duplicates["start"] - np.arange(len(duplicates))
    )
    ends = duplicates["start"][np.roll(is_span_start, -1)] + window
    return pa.table(
        {name: duplicates[name][is_span_start] for name in [*KEY_COLUMNS, "start"]}
        | {"end": ends}
    )


def _result_columns(found: Column) -> dict[str, Column]:
    spans = F.coalesce(found.spans, F.array().cast(SPANS_TYPE))
    text = F.coalesce("text", F.lit(""))
    return {
        "text": remove_spans(
            F.col("text"), _expand_to_utf8_boundaries(text.cast("binary"), spans)
        ),
        "n_bytes": F.octet_length(text).cast("long"),
        "n_removed": covered_length(spans),
        "spans": spans,
        "kept_bytes": remove_spans(text, spans).cast("binary"),
    }


def _expand_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand `spans` to UTF-8 character boundaries by skipping continuation bytes (0x80 to 0xBF)."""

    def expand_spans(data: Column) -> Column:
        def find_boundary(position: Column, step: int) -> Column:
            candidates = F.array(*(position + step * distance for distance in range(4)))
            boundaries = F.filter(
                candidates,
                lambda offset: ~F.substring(data, offset + 1, 1).between(
                    b"\x80", b"\xbf"
                )
                | (offset <= 0),
            )
            return F.coalesce(F.get(boundaries, 0), position)

        return F.transform(
            spans,
            lambda span: F.struct(
                find_boundary(span.start, -1).alias("start"),
                find_boundary(span.end, 1).alias("end"),
            ),
        )

    return merge_spans(let(data, expand_spans))
