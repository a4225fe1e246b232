"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from payoutlake.llm.arrays import sliding_uint64, is_run_start


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the suffix array of non-negative `symbols`. With `depth`, only that many leading symbols need be sorted.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same prefix so far form a group, ranked by its first
    position in the suffix array. Each pass sorts a group's suffixes by the rank of the suffix that follows their shared
    prefix, which doubles the sorted prefix length. Singleton groups are skipped in later passes.
    """
    size = len(symbols)
    keys, prefix_length = _pack_leading_symbols(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    output_idx = suffixes = np.arange(size)
    while len(suffixes):
        keys, suffixes = _sort_keys_with_positions(keys, suffixes, size.bit_length())
        suffix_array[output_idx] = suffixes
        if prefix_length >= (depth or size):
            break
        is_group_start = is_run_start(keys)
        group_ranks = np.maximum.accumulate(output_idx * is_group_start) + 1
        ranks[suffixes] = group_ranks
        unsorted_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        output_idx = output_idx[unsorted_idx]
        suffixes = suffixes[unsorted_idx]
        keys = group_ranks[unsorted_idx] * (size + 1) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `suffix_array`, capped at `limit` bytes.

    As in Kasai's algorithm, lengths are computed in text order, where each follows from its neighbour's: if a suffix
    and its predecessor are still adjacent after dropping their shared first byte, their LCP is one more than that of
    the shorter pair. Bytes are compared only where this recurrence doesn't apply.
    """
    size = len(data)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[:-1] = (np.diff(predecessor) == 1) & (
        data == data.take(predecessor, mode="clip")
    )[:-1]
    irreducible_idx = np.flatnonzero(~is_reducible)
    match_ends = irreducible_idx + _match_lengths(
        data, irreducible_idx, predecessor[irreducible_idx], limit
    )
    lengths = np.repeat(match_ends, np.diff(irreducible_idx, prepend=-1)) - np.arange(
        size
    )
    return np.minimum(lengths, limit)[suffix_array]


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into a sort key, leaving room for its position.

    Returns the keys and the number of symbols per key.
    """
    size = len(symbols)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    symbols_per_key = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, symbols_per_key))
    keys = np.zeros(size, np.int64)
    for offset in range(symbols_per_key):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    return keys, symbols_per_key


def _sort_keys_with_positions(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    # Sorting packed integers is several times faster than an argsort.
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def _match_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    data_u64 = sliding_uint64(data).copy()
    lengths = np.zeros(len(left_starts), np.int64)
    active_idx = np.arange(len(left_starts))
    for offset in range(0, limit, 8):
        diff_bits = data_u64.take(
            left_starts[active_idx] + offset, mode="clip"
        ) ^ data_u64.take(right_starts[active_idx] + offset, mode="clip")
        lengths[active_idx] = (
            np.bitwise_count((diff_bits - 1) & ~diff_bits) // np.int64(8) + offset
        )
        active_idx = active_idx[diff_bits == 0]
    return np.minimum(lengths, len(data) - np.maximum(left_starts, right_starts))
