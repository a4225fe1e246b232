"""Canonical Huffman coding of token ids, in independently decodable blocks."""

import numpy as np

from payoutlake.llm.arrays import lengths_to_offsets, concat_ranges, runs

# Token ids per block within a document. A block's checkpoint is its starting bit offset.
BLOCK_TOKENS = 256

# A codeword plus up to seven preceding bits in its first byte must fit in 32 bits.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not len(used_ids) <= 1 << max_bits <= 1 << MAX_CODE_BITS:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS}, and enough for {len(used_ids)} distinct ids"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = np.zeros(0, np.int64)
    leaves_by_level = []
    for _ in range(max_bits):
        weights = np.concatenate(
            [counts[ids_by_frequency], weights[:-1:2] + weights[1::2]]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaves_by_level.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaves_by_level):
        num_leaves = is_leaf[:num_selected].sum()
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths, with codewords ordered by length and then id."""

    def __init__(self, lengths: np.ndarray):
        used_ids = np.flatnonzero(lengths)
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        # Each codeword covers every full-width bit pattern that has it as a prefix.
        self._patterns = 1 << (self._width - lengths[self._in_order].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._in_order] = lengths_to_offsets(self._patterns)[
            :-1
        ].astype(np.uint64) << (64 - self._width)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents and return their bytes, byte offsets and document-relative checkpoints."""
        lengths = self._lengths[ids]
        doc_bits = np.add.reduceat(lengths, offsets[:-1], dtype=np.int64)
        lengths[offsets[1:] - 1] += (-doc_bits % 8).astype(np.uint8)
        positions = lengths_to_offsets(lengths)

        # Pack each codeword into the 32-bit word where it starts, carrying overflow bits into the next word.
        shifted = self._left_aligned[ids] >> (positions[:-1] & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(shifted, runs(positions[:-1] >> 5)[0])
        words = (np.pad(packed >> 32, (0, 1)) | np.pad(packed, (1, 0))).astype(">u4")

        num_blocks = block_counts(np.diff(offsets))
        doc_starts = np.repeat(offsets[:-1], num_blocks)
        checkpoints = (
            positions[doc_starts + BLOCK_TOKENS * concat_ranges(0, num_blocks)]
            - positions[doc_starts]
        )
        return words.view(np.uint8), positions[offsets] // 8, checkpoints

    def decode(
        self, data: np.ndarray, positions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode `counts` ids from each of the bit `positions` in `data`, in lockstep using a lookup table."""
        id_table = np.repeat(self._in_order, self._patterns)
        length_table = self._lengths[id_table]
        lookahead = np.ndarray(
            len(data), ">u4", np.pad(data, (0, 4)), strides=(1,)
        ).astype(np.uint32)

        longest_first = np.argsort(-counts, kind="stable")
        offsets = lengths_to_offsets(counts)
        positions = positions[longest_first]
        output_offsets = offsets[longest_first]
        counts = counts[longest_first]
        ids = np.empty(offsets[-1], np.uint32)
        for step, num_active in enumerate(
            np.searchsorted(-counts, -np.arange(counts.max(initial=0)))
        ):
            cursors = positions[:num_active]
            patterns = lookahead[cursors >> 3] >> (32 - self._width - (cursors & 7)) & (
                (1 << self._width) - 1
            )
            ids[output_offsets[:num_active] + step] = id_table[patterns]
            cursors += length_table[patterns]
        return ids


def block_counts(token_counts: np.ndarray) -> np.ndarray:
    """Return the number of blocks in each document, given its token count."""
    return -(-token_counts // BLOCK_TOKENS)
