"""Vectorised word splitting for batches of texts, without allocating a Python object per word."""

from collections.abc import Container
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payoutlake.llm.arrays import (
    chain,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: Container[int]) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256))


# Translation tables that map every separator to a space. The last two also lowercase ASCII letters.
SPLIT_ON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")
LOWERCASE_SPLIT_ON_WHITESPACE = SPLIT_ON_WHITESPACE.lower()
LOWERCASE_SPLIT_ON_PUNCTUATION = _build_translation_table(
    [byte for byte in range(128) if not chr(byte).isalnum()]
).lower()


class Words(NamedTuple):
    """Words from a batch of texts, stored as slices of `data`. Text i starts at byte `origins[i]` and word `offsets[i]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        encoded = pack_binary(
            self.data[self.data != _SPACE], lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def texts(self, indices: np.ndarray) -> list[str]:
        """Decode the words at `indices` to strings."""
        with_spaces = self.data[
            concat_ranges(self.starts[indices], self.lengths[indices] + 1)
        ]
        with_spaces[np.cumsum(self.lengths[indices] + 1) - 1] = _SPACE
        return with_spaces.tobytes().decode(errors="replace").split(" ")[:-1]

    def sixteen_bytes(self) -> list[np.ndarray]:
        """Return two uint64 values per word that uniquely identify words of up to 16 bytes. The first is never 0."""
        windows = sliding_uint64(np.pad(self.data ^ _SPACE, (0, 8)))
        return [
            windows[self.starts + offset]
            & _LOW_BYTE_MASKS.take(self.lengths - offset, mode="clip")
            for offset in (0, 8)
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        windows = sliding_uint64(self.data)
        heads = windows[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        hashes = mix64(chain(heads, self.lengths.view(np.uint64)))

        long_idx = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, counts)
        byte_pos = 8 * concat_ranges(1, counts)
        tails = windows[self.starts[word_idx] + byte_pos] & _LOW_BYTE_MASKS.take(
            self.lengths[word_idx] - byte_pos, mode="clip"
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chain(tails, (-byte_pos).view(np.uint64))),
            lengths_to_offsets(counts)[:-1],
        )
        return hashes

    def prefixes(self, min_bytes: int, max_bytes: int) -> "Words":
        """Expand each word into its proper prefixes of length `min_bytes` to `max_bytes`, followed by the word itself."""
        counts = np.clip(self.lengths - min_bytes, 0, max_bytes - min_bytes + 1) + 1
        offsets = lengths_to_offsets(counts)
        lengths = concat_ranges(min_bytes, counts)
        lengths[offsets[1:] - 1] = self.lengths
        return self._replace(
            starts=np.repeat(self.starts, counts),
            lengths=lengths,
            offsets=offsets[self.offsets],
        )


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Split `texts` into words using one of this module's translation tables. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
    )
    in_word = data != _SPACE
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    ends = np.flatnonzero(in_word[1:] < in_word[:-1]) + 1
    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
    )
    return Words(
        data, starts, ends - starts, np.searchsorted(starts, text_starts), text_starts
    )
