"""Encode texts as token IDs using a tokenizer from the `tokenizers` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from payoutlake.llm.arrays import (
    chain,
    mix64,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
)
from payoutlake.llm.words import SPLIT_ON_WHITESPACE, Words, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token IDs are serialised as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 18
_CACHE_BITS = 21
_CACHED_IDS = 8_000_000

# Latin, Greek and Cyrillic letters, which normalise independently of adjacent characters.
_LETTERS = [chr(code_point) for code_point in range(0x530) if chr(code_point).isalpha()]

_LOWER_CASE_BIT = 0x20
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_TWO_BYTE_LETTER = np.zeros((256, 256), bool)
_IS_TWO_BYTE_LETTER[
    *zip(*(letter.encode() for letter in _LETTERS if not letter.isascii()), strict=True)
] = True
_PROBE_TEXT = " It's  One\ttext, said ÉMILE: olé, 42 times?!\r\n\nover; and over... Yes! Why? So. "

# Concatenated token IDs for a batch of texts, and the token count per text.
_Encoded = tuple[np.ndarray, np.ndarray]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Tokenizer for Spark tasks. The driver reads and broadcasts its definition; each Python worker loads it once."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = np.min_scalar_type(self.id_count - 1)
        self._end_id = end_id
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and their offsets, appending `end_id` to each text. Nulls count as empty."""
        state = self._per_worker.value
        if "tokenizer" not in state:
            state["tokenizer"] = _select_encoder(state["definition"], self.id_type)
        parts = [
            state["tokenizer"](chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)
        ]
        terminated_ids = [
            np.insert(ids, np.cumsum(counts), self._end_id) for ids, counts in parts
        ]
        offsets = lengths_to_offsets(
            np.concatenate([counts for _, counts in parts]) + 1
        )
        return np.concatenate(terminated_ids, dtype=self.id_type), offsets


def _select_encoder(
    definition: str, id_type: np.dtype
) -> Callable[[pa.Array], _Encoded]:
    """Return a cached per-word encoder if it matches the tokenizer on a probe text, otherwise a full-text encoder.

    The two match when the tokenizer is case-insensitive, drops whitespace and splits letters from punctuation.
    """
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: pa.Array) -> _Encoded:
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return _flatten_token_ids(_ids_of(tokenizer, decoded))

    encode_cached = _WordCache(tokenizer, id_type).encode
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe = pa.array(
        [
            " ".join(
                [
                    _PROBE_TEXT,
                    *(
                        f"{token.content} {token.content.swapcase()}"
                        for token in added_tokens
                    ),
                ]
            )
        ]
    )
    return (
        encode_cached
        if np.array_equal(encode_cached(probe)[0], encode_uncached(probe)[0])
        else encode_uncached
    )


class _WordCache:
    """Direct-mapped cache of tokenized words. Each slot stores a word's bytes and the range of its IDs in a pool."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            1 << _CACHE_BITS,
            [("head", "u8"), ("tail", "u8"), ("start", "i4"), ("count", "i4")],
        )
        self._pool = np.zeros(_CACHED_IDS, id_type)
        self._used = 0
        self._spellings = _spellings(tokenizer)

    def encode(self, texts: pa.Array) -> _Encoded:
        if self._used >= _CACHED_IDS:
            self._slots[:], self._used = 0, 0
        words = _pretokenize(texts)
        heads, tails = words.sixteen_bytes()
        slots = (mix64(chain(tails, heads)) >> 64 - _CACHE_BITS).view(np.int64)
        entries = self._slots.take(slots)
        is_cacheable = words.lengths <= 16

        misses = np.flatnonzero(
            (entries["head"] != heads) | (entries["tail"] != tails) | ~is_cacheable
        )
        entries[misses] = np.rec.fromarrays(
            [heads[misses], tails[misses], *self._pooled(words.texts(misses))]
        )
        cacheable_misses = misses[is_cacheable[misses]]
        self._slots[slots[cacheable_misses]] = entries[cacheable_misses]
        ids = self._pool.take(concat_ranges(entries["start"], entries["count"]))
        return ids, np.diff(lengths_to_offsets(entries["count"])[words.offsets])

    def _pooled(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Append the token IDs of `words` to the pool and return each word's start offset and token count."""
        unique_words = set(words)
        alpha_words = list(
            filter(set(map(chr, self._spellings)).issuperset, unique_words)
        )
        other_words = list(unique_words.difference(alpha_words))
        # Pass alphabetic words directly to the model. Normalising and pre-tokenizing them would dominate the runtime.
        tokenize = self._tokenizer.model.tokenize
        alpha_ids = [
            [token.id for token in tokenize(word.translate(self._spellings))]
            for word in alpha_words
        ]
        ids, counts = _flatten_token_ids(
            alpha_ids + _ids_of(self._tokenizer, other_words)
        )

        starts = self._used + lengths_to_offsets(counts)
        if starts[-1] > len(self._pool):
            self._pool = np.resize(self._pool, starts[-1])
        self._pool[self._used : starts[-1]], self._used = ids, starts[-1]
        word_to_index = {
            word: index for index, word in enumerate(alpha_words + other_words)
        }
        indices = np.fromiter(map(word_to_index.get, words), np.int64)
        return starts[indices], counts[indices]


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalised form within a word, skipping letters that split the word."""
    normalised_letters = {}
    for letter in _LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else []:
        match tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{letter}a")
        ):
            case [(word, _)] if word[0] == word[-1] == "a":
                normalised_letters[ord(letter)] = word[1:-1]
    return normalised_letters


def _pretokenize(texts: pa.Array) -> Words:
    """Split into words, detach a trailing punctuation mark after a letter, and lowercase words of only ASCII letters."""
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    is_letter = (words.data | _LOWER_CASE_BIT) - ord("a") < 26
    last_pos = words.starts + words.lengths - 1
    follows_letter = (
        is_letter[last_pos - 1]
        | _IS_TWO_BYTE_LETTER[words.data[last_pos - 2], words.data[last_pos - 1]]
    )
    has_trailing_punct = _IS_PUNCTUATION[words.data[last_pos]] & follows_letter
    split_indices = np.flatnonzero(has_trailing_punct)
    starts = np.insert(words.starts, split_indices + 1, last_pos[split_indices])
    lengths = np.insert(words.lengths - has_trailing_punct, split_indices + 1, 1)

    is_ascii_alpha = np.ones(len(starts), bool)
    is_ascii_alpha[
        starts.searchsorted(
            np.flatnonzero(~is_letter & (words.data != ord(" "))), "right"
        )
        - 1
    ] = False
    data = words.data | _LOWER_CASE_BIT
    preserved_pos = concat_ranges(starts[~is_ascii_alpha], lengths[~is_ascii_alpha])
    data[preserved_pos] = words.data[preserved_pos]
    return Words(
        data,
        starts,
        lengths,
        words.offsets + split_indices.searchsorted(words.offsets),
        words.origins,
    )


def _ids_of(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _flatten_token_ids(parts: list[list[int]]) -> _Encoded:
    return np.array(
        [token_id for part in parts for token_id in part], ID_TYPE
    ), np.fromiter(map(len, parts), np.int64)
