"""Measure how well zstandard dictionaries compress each window of a text.

On raw text, coincidental matches of a few bytes affect a window's compressed length more than an
informative word does. Each word is therefore encoded as eight-byte hash codes for its stems and
for the full word, so that the compressor can only match whole codes.
"""

from collections.abc import Callable

import numpy as np
import xxhash
import zstandard

from stayledger.llm.texts import split_words

CODE_BYTES = 8

_STEM_BYTES = (4, 7)
# zstandard stores a window uncompressed unless it shrinks, and skips matching in its last bytes.
_PADDING = bytes(32)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that distinct values do not share byte sequences."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_codes(text: bytes) -> np.ndarray:
    """Return one row per lowercased word: its stem codes followed by its full-word code."""
    words = split_words(text.decode(errors="replace").lower().encode())
    prefixes = np.array(words, f"S{CODE_BYTES}").view("<u8")
    stem_codes = [
        _splitmix64_mix(prefixes << 8 * (CODE_BYTES - size) | size)
        for size in _STEM_BYTES
    ]
    full_word_codes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    return np.column_stack([*stem_codes, full_word_codes]).view(np.int64)


def codes_in_context(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes, each with a hash of the words around its first occurrence."""
    codes = word_codes(text)
    padded_codes = np.pad(codes[:, -1], 1)
    context_hashes = (padded_codes[:-2] * 31 + padded_codes[2:]).astype(np.int32)
    distinct_codes, first_indices = np.unique(codes, return_index=True)
    return distinct_codes, context_hashes[first_indices // codes.shape[1]]


def windows(text: bytes, window_words: int) -> list[bytes]:
    """Encode `text` and split it into windows of `window_words` words, padded for compression."""
    codes = word_codes(text)
    encoded = codes.tobytes()
    size = window_words * codes.shape[1] * CODE_BYTES
    return [
        encoded[start : start + size] + _PADDING
        for start in range(0, len(encoded), size)
    ]


def make_compressed_length_fn(dictionary: bytes) -> Callable[[list[bytes]], np.ndarray]:
    """Return a function that computes each window's compressed length using `dictionary`."""
    # Faster strategies miss codes due to hash collisions, and miss different ones per dictionary.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=5,
        window_log=20,
        hash_log=20,
        chain_log=20,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        b"\1" * CODE_BYTES + dictionary + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return lambda chunks: np.fromiter(
        map(len, map(compress, chunks)), np.int64, len(chunks)
    )
