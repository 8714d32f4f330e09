"""Vectorized byte, token and n-gram operations on batches of texts stored as flat arrays."""

from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""

# Lookup tables from byte value to byte class. A token is a run of bytes of the same class; class 0 is a delimiter.
WORD_BYTE_CLASSES = np.array([byte not in WHITE_SPACE for byte in range(256)], np.uint8)
WORD_PUNCT_BYTE_CLASSES = WORD_BYTE_CLASSES + np.array(
    [byte in _PUNCTUATION for byte in range(256)], np.uint8
)

# 2 ** 64 divided by the golden ratio.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """One sequence per text, stored contiguously: text ``i`` maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: Any
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-text sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Return ``sizes[i]`` consecutive indices starting at each ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def window_starts(sequences: RaggedArray, width: int) -> RaggedArray:
    """Return the start index of every sliding window of ``width`` values that fits within a single text."""
    return ragged_ranges(
        sequences.offsets[:-1], np.maximum(sequences.sizes - width + 1, 0)
    )


def add_boundary_markers(
    sequences: RaggedArray, start_marker: int, num_start_markers: int, end_marker: int
) -> RaggedArray:
    """Prepend ``num_start_markers`` start markers and append one end marker to each sequence."""
    indices = np.arange(len(sequences.offsets))
    terminated = np.insert(sequences.values, sequences.offsets[1:], end_marker)
    values = np.insert(
        terminated,
        np.repeat((sequences.offsets + indices)[:-1], num_start_markers),
        start_marker,
    )
    return RaggedArray(values, sequences.offsets + indices * (num_start_markers + 1))


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_ngrams(data: RaggedArray, width: int) -> RaggedArray:
    """Pack each n-gram of ``width`` bytes (at most 8) into an integer in big-endian order."""
    starts = window_starts(data, width)
    padded = np.concatenate([data.values, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data.values), ">u8", padded, strides=(1,))
    return RaggedArray(
        (windows >> np.uint64(64 - 8 * width))[starts.values], starts.offsets
    )


def cut(data: RaggedArray, byte_classes: np.ndarray) -> RaggedArray:
    """Split texts into runs of bytes of the same class, returned as Arrow binaries. Class 0 bytes are dropped."""
    is_run_start = np.ones(len(byte_classes) + 1, bool)
    is_run_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_run_start[data.offsets] = True
    is_run_start = is_run_start[:-1]
    in_token = byte_classes != 0
    token_bytes = data.values[in_token]
    token_offsets = np.append(np.flatnonzero(is_run_start[in_token]), len(token_bytes))
    buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(token_offsets) - 1, buffers)
    return RaggedArray(
        tokens, np.searchsorted(np.flatnonzero(is_run_start & in_token), data.offsets)
    )


def distinct(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode tokens, returning the unique values as ``bytes`` and each token's index into them."""
    encoded = tokens.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def hash_tokens(tokens: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def tokenize_and_hash(texts: pa.Array, byte_class_table: np.ndarray) -> RaggedArray:
    """Tokenize each text and return a 64-bit hash per token."""
    data = utf8_bytes(texts)
    tokens = cut(data, byte_class_table.take(data.values))
    vocabulary, token_indices = distinct(tokens.values)
    return RaggedArray(hash_tokens(vocabulary)[token_indices], tokens.offsets)


def buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit keys to ``2 ** bits`` buckets using Fibonacci hashing."""
    return (
        (keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER) >> np.uint64(64 - bits)
    ).view(np.int64)
