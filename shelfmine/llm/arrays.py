"""NumPy and Arrow helpers for tasks that process batches of texts.

A ragged array is stored as flat ``values`` plus ``offsets``: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

BLOCK_BYTES = 1 << 20

# Any large odd number works as the base of a polynomial hash modulo 2^64. This is 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths``, with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the row offsets of a list array, relative to its flattened values."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode ragged numeric rows as raw bytes. Spark copies bytes directly but converts lists element by element."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Decode the rows produced by `to_binary_array` into a single flat array."""
    return np.frombuffer(b"".join(binary_array.to_numpy(zero_copy_only=False)), dtype)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers, about three times as fast as NumPy's.

    Each value's high bits are packed together with its index, so a plain sort does nearly all of the work.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values.astype(np.uint64) >> dropped_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, in ascending value order, and each element's code in that list."""
    order = stable_argsort(values)
    sorted_values = values[order]
    is_first = np.ones(len(values), bool)
    codes = np.empty(len(values), np.int64)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to at most ``limit``, excluding each slice's last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``max_bytes``, so task memory does not depend on batch size."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + HASH_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, as_bytes), np.uint64, len(strings))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: ``codes`` index ``vocabulary``, ``bounds`` are the row offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(tokens.flatten())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), get_list_offsets(tokens)
        ).spelled(encoded.dictionary)

    def spelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced entry for entry, dropping words that become empty."""
        empty_idx = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        return Words(
            vocabulary,
            np.delete(self.codes, empty_idx),
            self.bounds - np.searchsorted(empty_idx, self.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word. Hashes are consistent across tasks."""
        return hash_strings(self.vocabulary)[self.codes]
