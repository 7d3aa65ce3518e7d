"""Lossless compression of expected topic counts.

Spark's codecs cannot compress these doubles, whose six low-order bytes are effectively random. However, the two
high-order bytes are similar across values, and each row sums to an integer number of occurrences, so its largest value
can be predicted almost exactly from the others.
"""

import numpy as np
import pyarrow as pa

# Bias that keeps small positive and negative prediction errors within the lowest byte.
_ERROR_OFFSET = 128
# Rows are deduplicated only if at most this fraction of them is distinct.
_MAX_DISTINCT_SHARE = 0.8


def pack_counts(counts: np.ndarray) -> list[np.ndarray]:
    """Encode any matrix as arrays that `unpack_counts` restores exactly.

    Only float64 matrices are compressed. The first array always has one row per input row.
    """
    if counts.dtype != np.float64 or not counts.size:
        return [counts]
    row_indices = np.arange(len(counts))
    max_indices = counts.argmax(axis=1)
    totals = np.rint(counts.sum(axis=1))
    remaining = counts.copy()
    remaining[row_indices, max_indices] = counts[:, -1]
    errors = (
        counts[row_indices, max_indices].view(np.int64)
        - _residual_bits(totals, remaining)
        + _ERROR_OFFSET
    )
    byte_fields = _as_32bit_halves(remaining)
    return [
        byte_fields["noise"].copy(),
        *map(
            _compress_byte_planes,
            (byte_fields["head"], max_indices.astype(np.int32), totals, errors),
        ),
    ]


def unpack_counts(low_bytes: np.ndarray, *compressed: np.ndarray) -> np.ndarray:
    """Restore the matrix encoded by `pack_counts`."""
    if not compressed:
        return low_bytes
    (high_bytes, *row_metadata), row_indices = compressed, np.arange(len(low_bytes))
    max_indices, totals, errors = map(
        _decompress_byte_planes,
        row_metadata,
        [len(row_indices)] * 3,
        (np.int32, np.float64, np.int64),
    )
    counts = np.empty((len(row_indices), low_bytes.shape[1] + 1))
    byte_fields = _as_32bit_halves(counts)
    byte_fields["noise"], byte_fields["head"] = low_bytes, _decompress_byte_planes(
        high_bytes, low_bytes.size, np.uint16
    ).reshape(low_bytes.shape)
    max_values = (_residual_bits(totals, counts) + errors - _ERROR_OFFSET).view(
        np.float64
    )
    counts[:, -1] = counts[row_indices, max_indices]
    counts[row_indices, max_indices] = max_values
    return counts


def pack_repeated_rows(rows: np.ndarray) -> list[np.ndarray]:
    """Dictionary-encode a float64 matrix as its distinct rows and each row's index into them.

    Return only the original array if there are few duplicates. Rare terms from the same document have identical rows,
    but these are too far apart for Spark's codecs to detect.
    """
    if (
        rows.dtype != np.float64
        or rows.ndim != 2
        or not rows.size
        or not rows.flags.c_contiguous
    ):
        return [rows]
    bits = rows.view(np.uint64)
    odd_multipliers = (
        np.random.default_rng(0).integers(2**63, size=rows.shape[1]) * 2 + 1
    )
    # Mix the high bits into the low ones: integer-valued doubles differ only in high bits, which would be lost to overflow.
    hashes = (bits ^ bits >> 32) @ odd_multipliers.view(np.uint64)
    _, unique_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    if len(unique_indices) > _MAX_DISTINCT_SHARE * len(rows) or not np.array_equal(
        bits[unique_indices[inverse_indices]], bits
    ):
        return [rows]
    return [
        rows[unique_indices],
        inverse_indices.astype(np.min_scalar_type(len(unique_indices))),
    ]


def unpack_array(*arrays: np.ndarray) -> np.ndarray:
    """Restore the array encoded by `pack_repeated_rows` or `pack_counts`."""
    return (
        arrays[0].take(arrays[1], axis=0)
        if len(arrays) == 2
        else unpack_counts(*arrays)
    )


def delta_encode(numbers: np.ndarray) -> np.ndarray:
    """Delta-encode and compress ascending integers."""
    return _compress_byte_planes(np.diff(numbers.astype(np.int64), prepend=0))


def delta_decode(packed: np.ndarray, count: int) -> np.ndarray:
    """Restore the ``count`` integers encoded by `delta_encode`."""
    return np.cumsum(_decompress_byte_planes(packed, count, np.int64))


def _as_32bit_halves(counts: np.ndarray) -> np.ndarray:
    """Return a view of all but the last column, splitting each double into six low bytes and two high bytes."""
    return counts.view([("noise", "V6"), ("head", np.uint16)])[:, :-1]


def _residual_bits(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bit pattern of ``totals`` minus the sum of all but the last column.

    The summation order is fixed so that rounding is the same on every machine.
    """
    return (totals - sum(counts.T[:-1])).view(np.int64)


def _compress_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Group the bytes of ``numbers`` by position (byte shuffle) and compress each plane separately with zstd."""
    planes = numbers.flatten().view(np.uint8).reshape(-1, numbers.itemsize).T
    return np.frombuffer(
        b"".join(
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
        ),
        np.uint8,
    )


def _decompress_byte_planes(packed: np.ndarray, count: int, kind: type) -> np.ndarray:
    itemsize = np.dtype(kind).itemsize
    planes = np.frombuffer(
        pa.decompress(packed, count * itemsize, "zstd"), np.uint8
    ).reshape(itemsize, count)
    return np.column_stack(planes).ravel().view(kind)
