"""Order MinHash document fingerprints, which track edit distance (Marçais, DeBlasio, Pandey and Kingsford 2019).

Each k-mer of a text is tagged with its occurrence number, so that repeats count. Each of several hash functions selects
its few lowest-ranked tagged k-mers, which are sorted by position in the text and hashed as one tuple. Two texts match
on a tuple only if they contain those k-mers in the same order. Moving a passage therefore changes the fingerprint,
whereas a set-based MinHash would barely change.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
    stable_argsort,
    iter_text_blocks,
)
from shelfmine.llm.rows import wrap_input_row, unwrap_input_row

TUPLE_BYTES = 4
# Keep text blocks, and each batch of a text's k-mer ranks, small enough to fit in the CPU cache.
BLOCK_BYTES = 1 << 16
RANKS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SketchConfig:
    """A fingerprint has ``n_tuples`` tuples of ``tuple_size`` k-mers, each of ``kmer_chars`` code points.

    Fingerprints are only comparable if they were computed with the same settings.
    """

    kmer_chars: int = 8
    tuple_size: int = 2
    n_tuples: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_chars, self.tuple_size, self.n_tuples) < 1:
            raise ValueError(
                "A fingerprint needs at least one tuple of one k-mer of one character."
            )

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function. A k-mer's rank is this times the top 32 bits of its hash."""
        return _to_odd_uint32(splitmix64(np.arange(self.n_tuples)))


def add_fingerprints(
    docs: DataFrame, versions: Sequence[str] = (), config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Add the `fingerprint` of each row's ``text``, and compare it with other ``versions`` of that text.

    For a version such as ``edited``, reads ``edited_text`` and adds ``edited_fingerprint`` and its
    `fingerprint_similarity` as ``near_edited``. Requires no shuffle.

    Null texts are treated as empty. Texts are never truncated, and memory use is about 60 bytes per character of the
    longest one. Rows are processed independently, so ids, ties and duplicates have no effect. Empty input produces
    empty output. Existing columns with the output names are replaced, and all others are passed through.
    """
    fingerprints = {"fingerprint": fingerprint(F.col("text"), config)}
    fingerprints |= {
        f"{name}_fingerprint": fingerprint(F.col(f"{name}_text"), config)
        for name in versions
    }
    similarities = {
        f"near_{name}": fingerprint_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in versions
    }
    return unwrap_input_row(
        wrap_input_row(docs, **fingerprints).withColumns(similarities),
        [*fingerprints, *similarities],
    )


def fingerprint(text: Column, config: SketchConfig = SketchConfig()) -> Column:
    """Return a text's concatenated tuple hashes, `TUPLE_BYTES` bytes each. Equal texts have equal fingerprints.

    A k-mer starts at every character, and the last ones are padded with an end marker. A text with too few k-mers to
    fill a tuple uses all of them.
    """

    @F.arrow_udf("binary")
    def order_minhash(texts: pa.Array) -> pa.Array:
        blocks = [
            _compute_signatures(texts[block], config)
            for block in iter_text_blocks(texts, BLOCK_BYTES)
        ]
        return pa.array(
            [row.tobytes() for block in blocks for row in block], pa.binary()
        )

    return order_minhash(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints: 1 for equal texts, decreasing with edit distance."""

    def is_tuple_match(start: Column) -> Column:
        return F.substring(left, start, TUPLE_BYTES) == F.substring(
            right, start, TUPLE_BYTES
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(TUPLE_BYTES))
    return F.size(F.filter(starts, is_tuple_match)) * TUPLE_BYTES / F.length(left)


def _compute_signatures(texts: pa.Array, config: SketchConfig) -> np.ndarray:
    """Return one row of tuple hashes per text."""
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    kmers = _hash_kmer_occurrences(
        _hash_kmers(texts, offsets, config.kmer_chars), offsets_to_row_indices(offsets)
    )
    keys = _to_odd_uint32(kmers)
    multipliers = config.multipliers()
    # Slots that a short text cannot fill point to a zero sentinel after the last k-mer.
    selected_positions = np.full(
        (len(texts), config.n_tuples, config.tuple_size), len(kmers)
    )
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        count = min(config.tuple_size, end - start)
        selected_positions[row, :, :count] = start + _bottom_k_positions(
            keys[start:end], multipliers, count
        )
    ordered_kmers = np.append(kmers, np.uint64(0))[np.sort(selected_positions)]
    tuple_hashes = np.zeros(selected_positions.shape[:2], np.uint64)
    for slot in range(config.tuple_size):
        tuple_hashes = splitmix64(tuple_hashes ^ ordered_kmers[:, :, slot])
    return (tuple_hashes >> 32).astype(">u4")


def _hash_kmers(texts: pa.Array, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of the ``width`` code points at each position. Adding 1 reserves 0 as the end marker."""
    positions = np.arange(offsets[-1]) + offsets_to_row_indices(offsets) * width
    padded = np.zeros(offsets[-1] + len(texts) * width, np.uint64)
    padded[positions] = (
        np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4") + 1
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        hashes *= HASH_BASE
        hashes += padded[step : step + len(hashes)]
    return hashes[positions]


def _hash_kmer_occurrences(kmers: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with the number of its earlier occurrences in the same text."""
    hashes = splitmix64(kmers)
    order = stable_argsort(hashes)
    positions = np.arange(len(kmers))
    is_first = np.ones(len(kmers), bool)
    is_first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text_indices[order]) != 0)
    hashes[order] += (positions - np.maximum.accumulate(positions * is_first)).view(
        np.uint64
    )
    return splitmix64(hashes)


def _bottom_k_positions(
    keys: np.ndarray, multipliers: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of the ``k`` lowest-ranked keys for each hash function. Ties go to the earlier position."""
    positions = np.empty((len(multipliers), k), np.int64)
    batch_size = RANKS_PER_BATCH // (len(keys) + 1) + 1
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * keys
        for slot in range(k):
            positions[start : start + batch_size, slot] = min_positions = ranks.argmin(
                axis=1
            )
            ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
    return positions


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32) | 1
