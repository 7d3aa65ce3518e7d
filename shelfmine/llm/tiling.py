"""Greedy string tiling with running Karp-Rabin hashes (Wise 1993), on sequences of word hashes."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from shelfmine.llm.arrays import HASH_BASE, lengths_to_offsets

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous span of words common to two sequences."""

    item_start: int
    doc_start: int
    length: int


class _MarkedSequence:
    """A word sequence that tracks marked (tiled) positions and uses prefix sums to hash any window in constant time."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        weighted = words * np.cumprod(np.full(len(words), HASH_BASE))
        self._prefix = np.append(np.uint64(0), np.cumsum(weighted))
        self._unshift = np.cumprod(np.full(len(words), _INVERSE_BASE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of ``length`` words."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._prefix[starts + length] - self._prefix[starts])
            * self._unshift[starts],
        )


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common spans of unmarked words until no match of ``min_match`` words remains.

    Tiles never overlap and may occur in any order. Ties in length are broken by the earliest start in the item, then
    by the earliest start in the document.
    """
    item = _MarkedSequence(item_words)
    doc = _MarkedSequence(doc_words)

    def has_no_match(length: int) -> bool:
        return not np.isin(item.windows(length)[1], doc.windows(length)[1]).any()

    tiles: list[Tile] = []
    lengths = range(min_match, min(len(item_words), len(doc_words)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        tiles += _mark_tiles(item, doc, lengths[-1])
        lengths = lengths[:-1]
    return tiles


def _mark_tiles(item: _MarkedSequence, doc: _MarkedSequence, length: int) -> list[Tile]:
    """Mark and return tiles for matching windows of ``length`` words, comparing words to rule out hash collisions."""
    item_starts, item_hashes = item.windows(length)
    doc_starts, doc_hashes = doc.windows(length)
    has_match = np.isin(item_hashes, doc_hashes)
    tiles = []
    for item_start, item_hash in zip(
        item_starts[has_match].tolist(), item_hashes[has_match]
    ):
        item_span = slice(item_start, item_start + length)
        if item.marked[item_span].any():
            continue
        for doc_start in doc_starts[doc_hashes == item_hash]:
            if np.array_equal(
                item.words[item_span], doc.words[doc_start : doc_start + length]
            ):
                item.marked[item_span] = doc.marked[doc_start : doc_start + length] = (
                    True
                )
                tiles.append(Tile(item_start, int(doc_start), length))
                non_overlapping = np.abs(doc_starts - doc_start) >= length
                doc_starts = doc_starts[non_overlapping]
                doc_hashes = doc_hashes[non_overlapping]
                break
    return tiles
