"""Quality filtering based on repetition coverage: the fraction of a text inside duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfmine.llm.arrays import (
    HASH_BASE,
    Words,
    lengths_to_offsets,
    get_list_offsets,
    offsets_to_row_indices,
    splitmix64,
    iter_text_blocks,
)
from shelfmine.llm.rows import wrap_input_row, unwrap_input_row

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Maximum fraction of characters in duplicate n-grams, keyed by n, as published for the Gopher corpus (Rae et al. 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter. Limits are inclusive."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and pass/fail flags, computed over each full text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (characters matching `SYMBOL_PATTERN`).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``dup_line_coverage`` is their fraction of the
      characters in non-blank lines.
    - ``n_repeat_words``: words in three-word windows that occur at least twice, including the first occurrence.
    - ``dup_<n>gram_coverage``: the fraction of ``word_chars`` in n-grams that duplicate an earlier one.
    - ``base_failed``: the text has too few words, or too many in repeated windows.
    - ``kept``: ``base_failed`` is false and no coverage limit is exceeded.

    Rows are evaluated independently, without a shuffle, so duplicate rows get identical results, IDs are ignored and
    empty input gives empty output. A null text is treated as empty, so all its metrics are zero. Existing columns with
    these names are overwritten.
    """
    with_metrics = wrap_input_row(docs, measures=_quality_metrics(rules)).select(
        "row", "measures.*"
    )
    return unwrap_input_row(with_metrics, with_metrics.columns[1:])


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `measure_quality` flags as ``kept``, unchanged."""
    return docs.where(_quality_metrics(rules)["kept"])


def measure_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    """Compute the `measure_quality` columns for a block of texts."""
    words = Words.of(texts)
    doc_indices = offsets_to_row_indices(words.bounds)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    symbol_offsets = lengths_to_offsets(
        pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()[
            words.codes
        ]
    )
    n_words = np.diff(words.bounds)
    word_chars = np.diff(char_offsets[words.bounds])
    n_dup_lines, line_coverage = _measure_repeated_lines(texts)

    coverage = {"dup_line_coverage": line_coverage}
    is_repetitive = line_coverage > rules.max_line_coverage
    for n, starts, dup_starts in _find_repeated_ngrams(
        words, doc_indices, max([REPEAT_WINDOW, *rules.max_ngram_coverage])
    ):
        if n == REPEAT_WINDOW:
            n_repeat_words = _totals(
                doc_indices[starts],
                _non_overlapping_ends(starts, n) - starts,
                len(texts),
            )
        if n in rules.max_ngram_coverage:
            dup_chars = (
                char_offsets[_non_overlapping_ends(dup_starts, n)]
                - char_offsets[dup_starts]
            )
            ngram_coverage = _totals(
                doc_indices[dup_starts], dup_chars, len(texts)
            ) / np.maximum(word_chars, 1)
            coverage[f"dup_{n}gram_coverage"] = ngram_coverage
            is_repetitive |= ngram_coverage > rules.max_ngram_coverage[n]

    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_percent * n_words
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(symbol_offsets[words.bounds]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_repetitive,
    }
    return pa.record_batch(metrics | coverage).to_struct_array()


def _quality_metrics(rules: QualityRules) -> Column:
    @F.arrow_udf(from_arrow_type(measure_texts(pa.array([""]), rules).type))
    def quality_measures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [measure_texts(texts[block], rules) for block in iter_text_blocks(texts)]
        )

    return quality_measures(F.col("text").cast("string"))


def _find_repeated_ngrams(
    words: Words, doc_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start positions of n-grams repeated within a text, with and without first occurrences.

    Each n-gram's rolling hash extends that of its first n - 1 words and is seeded with a hash of the text's row index.
    An n-gram can only repeat if its prefix does, so pruning makes the longer n-grams very cheap.
    """
    word_hashes = splitmix64(np.arange(len(words.vocabulary)))[words.codes]
    starts = np.arange(len(doc_indices))
    hashes = splitmix64(~np.arange(len(words.bounds)))[doc_indices]
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= words.bounds[doc_indices[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        first_starts = np.full(len(counts), len(doc_indices))
        np.minimum.at(first_starts, ngram_ids, starts)
        yield n, starts, starts[starts > first_starts[ngram_ids]]


def _measure_repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    doc_indices = offsets_to_row_indices(get_list_offsets(line_lists))
    chars = pc.if_else(pc.ascii_is_space(lines), 0, pc.utf8_length(lines)).to_numpy()
    _, first_indices = np.unique(
        doc_indices * len(lines) + pc.dictionary_encode(lines).indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = chars > 0
    is_duplicate[first_indices] = False
    coverage = _totals(doc_indices, chars * is_duplicate, len(texts)) / np.maximum(
        _totals(doc_indices, chars, len(texts)), 1
    )
    return _totals(doc_indices, is_duplicate, len(texts)), coverage


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return each n-gram's end position, clipped to the start of the next so that overlaps are counted once."""
    return np.minimum(starts + n, np.append(starts[1:], starts[-1:] + n))


def _totals(doc_indices: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
    return np.bincount(doc_indices, values, n_docs).astype(np.int64)
