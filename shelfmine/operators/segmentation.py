"""Dictionary-based word segmentation for Chinese, Japanese, Thai and other languages written without spaces."""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.words import (
    UNSPACED_CHARACTER,
    unicode_words,
    unspaced_lookahead,
)
from shelfmine.operators.skew import join_word_list
from shelfmine.operators.tokens import tokenize_words
from shelfmine.workspace import stage

# Cost of a single out-of-vocabulary letter or katakana run.
UNKNOWN_COST = 255


def tokenize_by_dictionary(
    lines: DataFrame,
    dictionary: DataFrame,
    key_cols: Sequence[str] = ("book_id", "line_no"),
    unknown_cost: int = UNKNOWN_COST,
) -> DataFrame:
    """Apply `tokenize_words` with Unicode word boundaries and minimum-cost segmentation of unspaced runs.

    ``dictionary`` has columns ``word, cost`` and can be any size. Duplicate words use their lowest cost. A word may mix
    ideographs, kana, Thai, Lao, Khmer and Burmese; entries with other characters or a null cost are ignored. A letter
    is never split from its combining marks, and katakana runs are never split. Cost ties are broken in favor of the
    longer first word.

    ``key_cols`` must be non-null and uniquely identify a line. Dictionary matches at each position are found with a
    join, and only lines with a match go through the Python UDF. Null and empty lines produce no rows.
    """
    valid_entries = dictionary.filter(
        F.col("word").rlike(rf"\A{UNSPACED_CHARACTER}++\z") & F.isnotnull("cost")
    )
    entries = valid_entries.groupBy("word").agg(F.min("cost").alias("cost"))
    max_word_length = entries.agg(F.max(F.length("word"))).first()[0] or 1

    # Look ahead one character past the longest entry, so a segment truncated by the limit cannot match.
    lookaheads = F.posexplode(unspaced_lookahead("text", max_word_length + 1)).alias(
        "pos", "ahead"
    )
    runs = (
        lines.filter(F.col("text").rlike(UNSPACED_CHARACTER))
        .select(*key_cols, lookaheads)
        .filter("ahead <> ''")
    )
    split_runs = runs.withColumn("pieces", unicode_words("ahead"))
    prefixes = split_runs.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.size("pieces")))
    )
    word = F.array_join(F.slice("pieces", 1, F.col("size")), "").alias("word")
    matches = join_word_list(prefixes.select(*key_cols, "pos", "size", word), entries)
    line_matches = stage(
        matches.groupBy(*key_cols).agg(
            F.collect_list(F.array("pos", "size", "cost")).alias("_choices")
        )
    )

    @F.arrow_udf("array<string>")
    def segment_lines(segment_batch: pa.Array, match_batch: pa.Array) -> pa.Array:
        segmentations = (
            min_cost_segmentation(segments.as_py(), candidates.as_py(), unknown_cost)
            for segments, candidates in zip(segment_batch, match_batch)
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    unmatched_tokens = tokenize_words(
        lines.join(line_matches, list(key_cols), "left_anti"), unicode_words
    )
    matched_tokens = tokenize_words(
        lines.join(line_matches, list(key_cols)),
        lambda text: segment_lines(unicode_words(text), "_choices"),
    )
    return unmatched_tokens.union(matched_tokens.drop("_choices"))


def min_cost_segmentation(
    segments: list[str], matches: list[list[int]], unknown_cost: int
) -> list[str]:
    """Merge adjacent ``segments`` into the word sequence with the lowest total cost, using dynamic programming.

    Each match is the ``[position, segment count, cost]`` of a dictionary word.
    """
    costs = defaultdict(lambda: {1: unknown_cost})
    for position, size, cost in matches:
        costs[position][size] = cost

    suffix_costs = [0] * (len(segments) + 1)
    best_sizes = [1] * len(segments)
    for position in reversed(range(len(segments))):
        total_costs = {
            size: cost + suffix_costs[position + size]
            for size, cost in costs[position].items()
        }
        best_sizes[position] = min(
            total_costs, key=lambda size: (total_costs[size], -size)
        )
        suffix_costs[position] = total_costs[best_sizes[position]]

    words, position = [], 0
    while position < len(segments):
        words.append("".join(segments[position : position + best_sizes[position]]))
        position += best_sizes[position]
    return words
