"""Approximate aggregations using fixed-size sketches, for corpora whose exact count tables are too large to store."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.words import word_ngrams, words
from shelfmine.workspace import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
SKETCH_GROUPS = 512


def estimate_vocabulary_sizes(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``*by, words, distinct_words, distinct_bigrams``. ``words`` is exact; distinct counts are approximate."""
    padded = lines.select(
        *by, F.array_append(words("text"), F.lit(None).cast("string")).alias("words")
    )
    word_pairs = padded.select(*by, F.inline(word_ngrams("words", 2)))
    bigram = F.concat("word1", F.lit(" "), "word2")
    return word_pairs.groupBy(*by).agg(
        F.count("*").alias("words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word1", HLL_BITS)).alias(
            "distinct_words"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg(bigram, HLL_BITS)).alias(
            "distinct_bigrams"
        ),
    )


def find_frequent_items(df: DataFrame, item_col: str, support: float) -> DataFrame:
    """Return ``<item_col>, n, total`` for strings that make up at least a fraction ``support`` of the non-null values.

    Each task builds a sketch of about ``21 / support`` counters. Only the sketches are shuffled: they are merged into
    at most `SKETCH_GROUPS` groups, whose estimates are then summed. There are no false negatives, and the error in
    ``n`` is less than ``total * support / 4``. The result is empty if there are no non-null values.
    """
    # A sketch with m counters has an error of at most 2.625 / m of its total and reports all items above twice that.
    num_counters = F.lit(math.ceil(21 / support))
    values = (
        df.select(item_col)
        .dropna()
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
    )
    top_k = F.call_function(
        "approx_top_k", F.col(item_col), num_counters, num_counters
    ).alias("leaders")
    groups = materialize(
        values.groupBy("group").agg(top_k, F.count("*").alias("total"))
    )
    estimates = (
        groups.select(F.inline("leaders").alias(item_col, "n"))
        .groupBy(item_col)
        .agg(F.sum("n").alias("n"))
    )
    with_total = estimates.withColumn("total", groups.agg(F.sum("total")).scalar())
    return with_total.filter(F.col("n") >= F.col("total") * (support * 3 / 4))


def approx_count_quantiles(
    counts: DataFrame, permilles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return quantiles of ``n`` as ``permille, cutoff, pairs``, with a rank error of at most ``1 / accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    summary = counts.agg(
        F.percentile_approx("n", probabilities, accuracy).alias("cutoff"),
        F.count("*").alias("pairs"),
    )
    cutoffs = F.arrays_zip(F.lit(list(permilles)).alias("permille"), "cutoff")
    return summary.select(F.inline(cutoffs), "pairs")
