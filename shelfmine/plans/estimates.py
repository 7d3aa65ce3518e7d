"""Approximate statistics for profiling a corpus before the exact tables are built."""

from pyspark.sql import DataFrame, SparkSession

from shelfmine import corpora
from shelfmine.operators.lines import join_book_metadata
from shelfmine.operators.ngrams import joined_ngram, tokenize_ngrams
from shelfmine.operators.sketches import (
    approx_count_quantiles,
    estimate_vocabulary_sizes,
    find_frequent_items,
)
from shelfmine.sources.library import BookIds, Library

MIN_BIGRAM_SUPPORT = 1 / 5000
CUTOFF_PERMILLES = (500, 900, 990, 999)


def approx_vocabulary_sizes(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Estimate the number of distinct words and bigrams per language. Unknown languages form one group."""
    library = Library(spark, input_dir, book_ids)
    languages = library.table("book_catalog").select("book_id", "language")
    return estimate_vocabulary_sizes(
        join_book_metadata(library.downloads(), languages, "left"), ["language"]
    )


def approx_frequent_bigrams(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Find bigrams with a support of at least 1 in 5000, without counting every distinct bigram."""
    library = Library(spark, input_dir, book_ids)
    bigrams = corpora.kept_phrases(
        library, tokenize_ngrams(corpora.get_all_lines(library), 2), 2
    )
    return find_frequent_items(
        bigrams.select(joined_ngram(2).alias("bigram")), "bigram", MIN_BIGRAM_SUPPORT
    )


def approx_count_cutoffs(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Estimate quantiles of the per-book word counts, for use instead of hand-picked chart thresholds."""
    library = Library(spark, input_dir, book_ids)
    return approx_count_quantiles(
        corpora.count_content_words(
            library, corpora.get_all_lines(library), ["book_id"]
        ),
        CUTOFF_PERMILLES,
    )
