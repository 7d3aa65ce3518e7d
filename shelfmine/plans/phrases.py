"""Bigram and trigram analysis. These plans include front matter as well as chapters."""

from pyspark.sql import DataFrame, SparkSession

from shelfmine import corpora
from shelfmine.operators.ngrams import (
    collocations,
    count_ngrams,
    count_running_bigrams,
    joined_ngram,
    list_ngrams,
)
from shelfmine.sources.library import BookIds, Library


def line_ngrams(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Return the bigrams and trigrams of each line, both as a joined string and as separate word columns."""
    library = Library(spark, input_dir, book_ids)
    return list_ngrams(corpora.get_all_lines(library), sizes=[2, 3])


def raw_bigram_counts(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Count all bigrams, including those that contain stop words."""
    library = Library(spark, input_dir, book_ids)
    counts = count_ngrams(corpora.get_all_lines(library), 2)
    return counts.select(joined_ngram(2).alias("bigram"), "n")


def bigram_counts(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Count the bigrams that contain no stop words."""
    library = Library(spark, input_dir, book_ids)
    return corpora.phrases(library, 2)


def trigram_counts(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Count the trigrams that contain no stop words."""
    library = Library(spark, input_dir, book_ids)
    return corpora.phrases(library, 3)


def cross_line_bigram_counts(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Count bigrams over each book's continuous text, including those that span a line break."""
    library = Library(spark, input_dir, book_ids)
    return corpora.kept_phrases(library, count_running_bigrams(library.downloads()), 2)


def bigram_collocations(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Score recurring bigrams by lift: the observed count over the count expected from their word frequencies."""
    library = Library(spark, input_dir, book_ids)
    return collocations(corpora.phrases(library, 2))
