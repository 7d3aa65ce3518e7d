"""Search, frequency and co-occurrence analysis for the study's keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora, study
from shelfmine.operators.chapters import HEADING_PATTERN
from shelfmine.operators.lines import deduplicate_lines
from shelfmine.operators.ranking import top_n_with_ties
from shelfmine.operators.search import (
    count_companions,
    keyword_rates,
    named_searches,
    search_chapters,
    search_lines,
    with_context,
)
from shelfmine.operators.tokens import remove_stop_words
from shelfmine.sources.library import BookIds, Library

TOP_COOCCURRING_WORDS = 20


def quote_search(
    spark: SparkSession,
    input_dir: str,
    searches: tuple[str, ...] = study.KEYWORDS,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return the chapter lines that match each regular expression, including matches within longer words."""
    library = Library(spark, input_dir, book_ids)
    matches = search_chapters(
        library.downloads(), {pattern: [pattern] for pattern in searches}, heading
    )
    return matches.select(
        F.col("search").alias("pattern"), "book_id", "line_no", "chapter", "text"
    )


def quote_search_all(
    spark: SparkSession,
    input_dir: str,
    searches: tuple[str, ...] = study.PAIRED_SEARCHES,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return the chapter lines that match every pattern in a search, with the previous and next lines."""
    library = Library(spark, input_dir, book_ids, heading)
    matches = search_lines(
        with_context(corpora.chapters(library)), named_searches(searches)
    )
    return matches.select(
        "search", "book_id", "line_no", "chapter", "text", "text_before", "text_after"
    )


def keyword_rates_by_book(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Return each keyword's count and rate per 10,000 words for each book."""
    library = Library(spark, input_dir, book_ids)
    return keyword_rates(corpora.get_all_lines(library), study.KEYWORDS)


def keyword_companion_words(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Return the 20 content words that most often co-occur in a line with each keyword, including ties."""
    library = Library(spark, input_dir, book_ids)
    candidate_lines = library.downloads().filter(
        F.lower("text").rlike("|".join(study.KEYWORDS))
    )
    counts = count_companions(deduplicate_lines(candidate_lines), study.KEYWORDS)
    filtered_counts = remove_stop_words(
        counts, library.stop_words(), study.ARCHAIC_PRONOUNS
    )
    return top_n_with_ties(
        filtered_counts, "n", TOP_COOCCURRING_WORDS, by=["keyword"]
    ).drop("place")
