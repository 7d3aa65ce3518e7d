"""Word cloud and bar chart data for the study's three corpora: chapters, reading list books and raw files."""

from pyspark.sql import DataFrame, SparkSession

from shelfmine import corpora, study
from shelfmine.operators.chapters import HEADING_PATTERN
from shelfmine.operators.charts import (
    build_bar_chart_table,
    add_word_colours,
    top_bars_per_panel,
    top_shares,
)
from shelfmine.operators.frequency import with_proportions
from shelfmine.sources.library import BookIds, Library, CustomStopWords
from shelfmine.workspace import materialize


def word_bar_table(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
    threshold: int = study.CHAPTER_BAR_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return bar chart data for frequent words in the chapters, in axis order."""
    library = Library(spark, input_dir, book_ids, heading, own=own)
    return build_bar_chart_table(corpora.chapter_words(library), "word", threshold)


def title_word_bar_table(
    spark: SparkSession,
    input_dir: str,
    threshold: int = study.TITLE_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return bar chart data for frequent words in the reading list books, in axis order."""
    return build_bar_chart_table(
        corpora.listed_words(Library(spark, input_dir, own=own)), "word", threshold
    )


def file_word_bar_table(
    spark: SparkSession,
    input_dir: str,
    threshold: int = study.FILE_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return bar chart data for frequent words in the raw files, in axis order."""
    counts = corpora.file_words(
        Library(spark, input_dir, own=own), custom=study.FILE_NOISE_WORDS
    )
    return build_bar_chart_table(counts, "word", threshold)


def chapter_word_cloud_table(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
    threshold: int = study.CHAPTER_CLOUD_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return word cloud data for the chapters: each word with its count and color."""
    library = Library(spark, input_dir, book_ids, heading, own=own)
    return add_word_colours(corpora.chapter_words(library), threshold)


def word_cloud_table(
    spark: SparkSession,
    input_dir: str,
    threshold: int = study.TITLE_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return word cloud data for the reading list books: each word with its count and color."""
    return add_word_colours(
        corpora.listed_words(Library(spark, input_dir, own=own)), threshold
    )


def file_word_cloud_table(
    spark: SparkSession,
    input_dir: str,
    threshold: int = study.FILE_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return word cloud data for the raw files: each word with its count and color."""
    counts = corpora.file_words(
        Library(spark, input_dir, own=own), custom=study.FILE_NOISE_WORDS
    )
    return add_word_colours(counts, threshold)


def top_words_per_book(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    top_words: int = study.TOP_WORDS,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return one chart panel per book: its ``top_words`` most frequent words, including ties, and their proportions."""
    library = Library(spark, input_dir, book_ids, own=own)
    counts = materialize(
        corpora.count_content_words(
            library, corpora.get_all_lines(library), ["book_id"]
        )
    )
    top_counts = top_bars_per_panel(counts, "word", "n", top_words, panel=["book_id"])
    return with_proportions(top_counts, ["book_id"], of=counts).select(
        "book_id", "word", "n", "proportion", "level"
    )


def top_title_word_shares(
    spark: SparkSession,
    input_dir: str,
    top_words: int = study.TOP_WORDS,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return the reading list comparison chart: the top ``top_words`` (title, word) pairs by share, including ties."""
    return top_shares(
        materialize(
            corpora.listed_words(Library(spark, input_dir, own=own), ["title"])
        ),
        top_words,
    )


def top_file_word_shares(
    spark: SparkSession,
    input_dir: str,
    top_words: int = study.TOP_WORDS,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Return the raw file comparison chart: the top ``top_words`` (file, word) pairs by share, including ties."""
    counts = corpora.file_words(
        Library(spark, input_dir, own=own), ["doc_id"], study.FILE_NOISE_WORDS
    )
    return top_shares(materialize(counts), top_words)
