"""Lexicon-based emotion and polarity analysis of the books' content words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora, study
from shelfmine.operators.chapters import HEADING_PATTERN
from shelfmine.operators.charts import add_factor_levels
from shelfmine.operators.frequency import count_words, with_proportions
from shelfmine.operators.lines import join_book_metadata
from shelfmine.operators.ranking import top_n_with_ties
from shelfmine.operators.sentiment import (
    count_negations,
    emotion_profile,
    sentiment_arc,
    sentiment_counts,
    tag_sentiment,
)
from shelfmine.operators.tokens import remove_stop_words, tokenize_words
from shelfmine.sources.library import BookIds, Library
from shelfmine.workspace import materialize

TOP_WORDS_PER_LABEL = 10


def sentiment_tokens(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return one row per chapter token and matching sentiment label."""
    library = Library(spark, input_dir, book_ids, heading)
    tagged_tokens = tag_sentiment(
        tokenize_words(corpora.chapters(library)), corpora.get_emotion_labels(library)
    )
    return tagged_tokens.select(
        "book_id", "line_no", "pos", "sentiment", "chapter", "word"
    )


def sentiment_bar_table(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Count each sentiment label in the chapters and add its axis position for a bar chart."""
    library = Library(spark, input_dir, book_ids, heading)
    counts = sentiment_counts(
        corpora.chapters(library), corpora.get_emotion_labels(library)
    )
    return add_factor_levels(counts, "sentiment", "n")


def chapter_sentiment_arc(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return positive and negative word counts per chapter, with each book's cumulative net sentiment."""
    library = Library(spark, input_dir, book_ids, heading)
    return sentiment_arc(corpora.chapters(library), corpora.get_emotion_labels(library))


def sentiment_top_words(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return the 10 most frequent words per label, including ties, with their share of the label's total."""
    library = Library(spark, input_dir, book_ids, heading)
    tagged_counts = materialize(
        tag_sentiment(
            count_words(corpora.chapters(library)), corpora.get_emotion_labels(library)
        )
    )
    top_words = top_n_with_ties(
        tagged_counts, "n", TOP_WORDS_PER_LABEL, by=["sentiment"]
    )
    shares = with_proportions(top_words, ["sentiment"], of=tagged_counts)
    return shares.select("sentiment", "word", "n", F.col("proportion").alias("share"))


def negated_sentiment_words(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Count positive and negative words that directly follow a negator, to measure the bias from ignoring negation."""
    library = Library(spark, input_dir, book_ids, heading)
    counts = count_negations(
        corpora.chapters(library), corpora.get_emotion_labels(library), study.NEGATORS
    )
    return counts.filter(F.col("negated") > 0)


def author_emotion_profile(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Compute the rate of each emotion in each author's English books. Unknown authors form one group."""
    library = Library(spark, input_dir, book_ids)
    english_books = (
        library.table("book_catalog")
        .filter(F.col("language") == "en")
        .select("book_id", "author_id")
    )
    tokens = remove_stop_words(
        tokenize_words(join_book_metadata(library.downloads(), english_books)),
        library.stop_words(),
    )
    return emotion_profile(tokens, corpora.get_emotion_labels(library), by="author_id")
