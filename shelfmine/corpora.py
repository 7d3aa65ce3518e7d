"""The corpora used by the study, with its word filters applied.

There are three: the *chapters* of all downloaded books, the *listed* books on the reading list, and the raw
*files*. Analyses and jobs build on these shared views so that their counts are consistent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine import study
from shelfmine.functions.cleaning import Cleaning
from shelfmine.operators.catalog import select_works
from shelfmine.operators.chapters import CHAPTER_KEY, segment_chapters
from shelfmine.operators.columns import unite_columns
from shelfmine.operators.corpus import count_terms
from shelfmine.operators.frequency import count_words, sum_counts
from shelfmine.operators.lines import BLOCK_KEY, join_book_metadata, deduplicate_lines
from shelfmine.operators.ngrams import count_ngrams, filter_ngrams
from shelfmine.operators.sentiment import word_labels
from shelfmine.operators.skew import repartition_by_size
from shelfmine.operators.tokens import remove_stop_words
from shelfmine.sources.library import Library
from shelfmine.workspace import materialize_and_clean_shuffle

LINE_KEY = ["book_id", "line_no"]


def get_all_lines(library: Library) -> DataFrame:
    """Return all lines, deduplicated, including front matter."""
    return deduplicate_lines(library.downloads())


def chapters(library: Library) -> DataFrame:
    """Return the lines that belong to a chapter."""
    return segment_chapters(library.downloads(), library.heading)


def get_selected_lines(
    library: Library, titles_df: DataFrame | None = None
) -> DataFrame:
    """Return the lines, with ``title``, of the works in ``titles_df`` (default: the reading list)."""
    works_df = select_works(
        library.table("book_catalog"),
        library.table("reading_list") if titles_df is None else titles_df,
    )
    return join_book_metadata(library.downloads(), works_df.select("book_id", "title"))


def count_content_words(
    library: Library,
    texts_df: DataFrame,
    by: Sequence[str] = (),
    custom: Sequence[str] = (),
) -> DataFrame:
    """Return word counts as ``*by, word, n``, excluding standard, ``custom`` and user-defined stop words."""
    custom = [*custom, *(word.lower() for word in library.own.words)]
    if library.own.per_book is None:
        return remove_stop_words(
            count_words(texts_df, by), library.stop_words(), custom
        )
    book_counts_df = remove_stop_words(
        count_words(texts_df, sorted({"book_id", *by})), library.stop_words(), custom
    )
    filtered_df = book_counts_df.join(
        library.spark.read.parquet(library.own.per_book),
        ["book_id", "word"],
        "left_anti",
    )
    return sum_counts(filtered_df, *by, "word")


def chapter_words(library: Library, by: Sequence[str] = ()) -> DataFrame:
    """Count content words in the chapters, excluding archaic pronouns."""
    return count_content_words(library, chapters(library), by, study.ARCHAIC_PRONOUNS)


def listed_words(library: Library, by: Sequence[str] = ()) -> DataFrame:
    """Count content words in the books on the reading list."""
    return count_content_words(library, get_selected_lines(library), by)


def file_words(
    library: Library, by: Sequence[str] = (), custom: Sequence[str] = ()
) -> DataFrame:
    """Count content words in the full raw files, including licence text and reissues."""
    return count_content_words(library, library.texts("book_files"), by, custom)


def to_document_term_counts(
    counts_df: DataFrame, key_columns: Sequence[str], term_column: str = "word"
) -> DataFrame:
    """Convert counts to the ``document, term, n`` schema that matrices and models take as input."""
    return unite_columns(counts_df, "document", key_columns).select(
        "document", F.col(term_column).alias("term"), "n"
    )


def count_terms_by_chapter(library: Library) -> DataFrame:
    """Return materialized term counts with one document per chapter, named ``<book_id>_<chapter>``."""
    return materialize_and_clean_shuffle(
        to_document_term_counts(chapter_words(library, CHAPTER_KEY), CHAPTER_KEY)
    )


def count_terms_by_title(library: Library) -> DataFrame:
    """Return materialized term counts with one document per listed title. Books that share a title are combined."""
    return materialize_and_clean_shuffle(
        to_document_term_counts(listed_words(library, ["title"]), ["title"])
    )


def count_terms_by_file(library: Library) -> DataFrame:
    """Return materialized term counts with one document per raw file."""
    return materialize_and_clean_shuffle(
        to_document_term_counts(file_words(library, ["doc_id"]), ["doc_id"])
    )


def count_cleaned_terms(
    library: Library, texts_df: DataFrame, stem: bool = False
) -> DataFrame:
    """Return materialized term counts per row of ``texts_df``, cleaned for the correlated topic model."""
    key_columns = (
        BLOCK_KEY if "block" in texts_df.columns else texts_df.drop("text").columns
    )
    counts_df = count_terms(
        repartition_by_size(texts_df, key_columns),
        library.stop_words(study.CLEANING_STOP_LIST),
        Cleaning(stem=stem),
    )
    return materialize_and_clean_shuffle(counts_df.drop("block"))


def kept_phrases(library: Library, ngrams_df: DataFrame, size: int) -> DataFrame:
    """Filter out n-grams that contain a stop word or match the study's phrase exclusions."""
    return filter_ngrams(ngrams_df, size, library.stop_words(), study.PHRASE_EXCLUSIONS)


def phrases(
    library: Library,
    size: int,
    by: Sequence[str] = (),
    lines_df: DataFrame | None = None,
) -> DataFrame:
    """Count the n-grams in ``lines_df`` (default: `get_all_lines`), filtered by `kept_phrases`."""
    return kept_phrases(
        library,
        count_ngrams(
            get_all_lines(library) if lines_df is None else lines_df, size, by
        ),
        size,
    )


def get_emotion_labels(
    library: Library, lexicon_df: DataFrame | None = None
) -> DataFrame:
    """Return the word labels of a lexicon (default: the library's emotion lexicon).

    Removing stop words from the lexicon avoids an extra join on the tokens.
    """
    labels_df = word_labels(
        library.table("emotion_lexicon") if lexicon_df is None else lexicon_df
    )
    return remove_stop_words(labels_df, library.stop_words())
