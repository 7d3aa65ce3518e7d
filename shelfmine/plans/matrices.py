"""Topic model inputs: vocabularies, sparse count matrices and preprocessed corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora, study
from shelfmine.operators.chapters import CHAPTER_KEY, HEADING_PATTERN
from shelfmine.operators.columns import unite_columns
from shelfmine.operators.corpus import prepare_corpus, preprocess_text
from shelfmine.operators.matrix import (
    count_stems,
    build_document_term_matrix,
    build_document_vectors,
    prune_vocabulary,
    build_stem_matrix,
)
from shelfmine.sources.library import BookIds, Library
from shelfmine.sources.results import new_run

MIN_CHAPTERS_PER_TERM = 2
MAX_PRUNED_TERMS = 5000


def chapter_term_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return the non-zero entries of the chapter-term count matrix. Writes ``vocabulary`` and ``vectors``."""
    library = Library(spark, input_dir, book_ids, heading)
    matrix = build_document_term_matrix(corpora.count_terms_by_chapter(library))
    with new_run(spark, output_dir) as results:
        results.write_all(
            vocabulary=matrix.vocabulary, vectors=build_document_vectors(matrix)
        )
    return matrix.cells.select("document", "term", "term_id", "n")


def title_term_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one sparse vector per reading-list title, as ``<term id>:<count> ...``. Writes ``vocabulary``."""
    matrix = build_document_term_matrix(
        corpora.count_terms_by_title(Library(spark, input_dir))
    )
    with new_run(spark, output_dir) as results:
        results.write("vocabulary", matrix.vocabulary)
    formatted_cells = F.zip_with(
        "term_ids", "counts", lambda term_id, n: F.concat_ws(":", term_id, n)
    )
    return build_document_vectors(matrix).select(
        F.col("document").alias("title"),
        "vocabulary_size",
        F.size("term_ids").alias("terms"),
        "words",
        F.array_join(formatted_cells, " ").alias("cells"),
    )


def pruned_vocabulary(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return the most frequent terms that occur in multiple chapters, capped in size to suit downstream tools."""
    library = Library(spark, input_dir, book_ids, heading)
    counts = corpora.chapter_words(library, CHAPTER_KEY).withColumnRenamed(
        "word", "term"
    )
    vocabulary = prune_vocabulary(counts, MIN_CHAPTERS_PER_TERM, MAX_PRUNED_TERMS)
    return vocabulary.select(
        "term", "term_id", "n", F.col("documents").alias("chapters")
    )


def word_stem_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the sparse word-stem count matrix for the books on the reading list."""
    return build_stem_matrix(corpora.listed_words(Library(spark, input_dir)))


def chapter_word_stem_matrix(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Build the sparse word-stem count matrix for the chapters."""
    library = Library(spark, input_dir, book_ids, heading)
    return build_stem_matrix(corpora.chapter_words(library))


def file_word_stem_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the sparse word-stem count matrix for the raw files."""
    return build_stem_matrix(corpora.file_words(Library(spark, input_dir)))


def stemmed_chapter_matrix(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Build the chapter-stem count matrix, including each stem's most frequent word to make topics readable."""
    library = Library(spark, input_dir, book_ids, heading)
    counts = corpora.chapter_words(library, CHAPTER_KEY)
    return count_stems(unite_columns(counts, "document", CHAPTER_KEY))


def cleaned_web_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert HTML pages to lowercase terms, removing tags, punctuation, stop words, digits and short words."""
    library = Library(spark, input_dir)
    pages = library.texts("pages").withColumnRenamed("html", "text")
    cleaned_pages = preprocess_text(
        pages, "page_id", library.stop_words(study.CLEANING_STOP_LIST)
    )
    return cleaned_pages.select(
        "page_id",
        F.array_join("terms", " ").alias("cleaned"),
        F.size("terms").cast("long").alias("terms"),
    )


def prepared_line_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Build a corpus with one numbered document per cleaned chapter line.

    Writes ``documents``, ``vocabulary`` and ``metadata``.
    """
    library = Library(spark, input_dir, book_ids, heading)
    counts = corpora.count_cleaned_terms(library, corpora.chapters(library))
    with new_run(spark, output_dir) as results:
        output_tables = results.write_all(
            **prepare_corpus(counts, corpora.LINE_KEY)._asdict()
        )
    return output_tables["documents"].select(
        "book_id", "line_no", "term", "chapter", "doc_no", "term_id", "n"
    )


def prepared_stemmed_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a corpus with one document per cleaned and stemmed raw file.

    Writes ``documents``, ``vocabulary`` and ``metadata``.
    """
    library = Library(spark, input_dir)
    counts = corpora.count_cleaned_terms(
        library, library.texts("book_files"), stem=True
    )
    with new_run(spark, output_dir) as results:
        output_tables = results.write_all(
            **prepare_corpus(counts, ["doc_id"])._asdict()
        )
    return output_tables["documents"].select("doc_id", "term", "term_id", "n")
