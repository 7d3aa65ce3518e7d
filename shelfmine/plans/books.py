"""Catalog selection, input audits and line-level views of book text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora
from shelfmine.operators.catalog import audit_titles, select_works
from shelfmine.operators.chapters import CHAPTER_KEY, HEADING_PATTERN
from shelfmine.operators.files import explode_lines, locate_markers
from shelfmine.operators.lines import join_book_metadata
from shelfmine.sources.library import BookIds, Library
from shelfmine.sources.results import new_run
from shelfmine.sources.text_folder import read_text_folder, write_text_folder


def catalog_selection(spark: SparkSession, input_dir: str) -> DataFrame:
    """The listed works that can be studied: English, public domain, with text, one edition of each."""
    library = Library(spark, input_dir)
    return select_works(library.table("book_catalog"), library.table("reading_list"))


def reading_list_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the catalog availability of each reading list title, flagging typos that would exclude a book."""
    library = Library(spark, input_dir)
    return audit_titles(library.table("reading_list"), library.table("book_catalog"))


def titled_lines(
    spark: SparkSession, input_dir: str, book_ids: BookIds = None
) -> DataFrame:
    """Join each line to its catalog title. Lines with null text or no title are dropped; empty lines are kept."""
    library = Library(spark, input_dir, book_ids)
    titles = library.table("book_catalog").select("book_id", "title").dropna()
    return join_book_metadata(
        library.downloads().filter(F.col("text").isNotNull()), titles
    )


def chapter_lines(
    spark: SparkSession,
    input_dir: str,
    book_ids: BookIds = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Return each book's lines from its first heading onward, with the chapter and its document name."""
    library = Library(spark, input_dir, book_ids, heading)
    lines = corpora.chapters(library)
    return lines.select(
        "book_id",
        "line_no",
        "chapter",
        F.concat_ws("_", *CHAPTER_KEY).alias("document"),
        "text",
    )


def file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the raw files into numbered lines, including blank lines."""
    return explode_lines(
        Library(spark, input_dir).table("book_files").drop("modified_at")
    )


def file_marker_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which license markers each raw file has. Without them, license text would leak into the word counts."""
    files = locate_markers(Library(spark, input_dir).table("book_files"))
    has_header = F.col("start_line").isNotNull()
    has_footer = F.col("end_line").isNotNull()
    status = (
        F.when(F.col("lines").isNull(), "empty")
        .when(has_header & has_footer, "complete")
        .when(has_footer, "no_header")
        .when(has_header, "no_footer")
        .otherwise("unmarked")
    )
    line_count = F.zeroifnull(F.array_size("lines")).cast("long")
    return files.select(
        "doc_id",
        line_count.alias("line_count"),
        "start_line",
        "end_line",
        status.alias("status"),
    )


def text_folder_read(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw files to a directory of text files and read them back."""
    with new_run(spark, output_dir) as results:
        write_text_folder(
            Library(spark, input_dir).table("book_files"), results.path("texts")
        )
    files = read_text_folder(spark, results.path("texts"), escaped_names=True)
    return files.select(
        F.col("doc_id").alias("book"),
        "text",
        F.length("text").cast("long").alias("n_chars"),
    )
