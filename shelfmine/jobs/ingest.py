"""Jobs that incrementally update stored tables from new and modified raw files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.operators.files import current_files, validate_files, strip_boilerplate
from shelfmine.operators.frequency import count_words
from shelfmine.operators.tokens import remove_stop_words
from shelfmine.sources.keyed_table import KeyedTable
from shelfmine.sources.library import BookIds, Library
from shelfmine.sources.results import new_run
from shelfmine.sources.versions import VersionStore
from shelfmine.workspace import run_concurrently, materialize, new_scratch_path

LAST_REFRESH = datetime(2025, 3, 1, tzinfo=UTC)


def get_ingested_lines_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the lines table that `library_ingest_run` maintains in ``output_dir``."""
    schema = "book_id bigint, line_no bigint, text string, title string"
    return KeyedTable(
        spark, f"{output_dir}/lines", schema, key=["book_id"], spread_by=["line_no"]
    )


def library_ingest_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    book_ids: BookIds = None,
) -> DataFrame:
    """Upsert the lines of each book's latest file, with its title and without licence text; return all stored lines.

    An ingested book's existing lines are replaced and other books are unchanged. Files with no book ID or no
    text are written to the run's ``rejected`` table.
    """
    library = Library(spark, input_dir, book_ids).check("book_files", "book_catalog")
    output_dir = output_dir or new_scratch_path(spark)
    table = get_ingested_lines_table(spark, output_dir)
    accepted, rejected = validate_files(library.table("book_files"))
    files_with_titles = current_files(accepted).join(
        library.table("book_catalog"), "book_id", "left"
    )
    lines = strip_boilerplate(files_with_titles.select("book_id", "title", "text"))
    with new_run(spark, output_dir) as results:
        run_concurrently(
            spark,
            lambda: table.upsert(
                lines, replacing=accepted.select("book_id").distinct()
            ),
            lambda: results.write("rejected", rejected),
        )
    return table.read()


class BookWordCounts:
    """Persistent word counts for each book's latest file, updated incrementally as new files arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "book_id bigint, word string, n bigint",
            ["book_id"],
            spread_by=["word"],
        )
        self._counted_files = KeyedTable(
            spark,
            f"{folder}/files",
            "book_id bigint, modified_at timestamp, doc_id string",
            ["book_id"],
        )

    def read(self) -> DataFrame:
        """Return the current counts as ``book_id, word, n``."""
        return self._counts.read()

    def bookmarked(self, name: str) -> DataFrame:
        """Return the ``book_id, word, n`` snapshot at bookmark ``name``, creating the bookmark on first use."""
        bookmarks = VersionStore(self._spark, f"{self._folder}/bookmarks/{name}")
        if not bookmarks.finished():
            bookmarks.finish(bookmarks.new_folder(self._counts.next_version()))
        return self._counts.read(before=min(bookmarks.finished()))

    def merge(self, files: DataFrame, stop_words: DataFrame) -> None:
        """Upsert counts for books that are new or have a newer file in ``files`` than the one last processed."""
        version = F.struct("modified_at", "doc_id")
        processed = self._counted_files.read().select(
            "book_id", version.alias("counted")
        )
        candidates = current_files(validate_files(files).accepted).join(
            processed, "book_id", "left"
        )
        updates = materialize(
            candidates.filter(F.col("counted").isNull() | (version > F.col("counted")))
        )
        if updates.isEmpty():
            return
        self._counts.upsert(
            remove_stop_words(count_words(updates, ["book_id"]), stop_words),
            replacing=updates,
        )
        # Mark the files as processed last, so a failure between the upserts reprocesses these books, never skips them.
        self._counted_files.upsert(updates.select("book_id", "modified_at", "doc_id"))


def word_count_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_REFRESH,
) -> DataFrame:
    """Merge files modified at or after ``since`` into the stored counts and return a before/after diff.

    Older files are merged first, which is a no-op if they were already processed. That state is bookmarked as the
    baseline, so rerunning the same refresh returns the same report.
    """
    library = Library(spark, input_dir).check("book_files", "stop_words")
    files = library.table("book_files")
    store = BookWordCounts(spark, output_dir or new_scratch_path(spark))
    store.merge(files.filter(F.col("modified_at") < since), library.stop_words())
    old = store.bookmarked(
        f"before-{since.astimezone(UTC):%Y%m%d-%H%M%S-%f}"
    ).withColumnRenamed("n", "n_old")
    store.merge(files.filter(F.col("modified_at") >= since), library.stop_words())
    new = store.read().withColumnRenamed("n", "n_new")
    outcome = (
        F.when(F.col("n_old") == 0, "inserted")
        .when(F.col("n_new") == 0, "deleted")
        .when(F.col("n_old") == F.col("n_new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, ["book_id", "word"], "full")
        .fillna(0, ["n_old", "n_new"])
        .withColumn("outcome", outcome)
    )
