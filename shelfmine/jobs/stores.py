"""Jobs that load downloaded lines into persistent stores: a line store for all analyses, and a search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import study
from shelfmine.operators.chapters import HEADING_PATTERN
from shelfmine.operators.completeness import describe_books, find_gaps
from shelfmine.sources.library import Library
from shelfmine.sources.line_store import LineStore
from shelfmine.sources.results import new_run
from shelfmine.sources.search_index import LITERAL, REGEX, SEARCH_KEY, SearchIndex
from shelfmine.workspace import new_scratch_path


def library_store_run(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
    heading: str = HEADING_PATTERN,
) -> DataFrame:
    """Load the downloaded lines into a persistent store and return completeness metrics for each stored book.

    The latest run in ``<store_dir>/reports`` lists all ``gaps`` to re-fetch. ``repeats`` counts a book's duplicate
    rows across all files ever loaded. Any command can read the store with ``--line-store``.
    """
    store = LineStore(spark, store_dir or new_scratch_path(spark))
    store.load(Library(spark, input_dir).downloaded_files(), buckets)
    lines = store.lines().drop("fetched_at")
    with new_run(spark, f"{store.folder}/reports") as results:
        book_stats = describe_books(
            lines, results.write("gaps", find_gaps(lines)), heading
        )
        duplicate_count = (F.col("rows") - F.col("lines")).alias("repeats")
        metric_cols = [
            "lines",
            duplicate_count,
            "null_lines",
            "missing",
            "gaps",
            "chapters",
            "front_lines",
        ]
        return results.write(
            "books",
            book_stats.join(store.received(), "book_id").select(
                "book_id", *metric_cols
            ),
        )


def search_index_run(
    spark: SparkSession,
    input_dir: str,
    index_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Index all lines, then search each book for every labelled lexicon word and the study's regex patterns."""
    index_dir = index_dir or new_scratch_path(spark)
    index_lines(spark, input_dir, index_dir)
    lexicon_words = (
        Library(spark, input_dir)
        .table("emotion_lexicon")
        .filter("flag = 1 AND word <> ''")
    )
    patterns = spark.range(1).select(
        F.lit(REGEX), F.explode(F.lit(list(study.PATTERN_SEARCHES)))
    )
    searches = (
        lexicon_words.select(F.lit(LITERAL), "word").union(patterns).toDF(*SEARCH_KEY)
    )
    return _run_searches(SearchIndex(spark, index_dir), searches, output_dir)


def index_lines(spark: SparkSession, input_dir: str, index_dir: str) -> DataFrame:
    """Add any unindexed lines to the search index and return the index size."""
    index = SearchIndex(spark, index_dir)
    index.add(Library(spark, input_dir).check("book_lines").downloads())
    return index.size()


def answer_searches(
    spark: SparkSession, input_dir: str, index_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query a stored index with the input table ``searches`` (``kind, pattern``); return one row per search and book.

    Also writes all ``matches``, the ``unmatched`` searches, and ``reading``, which reports how much text was scanned.
    """
    return _run_searches(
        SearchIndex(spark, index_dir),
        Library(spark, input_dir).as_stored("searches"),
        output_dir,
    )


def _run_searches(
    index: SearchIndex, searches: DataFrame, output_dir: str | None
) -> DataFrame:
    with new_run(index.spark, output_dir) as results:
        matches = results.write_all(**index.answer(searches)._asdict())["matches"]
        matches_by_book = matches.groupBy(*SEARCH_KEY, "book_id").agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.min_by("text", "line_no").alias("quote"),
        )
        unmatched = searches.select(SEARCH_KEY).subtract(
            matches.select(SEARCH_KEY).distinct()
        )
        return results.write_all(books=matches_by_book, unmatched=unmatched)["books"]
