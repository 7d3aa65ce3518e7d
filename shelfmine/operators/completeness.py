"""Detect incomplete book downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.operators.chapters import HEADING_PATTERN, number_chapters
from shelfmine.operators.lines import deduplicate_into_blocks, with_adjacent_lines


def find_gaps(downloads: DataFrame) -> DataFrame:
    """Return ``book_id, first_line, last_line`` for each gap in a book's line numbers, from 0 to its maximum."""
    lines = with_adjacent_lines(
        deduplicate_into_blocks(downloads.filter(F.col("line_no") >= 0).drop("text")),
        [],
    )
    bounds = F.zeroifnull(F.col("before.line_no") + 1).alias("first_line"), (
        F.col("line_no") - 1
    ).alias("last_line")
    return lines.select("book_id", *bounds).filter(
        F.col("first_line") <= F.col("last_line")
    )


def describe_books(
    downloads: DataFrame, gaps: DataFrame, heading_pattern: str = HEADING_PATTERN
) -> DataFrame:
    """Return ``book_id, lines, null_lines, missing, gaps, chapters, front_lines``, given the output of `find_gaps`."""
    by_book = number_chapters(downloads, heading_pattern).groupBy("book_id")
    line_stats = by_book.agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("text")).alias("null_lines"),
        F.max("chapter").alias("chapters"),
        F.count_if(F.col("chapter") == 0).alias("front_lines"),
    )
    gap_size = F.col("last_line") - F.col("first_line") + 1
    gap_stats = gaps.groupBy("book_id").agg(
        F.sum(gap_size).alias("missing"), F.count("*").alias("gaps")
    )
    summary = line_stats.join(gap_stats, "book_id", "left").fillna(
        0, ["missing", "gaps"]
    )
    return summary.select(
        "book_id", "lines", "null_lines", "missing", "gaps", "chapters", "front_lines"
    )
