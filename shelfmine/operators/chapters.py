"""Split books into documents, either by chapter or into chunks with a fixed word count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.patterns import matches
from shelfmine.functions.words import words
from shelfmine.operators.lines import deduplicate_into_blocks, with_running_total

# Matches a chapter heading. The match is case-sensitive and requires the trailing space.
HEADING_PATTERN = "^BOOK "

CHAPTER_KEY = ["book_id", "chapter"]


def is_heading(pattern: str = HEADING_PATTERN) -> Column:
    """Return whether a line's ``text`` is a chapter heading, or null for null text."""
    return matches(F.col("text"), pattern)


def number_chapters(downloads: DataFrame, pattern: str = HEADING_PATTERN) -> DataFrame:
    """Deduplicate lines into blocks and add ``chapter``, the inclusive running count of headings in each book.

    Front matter is chapter 0. Numerals in the headings are unreliable and are ignored.
    """
    return with_running_total(
        deduplicate_into_blocks(downloads), "chapter", is_heading(pattern).cast("int")
    )


def drop_front_matter(lines: DataFrame) -> DataFrame:
    """Drop the lines before each book's first heading. Books without a heading are dropped entirely."""
    return lines.filter(F.col("chapter") > 0)


def segment_chapters(downloads: DataFrame, pattern: str = HEADING_PATTERN) -> DataFrame:
    """Apply `number_chapters` and drop the front matter."""
    return drop_front_matter(number_chapters(downloads, pattern))


def chunk_words(downloads: DataFrame, chunk_size: int) -> DataFrame:
    """Return ``book_id, chunk, word`` per word, splitting each book into ``chunk_size``-word chunks numbered from 1."""
    lines = deduplicate_into_blocks(downloads).withColumn("words", words("text"))
    lines = with_running_total(lines, "end", F.array_size("words"))
    start = (F.col("end") - F.array_size("words")).alias("start")
    tokens = lines.select("book_id", start, F.posexplode("words").alias("pos", "word"))
    return tokens.select(
        "book_id",
        (F.floor((F.col("start") + F.col("pos")) / chunk_size) + 1).alias("chunk"),
        "word",
    )
