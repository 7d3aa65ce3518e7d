"""Incrementally maintain each book's chapter outline from lines that arrive out of order.

A late-arriving heading splits a chapter, so the job must track which lines it has seen. It keeps a bitmap
for each span of 64 lines, which also deduplicates repeated lines. Headings are the only text stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.operators.chapters import CHAPTER_KEY, is_heading, segment_chapters
from shelfmine.operators.lines import join_book_metadata
from shelfmine.streaming.ledger import SPAN_BITS, SPAN_LINES
from shelfmine.streaming.runner import StreamSource, StreamJob

SEGMENT_SCHEMA = "book_id bigint, span bigint, line_no bigint, text string, last_line bigint, line_count bigint"
OUTLINE_SCHEMA = "book_id bigint, chapter bigint, heading string, first_line bigint, last_line bigint, line_count bigint"


def stream_chapter_outline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally update each chapter's heading, first line, last line and line count."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    segments_table = job.table("stretches", SEGMENT_SCHEMA, key=["book_id", "span"])
    outline_table = job.table("outline", OUTLINE_SCHEMA, key=CHAPTER_KEY)

    def process_batch(changed_spans: DataFrame, batch_id: int) -> None:
        changed_books = (
            segments_table.upsert(_split_at_headings(changed_spans), batch_id)
            .select("book_id")
            .distinct()
        )
        outline_table.upsert(
            _build_outline(
                join_book_metadata(
                    segments_table.read_buckets(changed_books), changed_books
                )
            ),
            batch_id,
        )

    job.apply_updates(_spans(job.arrivals("book_lines")), process_batch)
    return outline_table.read()


def _spans(lines: DataFrame) -> DataFrame:
    bitmask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod("line_no", F.lit(SPAN_LINES)).cast("int"),
    )
    return lines.groupBy(
        "book_id", F.shiftright("line_no", SPAN_BITS).alias("span")
    ).agg(
        F.bit_or(bitmask).alias("seen"),
        F.collect_set(F.when(is_heading(), F.struct("line_no", "text"))).alias(
            "headings"
        ),
    )


def _split_at_headings(spans: DataFrame) -> DataFrame:
    """Split each span at its headings, returning one row per segment with its first line number as ``line_no``."""
    line_no = F.col("span") * SPAN_LINES + F.col("bit")
    preceding_heading = F.array_max(
        F.filter("headings", lambda heading: heading["line_no"] <= line_no)
    )
    return (
        spans.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(SPAN_LINES - 1))))
        .filter(F.bit_get("seen", "bit") == 1)
        .groupBy("book_id", "span", preceding_heading.alias("heading"))
        .agg(
            F.min(line_no).alias("line_no"),
            F.max(line_no).alias("last_line"),
            F.count("*").alias("line_count"),
        )
        .select("book_id", "span", "line_no", "heading.text", "last_line", "line_count")
    )


def _build_outline(segments: DataFrame) -> DataFrame:
    return (
        segment_chapters(segments)
        .groupBy(*CHAPTER_KEY)
        .agg(
            F.max("text").alias("heading"),
            F.min("line_no").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.sum("line_count").alias("line_count"),
        )
    )
