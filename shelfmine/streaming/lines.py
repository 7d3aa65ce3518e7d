"""Streaming jobs over book lines, which may arrive out of order or as duplicates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora, study
from shelfmine.functions.numeric import utc_date
from shelfmine.operators.search import matches_any, named_searches, search_lines
from shelfmine.operators.sentiment import polarity_counts
from shelfmine.operators.tokens import remove_stop_words, tokenize_words
from shelfmine.streaming.ledger import SeenLineTracker
from shelfmine.streaming.runner import StreamSource, StreamJob

DEDUP_SALTS = 1024


def stream_word_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally update corpus word counts and the UTC date on which each word was first fetched."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    table = job.table(
        "word_counts", "word string, n bigint, first_day date", key=["word"]
    )
    tracker = SeenLineTracker(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = tracker.admit(batch_df, batch_id).withColumn(
            "day", utc_date("fetched_at")
        )
        tokens = remove_stop_words(
            tokenize_words(lines), job.library.stop_words(), study.ARCHAIC_PRONOUNS
        )
        counts = tokens.groupBy("word").agg(
            F.count("*").alias("n"), F.min("day").alias("first_day")
        )
        table.upsert(
            _merge_totals(
                counts, table.read(before=batch_id), "word", n=F.sum, first_day=F.min
            ),
            batch_id,
        )

    job.apply_updates(job.arrivals("book_lines"), process_batch)
    return table.read()


def stream_book_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Incrementally update each book's positive and negative word counts, joined with its catalog title."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    schema = (
        "book_id bigint, title string, positive bigint, negative bigint, net bigint"
    )
    table = job.table("book_sentiment", schema, key=["book_id"])
    tracker = SeenLineTracker(job)
    totals = dict.fromkeys(["positive", "negative", "net"], F.sum)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = polarity_counts(
            tracker.admit(batch_df, batch_id),
            corpora.get_emotion_labels(job.library),
            ["book_id"],
        )
        existing_df = table.read(before=batch_id).drop("title").distinct()
        titles = job.library.table("book_catalog").select("book_id", "title")
        table.upsert(
            _merge_totals(counts, existing_df, "book_id", **totals).join(
                titles, "book_id", "left"
            ),
            batch_id,
        )

    job.apply_updates(job.arrivals("book_lines"), process_batch)
    return table.read()


def stream_quote_watch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Append lines containing a sensitive keyword to ``quotes``; return line and book counts per day and keyword."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    searches = named_searches(study.KEYWORDS)
    path = f"{job.folder}/quotes"
    matching_lines = _deduplicate_stream(
        job.arrivals("book_lines").filter(matches_any(searches))
    )
    quotes = search_lines(matching_lines, searches).withColumnRenamed(
        "search", "pattern"
    )
    job.run(quotes.writeStream.format("parquet").option("path", path))
    return (
        spark.read.schema(quotes.schema)
        .parquet(path)
        .groupBy(utc_date("fetched_at").alias("day"), "pattern")
        .agg(F.count("*").alias("n"), F.count_distinct("book_id").alias("books"))
    )


def _merge_totals(
    new_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    **totals: Callable[[str], Column],
) -> DataFrame:
    """Merge new and existing rows using the ``totals`` aggregations, returning only the keys present in ``new_df``."""
    combined = new_df.withColumn("_new", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    merged = combined.groupBy(key).agg(
        F.max("_new").alias("_new"),
        *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
    )
    return merged.filter("_new").drop("_new")


def _deduplicate_stream(lines: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each line.

    Streaming deduplication shuffles every row by key, so a heavily retried line would become a hot key. To avoid the
    skew, rows are first deduplicated on a key salted by input partition ID, with up to `DEDUP_SALTS` salt values.
    """
    salted = lines.withColumn("salt", F.spark_partition_id() % DEDUP_SALTS)
    return (
        salted.dropDuplicates([*corpora.LINE_KEY, "salt"])
        .drop("salt")
        .dropDuplicates(corpora.LINE_KEY)
    )
