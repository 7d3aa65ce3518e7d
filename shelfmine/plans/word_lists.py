"""Load stop lists and lexicons from files and report their usage in the corpus."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora
from shelfmine.operators.frequency import count_words
from shelfmine.operators.sentiment import word_labels
from shelfmine.sources.library import Library
from shelfmine.sources.results import new_run
from shelfmine.sources.word_lists import (
    read_lexicon,
    read_stop_list,
    write_lexicon,
    write_stop_list,
)

log = logging.getLogger(__name__)


def stop_list_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    list_file: str | None = None,
) -> DataFrame:
    """Load a CSV stop list and count, per word, the lists that contain it and the tokens it removes.

    If ``list_file`` is omitted, the library's stop list is exported and read back. Writes ``rejected``.
    """
    library = Library(spark, input_dir)
    with new_run(spark, output_dir) as results:
        if list_file is None:
            list_file = results.path("stop_list")
            write_stop_list(library.table("stop_words"), list_file)
        accepted, rejected = read_stop_list(spark, list_file)
        if rejected_count := results.write("rejected", rejected).count():
            log.warning(
                "%d rows of the stop list have no word; see %s",
                rejected_count,
                results.path("rejected"),
            )
    list_counts = accepted.groupBy("word").agg(
        F.count_distinct("lexicon").alias("lists")
    )
    removed_counts = count_words(corpora.get_all_lines(library)).join(
        accepted, "word", "left_semi"
    )
    return list_counts.join(removed_counts, "word", "left").select(
        "word", "lists", F.zeroifnull("n").alias("removed")
    )


def lexicon_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    list_file: str | None = None,
) -> DataFrame:
    """Load a tab-separated lexicon and count, per label, its entries, those found in the corpus and rejected rows.

    If ``list_file`` is omitted, the library's lexicon is exported and read back. Writes ``labels`` and ``rejected``.
    """
    library = Library(spark, input_dir)
    with new_run(spark, output_dir) as results:
        if list_file is None:
            list_file = results.path("lexicon")
            write_lexicon(library.table("emotion_lexicon"), list_file)
        accepted, rejected = read_lexicon(spark, list_file)
        output_tables = results.write_all(
            labels=word_labels(accepted), rejected=rejected
        )
    labels = output_tables["labels"]
    matched_counts = count_words(corpora.get_all_lines(library)).join(
        labels, "word", "left_semi"
    )
    combined_rows = (
        labels.join(matched_counts, "word", "left")
        .unionByName(
            output_tables["rejected"].select("sentiment", "reason"),
            allowMissingColumns=True,
        )
        .unionByName(accepted.select("sentiment"), allowMissingColumns=True)
    )
    return combined_rows.groupBy("sentiment").agg(
        F.count("word").alias("entries"),
        F.count("n").alias("seen"),
        F.count("reason").alias("rejected"),
    )
