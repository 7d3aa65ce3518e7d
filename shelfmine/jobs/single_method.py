"""Jobs that each run a single analysis: word counts, sentiment, n-grams or quote sampling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine import corpora, study
from shelfmine.functions.words import space_delimited_words, split_spaced
from shelfmine.operators.chapters import HEADING_PATTERN
from shelfmine.operators.charts import build_bar_chart_table, add_word_colours
from shelfmine.operators.frequency import (
    count_capitalizations,
    is_proper_noun,
    sum_counts,
    tf_idf,
    with_proportions,
)
from shelfmine.operators.ngrams import count_ngrams, joined_ngram
from shelfmine.operators.search import named_searches, sample_quotes, search_chapters
from shelfmine.operators.sentiment import sentiment_counts, sentiment_summary
from shelfmine.operators.tokens import remove_stop_words
from shelfmine.sources.library import BookIds, Library, validate_schema
from shelfmine.sources.results import new_run
from shelfmine.workspace import run_concurrently, materialize, stage


def custom_stop_study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = study.ARCHAIC_PRONOUNS + study.FILE_NOISE_WORDS,
    names: str | None = None,
    cloud_threshold: int = study.TITLE_THRESHOLD,
    bar_threshold: int = study.TITLE_THRESHOLD,
) -> DataFrame:
    """Filter out the custom stop ``words`` and each book's proper nouns; return kept and removed counts per word.

    Proper nouns are detected by capitalization, unless ``names`` is the path to a Parquet table of ``book_id, word``,
    such as an edited copy of the ``stop_lists`` output of an earlier run.
    """
    library = Library(spark, input_dir).check("book_lines", "stop_words")
    case_counts = remove_stop_words(
        count_capitalizations(corpora.get_all_lines(library)), library.stop_words()
    )
    if names is None:
        flagged = case_counts.withColumn("reason", F.when(is_proper_noun(), "name"))
    else:
        names_df = (
            spark.read.parquet(names)
            .select("book_id", F.lower("word").alias("word"))
            .distinct()
        )
        flagged = case_counts.join(
            names_df.withColumn("reason", F.lit("listed")), ["book_id", "word"], "left"
        )
    reason = F.when(
        F.col("word").isin([word.lower() for word in words]), "own word"
    ).otherwise(F.col("reason"))
    counts = stage(
        flagged.select(
            "book_id", "word", F.col("tokens").alias("n"), reason.alias("reason")
        )
    )
    kept_count = F.when(F.isnull("reason"), F.col("n")).otherwise(0)
    totals = counts.groupBy("word").agg(
        F.sum(kept_count).alias("n"), F.sum(F.col("n") - kept_count).alias("removed")
    )
    with new_run(spark, output_dir) as results:
        word_cloud = results.write_all(
            word_cloud=add_word_colours(totals, cloud_threshold),
            stop_lists=counts.filter(F.isnotnull("reason")),
            word_shares=with_proportions(
                counts.filter(F.isnull("reason")).drop("reason"), ["book_id"]
            ),
        )["word_cloud"]
        bar_chart = results.write(
            "bars",
            build_bar_chart_table(
                word_cloud.select("word", "n"), "word", bar_threshold
            ),
        )
    return word_cloud.join(bar_chart.drop("n"), "word", "left")


def sentiment_summary_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lexicon: str = "emotion_lexicon",
    heading: str = HEADING_PATTERN,
    book_ids: BookIds = None,
) -> DataFrame:
    """Score chapter sentiment using the input table named by ``lexicon``; return a single-row, wide-format summary."""
    library = Library(spark, input_dir, book_ids, heading).check(
        "book_lines", "stop_words"
    )
    lexicon_df = library.as_stored(lexicon)
    validate_schema(lexicon_df, "emotion_lexicon")
    labels = corpora.get_emotion_labels(library, lexicon_df)
    with new_run(spark, output_dir) as results:
        counts = results.write(
            "sentiment_counts", sentiment_counts(corpora.chapters(library), labels)
        )
        return results.write("sentiment_summary", sentiment_summary(counts, lexicon))


def phrase_study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    book_ids: BookIds = None,
) -> DataFrame:
    """Count bigrams and trigrams; return each book's bigrams, weighted by tf-idf to highlight distinctive ones."""
    library = Library(spark, input_dir, book_ids).check("book_lines", "stop_words")
    bigram = joined_ngram(2).alias("bigram")
    lines = stage(
        corpora.get_all_lines(library).select(
            "book_id", space_delimited_words("text").alias("text")
        )
    )
    count_line_ngrams = partial(count_ngrams, lines, splitter=split_spaced)

    def write_filtered_bigrams() -> DataFrame:
        book_bigrams = stage(
            corpora.kept_phrases(library, count_line_ngrams(2, ["book_id"]), 2)
        )
        # Stage before sorting: orderBy reads its input twice, first to sample the range partition boundaries.
        tf_idf_scores = stage(
            tf_idf(book_bigrams.select("book_id", bigram, "n"), "book_id", "bigram")
        )
        return results.write_all(
            bigram_tf_idf=tf_idf_scores.orderBy(F.desc("tf_idf"), "book_id", "bigram"),
            bigram_counts=sum_counts(book_bigrams, "word1", "word2"),
        )["bigram_tf_idf"]

    with new_run(spark, output_dir) as results:
        bigram_tf_idf, *_ = run_concurrently(
            spark,
            write_filtered_bigrams,
            lambda: results.write(
                "raw_bigram_counts", count_line_ngrams(2).select(bigram, "n")
            ),
            lambda: results.write(
                "trigram_counts", corpora.kept_phrases(library, count_line_ngrams(3), 3)
            ),
        )
    return bigram_tf_idf


def quote_sampling_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    searches: Sequence[str] = study.KEYWORDS + study.PAIRED_SEARCHES,
    sample_size: int = study.QUOTES_PER_SEARCH,
    seed: int = study.CHAPTER_SEED,
    heading: str = HEADING_PATTERN,
    book_ids: BookIds = None,
) -> DataFrame:
    """Return a reproducible random sample of the chapter lines that match each search."""
    library = Library(spark, input_dir, book_ids).check("book_lines")
    matches = search_chapters(library.downloads(), named_searches(searches), heading)
    quotes = sample_quotes(matches, sample_size, seed)
    columns = ["search", "draw", "matches", "book_id", "chapter", "line_no", "text"]
    with new_run(spark, output_dir) as results:
        return results.write("quotes", quotes.select(columns))
