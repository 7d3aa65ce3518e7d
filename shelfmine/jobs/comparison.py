"""Jobs that compare word usage across whole books, read from the catalog or from a folder of text files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmine import corpora, study
from shelfmine.operators.catalog import select_works
from shelfmine.operators.charts import add_word_colours, top_shares
from shelfmine.operators.frequency import sum_counts, with_proportions
from shelfmine.operators.matrix import build_document_term_matrix
from shelfmine.operators.tokens import stem_words
from shelfmine.sources.library import Library, CustomStopWords
from shelfmine.sources.results import new_run
from shelfmine.sources.text_folder import read_text_folder, write_text_folder
from shelfmine.topics.fitting import fit_lda
from shelfmine.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def title_comparison_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    titles: Sequence[str] | None = None,
    seed: int = study.BOOK_SEED,
    threshold: int = study.TITLE_THRESHOLD,
    own: CustomStopWords = CustomStopWords(),
) -> DataFrame:
    """Compare ``titles`` (default: the reading list) and return word counts and proportions for each title."""
    library = Library(spark, input_dir, own=own).check(
        "book_catalog", "book_lines", "stop_words"
    )
    if titles is None:
        titles_df = library.check("reading_list").table("reading_list").select("title")
    else:
        titles_df = spark.createDataFrame(
            [(title,) for title in titles], "title string"
        )
    with new_run(spark, output_dir) as results:
        works = select_works(library.table("book_catalog"), titles_df)
        outputs = results.write_all(
            lines=corpora.get_selected_lines(library, titles_df).dropna(),
            unmatched_titles=titles_df.distinct().join(
                works.select("title").distinct(), "title", "left_anti"
            ),
        )
        if unmatched_count := outputs["unmatched_titles"].count():
            log.warning(
                "%d titles select no book; see %s",
                unmatched_count,
                results.path("unmatched_titles"),
            )

        counts = materialize(
            corpora.count_content_words(library, outputs["lines"], ["title"])
        )
        doc_term_counts = corpora.to_document_term_counts(counts, ["title"])
        model, word_counts, word_shares, _ = run_concurrently(
            spark,
            lambda: fit_lda(doc_term_counts, study.SMALL_TOPIC_COUNT, seed),
            lambda: results.write(
                "word_counts", add_word_colours(sum_counts(counts, "word"), threshold)
            ),
            lambda: results.write("word_shares", with_proportions(counts)),
            lambda: results.write_all(
                **build_document_term_matrix(doc_term_counts).tables()
            ),
        )
        results.write_all(
            word_stem_counts=stem_words(word_counts.drop("color")), **model.tables()
        )
    return word_shares


def text_folder_study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    text_dir: str | None = None,
    threshold: int = study.FILE_THRESHOLD,
) -> DataFrame:
    """Analyze the files in ``text_dir`` and return word counts and proportions for each file.

    If ``text_dir`` is not given, the library's raw files are first exported to a text folder.
    """
    library = Library(spark, input_dir).check("stop_words")
    with new_run(spark, output_dir) as results:
        if text_dir is None:
            write_text_folder(
                library.check("book_files").table("book_files"), results.path("texts")
            )
        files = read_text_folder(
            spark, text_dir or results.path("texts"), escaped_names=text_dir is None
        )
        books = files.withColumnRenamed("doc_id", "book")
        counts = materialize(
            corpora.count_content_words(
                library, books, ["book"], study.FILE_NOISE_WORDS
            )
        )
        doc_term_counts = corpora.to_document_term_counts(counts, ["book"])
        outputs, _ = run_concurrently(
            spark,
            lambda: results.write_all(
                word_shares=with_proportions(counts),
                word_counts=add_word_colours(sum_counts(counts, "word"), threshold),
                top_word_shares=top_shares(counts, study.TOP_WORDS),
            ),
            lambda: results.write_all(
                **build_document_term_matrix(doc_term_counts).tables()
            ),
        )
    return outputs["word_shares"]
