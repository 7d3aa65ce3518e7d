"""Word counts and derived statistics such as proportions and TF-IDF."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.words import words_as_written
from shelfmine.operators.skew import (
    hybrid_broadcast_join,
    salted_join,
    with_group_aggregates,
)
from shelfmine.operators.tokens import tokenize_words
from shelfmine.workspace import materialize


def count_rows(df: DataFrame, *by: Column | str) -> DataFrame:
    """Return the row count ``n`` for each group."""
    return df.groupBy(*by).agg(F.count("*").alias("n"))


def sum_counts(counts: DataFrame, *by: Column | str) -> DataFrame:
    """Roll up the counts ``n`` to the given grouping columns."""
    return counts.groupBy(*by).agg(F.sum("n").alias("n"))


def count_words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count word occurrences in the ``text`` of each group, returning ``*by, word, n``."""
    return count_rows(tokenize_words(lines), *by, "word")


def with_proportions(
    counts: DataFrame, within: Sequence[str] = (), of: DataFrame | None = None
) -> DataFrame:
    """Add each word count's ``proportion`` of its group total, or of the overall total by default.

    If ``counts`` is a subset, pass the full table as ``of``. The table that supplies the totals is scanned
    again, so it should be stored or materialized.
    """
    with_totals = with_group_aggregates(counts, within, ["word"], of, _total=F.sum("n"))
    return with_totals.withColumn("proportion", F.col("n") / F.col("_total")).drop(
        "_total"
    )


def tf_idf(
    counts: DataFrame,
    document_col: str,
    term_col: str,
    within: Sequence[str] = (),
    mostly_common: bool = False,
) -> DataFrame:
    """Add ``tf``, ``idf`` and ``tf_idf`` to counts that have one row per document and term.

    ``tf`` is the term count divided by the document length and ``idf`` is ln(document count / document frequency),
    unsmoothed. Each ``within`` group is treated as a separate corpus. Pass a stored or materialized table.

    ``mostly_common`` avoids a shuffle when a few terms account for most rows, as is true of words but not phrases.
    """
    doc_stats = counts.groupBy(*within, document_col).agg(
        F.count("*").alias("_terms"), F.sum("n").alias("_length")
    )
    doc_stats = with_group_aggregates(
        materialize(doc_stats), within, [document_col], _documents=F.count("*")
    )
    if mostly_common:
        doc_freqs = materialize(
            counts.groupBy(term_col, *within).agg(F.count("*").alias("_holders"))
        )
        joined = salted_join(
            counts, doc_stats, [document_col, *within], [term_col], size="_terms"
        )
        joined = hybrid_broadcast_join(
            joined, doc_freqs, [term_col, *within], [document_col], size="_holders"
        )
    else:
        joined = with_group_aggregates(
            counts, [term_col, *within], [document_col], _holders=F.count("*")
        )
        joined = salted_join(
            joined, doc_stats, [document_col, *within], [term_col], size="_terms"
        )
    tf = F.col("n") / F.col("_length")
    idf = F.ln(F.col("_documents") / F.col("_holders"))
    return joined.select(
        *counts.columns, tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")
    )


def with_frequency_ratio(
    counts: DataFrame, numerator_col: str, denominator_col: str
) -> DataFrame:
    """Add the ``ratio`` of each word's relative frequency in ``numerator_col`` to that in ``denominator_col``.

    Both count columns use add-one smoothing, so a word missing from one side still gets a finite ratio.
    """
    smoothed = {name: F.col(name) + 1 for name in (numerator_col, denominator_col)}
    sums = F.struct(*[F.sum(count).alias(name) for name, count in smoothed.items()])
    with_totals = with_group_aggregates(materialize(counts), [], [], _totals=sums)
    proportions = {
        name: count / F.col("_totals")[name] for name, count in smoothed.items()
    }
    return with_totals.withColumn(
        "ratio", proportions[numerator_col] / proportions[denominator_col]
    ).drop("_totals")


def count_capitalizations(lines: DataFrame) -> DataFrame:
    """Count how often each word is capitalized in each book, returning ``book_id, word, tokens, n, capitalised``.

    ``tokens`` counts all occurrences, ``n`` those that do not start a line, and ``capitalised`` the subset of
    ``n`` that begins with an uppercase letter.
    """
    tokens = tokenize_words(lines, words_as_written).withColumnRenamed("word", "token")
    is_non_initial = F.col("pos") > 0
    return tokens.groupBy("book_id", F.lower("token").alias("word")).agg(
        F.count("*").alias("tokens"),
        F.count_if(is_non_initial).alias("n"),
        F.count_if(is_non_initial & F.col("token").rlike(r"^\p{Lu}")).alias(
            "capitalised"
        ),
    )


def is_proper_noun(min_count: int = 5, min_percent: int = 90) -> Column:
    """Return a predicate for `count_capitalizations` rows whose word is frequent and almost always capitalized.

    The first word of a line is excluded, since verse lines and sentences start with a capital anyway.
    """
    return (F.col("n") >= min_count) & (
        100 * F.col("capitalised") >= min_percent * F.col("n")
    )


def find_proper_nouns(
    lines: DataFrame, min_count: int = 5, min_percent: int = 90
) -> DataFrame:
    """Return ``book_id, word, n, capitalised`` for the words in each book that satisfy `is_proper_noun`."""
    return (
        count_capitalizations(lines)
        .filter(is_proper_noun(min_count, min_percent))
        .drop("tokens")
    )
