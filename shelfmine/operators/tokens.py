"""Tokenization, stop word removal and stemming."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.functions.stemming import STEMMERS
from shelfmine.functions.words import words
from shelfmine.operators.skew import join_word_list


def tokenize_words(
    lines: DataFrame, splitter: Callable[[str], Column] = words
) -> DataFrame:
    """Explode ``text`` into one row per ``word`` with its zero-based ``pos`` in the line, keeping the other columns."""
    return lines.select("*", F.posexplode(splitter("text")).alias("pos", "word")).drop(
        "text"
    )


def remove_custom_stop_words(
    df: DataFrame, custom_words: Sequence[str], column: str = "word"
) -> DataFrame:
    """Drop rows whose word is in ``custom_words``, a short in-memory list."""
    return df.filter(~F.col(column).isin(list(custom_words))) if custom_words else df


def remove_stop_words(
    df: DataFrame,
    stop_words: DataFrame,
    custom_words: Sequence[str] = (),
    column: str = "word",
) -> DataFrame:
    """Drop rows whose word is in ``stop_words.word`` or ``custom_words``.

    Prefer applying this to counts rather than tokens. If the stop list is small enough to broadcast, Spark
    pushes the join below the aggregation automatically; if not, far fewer rows are shuffled.
    """
    return join_word_list(
        remove_custom_stop_words(df, custom_words, column),
        stop_words.select("word"),
        "left_anti",
        column,
    )


def stem_words(df: DataFrame, algorithm: str = "porter") -> DataFrame:
    """Add the ``stem`` of each ``word``, using the ``"porter"`` or ``"porter2"`` algorithm."""
    if algorithm not in STEMMERS:
        raise ValueError(
            f"Unknown stemmer {algorithm!r}; choose from {sorted(STEMMERS)}."
        )
    return df.withColumn("stem", STEMMERS[algorithm](F.col("word")))
