"""Build the tables for the study's charts. A ``level`` is a bar's 1-based position on its axis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmine.operators.frequency import with_proportions
from shelfmine.operators.ranking import (
    with_global_row_number,
    with_group_row_number,
    global_top_n,
    top_n_with_ties,
)
from shelfmine.operators.skew import salted_join
from shelfmine.workspace import materialize


def add_word_colours(counts: DataFrame, threshold: int) -> DataFrame:
    """Add each word's word cloud ``color``: black if its count exceeds ``threshold``, otherwise gray."""
    return counts.withColumn(
        "color", F.when(F.col("n") > threshold, "black").otherwise("gray")
    )


def add_factor_levels(df: DataFrame, label: str, value: str) -> DataFrame:
    """Add each row's ``level``, in ascending order of value and then label. Scales to any number of rows."""
    return with_global_row_number(df, [value, label], "level", start=1).withColumn(
        "level", F.col("level").cast("int")
    )


def add_factor_levels_per_panel(
    df: DataFrame, label: str, value: str, panel: Sequence[str]
) -> DataFrame:
    """Like `add_factor_levels`, but numbered within each panel. Scales to any panel size."""
    return with_group_row_number(df, panel, [value, label], "level").withColumn(
        "level", F.col("level").cast("int")
    )


def build_bar_chart_table(counts: DataFrame, label: str, threshold: int) -> DataFrame:
    """Filter to counts above ``threshold`` and add their levels."""
    return add_factor_levels(counts.filter(F.col("n") > threshold), label, "n")


def top_bars_per_panel(
    df: DataFrame, label: str, value: str, n: int, panel: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows per panel, including ties, with their ``place`` and ``level`` within the panel."""
    return add_factor_levels_per_panel(
        top_n_with_ties(df, value, n, panel), label, value, panel
    )


def top_shares(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` word counts across all panels, including ties, with their proportion of the total.

    The panels share one axis, with words ordered by median count. ``counts`` should be a stored or
    materialized table.
    """
    top = materialize(global_top_n(counts, "n", n))
    word_stats = top.groupBy("word").agg(
        F.median("n").alias("median"), F.count("*").alias("bars")
    )
    bars = salted_join(
        top,
        add_factor_levels(word_stats, "word", "median"),
        ["word"],
        top.columns,
        size="bars",
    )
    return with_proportions(bars, of=counts).select(*top.columns, "proportion", "level")
