"""Concatenate key columns into one string column, and split it back into columns."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unite_columns(
    df: DataFrame, output_col: str, columns: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Replace ``columns`` with their concatenation, placed first. Nulls become ``NA`` to preserve part positions."""
    parts = [
        F.coalesce(F.col(column).cast("string"), F.lit("NA")) for column in columns
    ]
    other_cols = [column for column in df.columns if column not in columns]
    return df.select(F.concat_ws(separator, *parts).alias(output_col), *other_cols)


def separate_column(
    df: DataFrame,
    input_col: str,
    columns: Sequence[str],
    separator: str = "_",
    data_type: str = "string",
) -> DataFrame:
    """Split ``input_col`` into ``columns``, placed first, and drop the original. Missing parts are null."""
    parts = F.split(input_col, re.escape(separator))
    split_cols = [
        F.get(parts, index).cast(data_type).alias(column)
        for index, column in enumerate(columns)
    ]
    return df.select(
        *split_cols, *[column for column in df.columns if column != input_col]
    )
