"""Helpers for building document keys and passing input columns through an operator without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a non-null join key that sorts documents by ``doc_id``, nulls last.

    Rows with the same ID are distinguished by a hash of their text. Rows that match on both count as one document.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.isnull(doc_id).alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def wrap_input_row(input_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a struct named ``row`` and add ``extra_columns`` alongside it."""
    return input_df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unwrap_input_row(
    wrapped_df: DataFrame, result_columns: Sequence[str] = ()
) -> DataFrame:
    """Reverse `wrap_input_row`. ``result_columns`` replace input columns of the same name, or are appended."""
    input_names = wrapped_df.schema["row"].dataType.names
    lowercase_names = {name.lower() for name in input_names}
    columns = [
        (
            F.col(name.lower())
            if name.lower() in result_columns
            else F.col("row")[name].alias(name)
        )
        for name in input_names
    ]
    return wrapped_df.select(
        *columns, *(name for name in result_columns if name not in lowercase_names)
    )
