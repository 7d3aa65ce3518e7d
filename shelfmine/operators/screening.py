"""Row validation that quarantines invalid rows instead of dropping them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation check. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, reason: Column) -> ValidationResult:
    """Split ``df`` into accepted rows, where ``reason`` is null, and rejected rows."""
    return ValidationResult(
        df.filter(reason.isNull()),
        df.filter(reason.isNotNull()).withColumn("reason", reason),
    )
