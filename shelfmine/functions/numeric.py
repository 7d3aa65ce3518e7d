"""Numeric and date expressions that are not built into Spark SQL."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_STIRLING_SHIFT = 10
_SECONDS_PER_DAY = 86_400


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive x, to about ten decimal places.

    Uses Stirling's series, with the argument shifted into the range where the series is accurate.
    """
    z = x + _STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    log_gamma_z = (z - 0.5) * F.ln(z) - z + math.log(2 * math.pi) / 2 + series
    return log_gamma_z - F.ln(
        math.prod((x + offset for offset in range(1, _STIRLING_SHIFT)), start=x)
    )


def relative_entropy(p: Column, q: Column) -> Column:
    """Compute one term of the Kullback-Leibler divergence, p ln(p / q), defined as 0 when p is 0."""
    return F.when(p > 0, p * F.ln(p / q)).otherwise(0.0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays of doubles."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def collect_ordered_list(value: Column | str, by: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``by``. Use only on groups of bounded size."""
    return F.sort_array(
        F.collect_list(F.named_struct(F.lit("by"), by, F.lit("value"), value))
    )["value"]


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
