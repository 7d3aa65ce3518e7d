"""Sorting, top-N selection and consecutive row numbering."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmine.operators.skew import has_large_group, salted_join, with_group_aggregates
from shelfmine.workspace import materialize


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, ascending by default or descending with a suffix as in ``n:desc``. Nulls always sort last."""
    sort_exprs = [
        (
            F.desc_nulls_last(key.removesuffix(":desc"))
            if key.endswith(":desc")
            else F.asc_nulls_last(key)
        )
        for key in keys
    ]
    return df.orderBy(sort_exprs) if sort_exprs else df


def global_top_n(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``value_col``, including ties. The result stays distributed however many tie."""
    cutoff = df.orderBy(F.desc(value_col)).limit(n).agg(F.min(value_col)).scalar()
    return df.filter(F.col(value_col) >= cutoff)


def top_n_with_ties(
    df: DataFrame, value_col: str, n: int, by: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` rows per group by ``value_col``, including ties, with their rank as ``place``.

    Each partition is first pruned to its local top ``n``. The number of ties is unbounded, so the remaining
    rows are counted. If a group is still large, only distinct values are ranked, and the ranks are attached
    to the rows with a salted join.
    """
    local_top_n = _filter_by_rank(
        df.withColumn("_task", F.spark_partition_id()), value_col, n, [*by, "_task"]
    )
    candidates = materialize(local_top_n.drop("_task", "place"))
    if not has_large_group(candidates, by):
        return _filter_by_rank(candidates, value_col, n, by)
    value_counts = candidates.groupBy(*by, value_col).agg(F.count("*").alias("_tied"))
    num_higher = F.sum("_tied").over(
        Window.partitionBy(*by).orderBy(F.desc(value_col))
    ) - F.col("_tied")
    # Keep values outside the top n in the lookup, since they can also be hot keys that need salting.
    ranks = value_counts.withColumn(
        "place", (F.least(num_higher, F.lit(n)) + 1).cast("int")
    )
    ranked = salted_join(
        candidates, ranks, [*by, value_col], candidates.columns, size="_tied"
    )
    return ranked.filter(F.col("place") <= n).drop("_tied")


def limit_per_group(
    df: DataFrame, order_by: Sequence[Column | str], n: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number as ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group only shuffles its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def desc_rounded(score_col: str, decimals: int) -> Column:
    """Sort descending by a score rounded to ``decimals`` places, so floating-point error does not break ties."""
    return F.rint(F.col(score_col) * 10.0**decimals).desc()


def most_frequent(item_col: str, count_col: str = "n") -> Column:
    """Return an aggregate that selects the item with the highest count, breaking ties by the smallest item."""
    return F.min_by(item_col, F.struct(-F.col(count_col), item_col))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` should be a total order. The result is materialized.

    Rows are range-partitioned, and each partition is offset by the row count of the preceding ones. The
    checkpoint fixes the partition boundaries, so a retried task assigns the same numbers.
    """
    partitioned = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    return partitioned.withColumn(
        output_col, F.col("_id") + F.get(F.lit(offsets), "_range")
    ).drop("_range", "_id")


def with_group_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a one-based row number within each group. ``df`` is scanned twice, first to check the group sizes.

    If a group is too large for a window, rows are numbered globally and each group's offset is subtracted.
    """
    if not has_large_group(df, by):
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*by).orderBy(*order_by))
            .cast("long"),
        )
    numbered = with_group_aggregates(
        with_global_row_number(df, [*by, *order_by], output_col),
        by,
        [output_col],
        _first=F.min(output_col),
    )
    return numbered.withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    ).drop("_first")


def _filter_by_rank(
    df: DataFrame, value_col: str, n: int, by: Sequence[str]
) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*by).orderBy(F.desc(value_col)))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
