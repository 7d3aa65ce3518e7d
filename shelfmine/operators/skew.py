"""Joins and group aggregations that handle data skew."""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmine.filesystem import SparkPath
from shelfmine.workspace import materialize

ROWS_PER_SALT = 10_000
MAX_SALTS = 16_384
MAX_HOT_KEYS = 10_000
MAX_WINDOW_ROWS = 200_000
MAX_COMMON_KEYS = 100_000
MAX_COMMON_KEY_BYTES = 100

MAX_WORD_LIST_FILES = 64
MAX_WORD_LIST_BYTES = 4 << 20
WORD_SALTS = 32

FILE_BYTES_PER_PORTION = 3 << 20


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by files whose count and total size are within the broadcast limits."""
    files = df.inputFiles()
    file_sizes = (SparkPath(df.sparkSession, unquote(file)).size() for file in files)
    return (
        0 < len(files) <= MAX_WORD_LIST_FILES and sum(file_sizes) <= MAX_WORD_LIST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files of ``df`` are small. Otherwise leave the join strategy to Spark."""
    return F.broadcast(df) if is_broadcastable(df) else df


def repartition_by_size(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key``, with one partition per `FILE_BYTES_PER_PORTION` of input and at least one per core.

    Counting a text's words takes about 50 times its size in memory, which Spark does not account for when sizing
    partitions. With this partitioning, the aggregation needs neither a spill nor another shuffle.
    """
    spark = texts.sparkSession
    input_bytes = sum(
        SparkPath(spark, unquote(file)).size() for file in texts.inputFiles()
    )
    return texts.repartition(
        max(
            math.ceil(input_bytes / FILE_BYTES_PER_PORTION),
            spark.sparkContext.defaultParallelism,
        ),
        *key,
    )


def join_word_list(
    df: DataFrame, word_list: DataFrame, how: str = "inner", column: str = "word"
) -> DataFrame:
    """Inner, left or anti join ``df``, which may be streaming, to ``word_list`` on ``column == word_list.word``.

    Shuffling tokens by word would skew partitions toward frequent words, so a list with small input files is broadcast
    regardless of the session's threshold. Any other list is replicated `WORD_SALTS` times, and ``df`` is salted with
    a hash of each row to spread a word's rows across the replicas.
    """
    lookup = word_list.withColumnRenamed("word", "_listed")
    join_condition = F.col(column) == F.col("_listed")
    if is_broadcastable(word_list):
        return df.join(F.broadcast(lookup), join_condition, how).drop("_listed")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("*"), F.lit(WORD_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(WORD_SALTS - 1)))
    )
    return salted.join(
        replicated_lookup, join_condition & (F.col("_salt") == F.col("_copy")), how
    ).drop("_listed", "_salt", "_copy")


def fits_in_window(row_count: int) -> bool:
    """Return whether a group of ``row_count`` rows is small enough for a single window partition."""
    return row_count <= MAX_WINDOW_ROWS


def has_large_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group is too large for a single window partition. Triggers a Spark job."""
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("_rows"))
    return not fits_in_window(group_sizes.agg(F.max("_rows")).first()[0] or 0)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    size: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Left or inner join to a ``lookup`` with one row per join key, salting hot keys. The join is null-safe.

    Each key gets one salt per `ROWS_PER_SALT` rows, and its lookup row is replicated once per salt, so the
    lookup barely grows. The hot keys are safe to broadcast because they are capped at `MAX_HOT_KEYS`: any key
    beyond the cap has too small a share of the rows to cause skew and is joined unsalted.

    ``spread_by`` names the columns hashed into the salt, which should distinguish rows with the same key. ``size``
    names a ``lookup`` column with the estimated row count per key; if omitted, the rows of ``df`` are counted.
    """
    if size is None:
        lookup_with_counts = null_safe_join(
            lookup, df.groupBy(*on).agg(F.count("*").alias("_rows")), on, "inner"
        )
        return salted_join(df, lookup_with_counts, on, spread_by, "_rows", how).drop(
            "_rows"
        )

    num_salts = F.least(F.floor(F.col(size) / ROWS_PER_SALT) + 1, F.lit(MAX_SALTS))
    hot_keys = (
        lookup.filter(num_salts > 1)
        .orderBy(F.desc(size))
        .limit(MAX_HOT_KEYS)
        .select(*on, num_salts.alias("_salts"))
    )
    salted = null_safe_join(df, F.broadcast(hot_keys), on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.coalesce("_salts", F.lit(1)))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def hybrid_broadcast_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    size: str,
) -> DataFrame:
    """Left join using a broadcast join for the most frequent keys and `salted_join` for the rest.

    A few words make up most of a text, so the lookup rows for up to `MAX_COMMON_KEYS` short keys are broadcast and only
    rows with other keys are shuffled. ``df`` is scanned twice; pass a stored or materialized ``lookup``.
    """
    is_short_key = F.octet_length(F.concat_ws("", *on)) <= MAX_COMMON_KEY_BYTES
    candidates = lookup.filter((F.col(size) > 1) & is_short_key)
    common_lookup = F.broadcast(
        materialize(candidates.orderBy(F.desc(size), *on).limit(MAX_COMMON_KEYS))
    )
    long_tail = salted_join(
        null_safe_join(df, common_lookup, on, "left_anti"), lookup, on, spread_by, size
    )
    return null_safe_join(df, common_lookup, on, "inner").unionByName(long_tail)


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    spread_by: Sequence[str],
    of: DataFrame | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by ``by`` but without putting a group in one task.

    Aggregates are computed from ``of`` if given, otherwise from ``df``, which is then scanned more than once.
    If ``by`` is empty, they cover the whole table.
    """
    source = df if of is None else of
    if not by:
        return df.withColumns(
            {name: source.agg(agg_expr).scalar() for name, agg_expr in totals.items()}
        )
    agg_exprs = [agg_expr.alias(name) for name, agg_expr in totals.items()]
    group_aggregates = source.groupBy(*by).agg(F.count("*").alias("_rows"), *agg_exprs)
    return salted_join(df, group_aggregates, by, spread_by, "_rows").drop("_rows")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
