"""Shared helpers for conversation operators, which group ``conv_id, turn, role, text`` rows into bounded segments.

The data may be heavily skewed toward one conversation, so a conversation is only collected into a single row after its
turn count shows that it is short.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmine.operators.ranking import with_global_row_number
from shelfmine.operators.skew import salted_join, with_group_aggregates
from shelfmine.workspace import stage

SEGMENT_TURNS = 512
SEGMENT_KEY = ["conv_id", "segment"]
DIGEST_BYTES = 16
DIGESTS_PER_BATCH = 10_000


class SegmentedConversations(NamedTuple):
    """Conversations as rows of ``conv_id, segment, n_segments, turns``.

    Each segment has ``length`` turns, except a conversation's last segment, which always has fewer. ``whole`` holds the
    single-segment conversations. ``split`` holds the multi-segment ones, or is None if there are none.
    """

    whole: DataFrame
    split: DataFrame | None
    length: int


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select and cast the four turn columns, fill null roles and texts with "", and drop rows with a null ID."""
    message_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *message_cols
    ).dropna(subset="conv_id")


def turn_digest(role: Column, text: Column) -> Column:
    """Return the hex-encoded SHA-256 of a role and text, truncated to `DIGEST_BYTES` bytes."""
    return F.substring(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * DIGEST_BYTES
    )


def segment_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> SegmentedConversations:
    """Collect the non-key columns of each ``conv_id`` into segments of structs, sorted by those columns, nulls first.

    Conversations in ``conv_ids`` get a segment even if they have no turns. ``turns`` is read more than once.
    """
    fields = [name for name in turns.columns if name != "conv_id"]
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    long_convs = stage(turn_counts.where(F.col("n_turns") >= SEGMENT_TURNS))
    rows = turns.select("conv_id", F.struct(*fields).alias("item"))
    split_df = None
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        rows = rows.unionByName(distinct_ids, allowMissingColumns=True)
    if not long_convs.isEmpty():
        joined = salted_join(rows, long_convs, ["conv_id"], ["item"], size="n_turns")
        rows = joined.where(F.isnull("n_turns"))
        split_df = _split_long_conversations(
            joined.dropna(subset=["n_turns", "item"]), long_convs
        )
    segment_cols = {
        "segment": F.lit(0).cast("long"),
        "n_segments": F.lit(1).cast("long"),
    }
    return SegmentedConversations(
        _collect_segments(rows.withColumns(segment_cols)), split_df, SEGMENT_TURNS
    )


def sha256_by_key(
    pieces: DataFrame, key: str, order: Sequence[str], separator: str
) -> DataFrame:
    """Return ``key, sha256``: the digest of each key's ``text`` values, sorted by ``order``, joined by ``separator``.

    SHA-256 must be computed sequentially, so Spark sorts the pieces and they are streamed through the hash without ever
    being held in memory together.
    """
    schema = pieces.select(key, F.lit("").alias("sha256")).schema
    arrow_type = pa.struct(to_arrow_schema(schema))

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[key].to_pylist(), batch["text"].to_pylist())
        )
        for key_value, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, text in group:
                digest.update(separator.encode() + text)
            yield key_value, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, arrow_type))

    sorted_df = pieces.repartition(key).sortWithinPartitions(key, *order)
    return sorted_df.select(key, F.col("text").cast("binary")).mapInArrow(
        hash_partition, schema
    )


def _split_long_conversations(df: DataFrame, long: DataFrame) -> DataFrame:
    """Segment the ``long`` conversations using a range-partitioned sort that spreads even equal rows across tasks."""
    with_ids = stage(df.withColumn("copy", F.monotonically_increasing_id()))
    numbered = with_global_row_number(with_ids, ["conv_id", "item", "copy"], "number")
    indexed = with_group_aggregates(
        numbered, ["conv_id"], ["number"], first=F.min("number")
    )
    indexed = indexed.selectExpr(
        "conv_id", "n_turns", "number - first AS place", "item"
    )
    # Append a sentinel row with a null item after the last turn, so a full segment is followed by an empty final one.
    with_sentinels = indexed.unionByName(
        long.withColumn("place", F.col("n_turns")), allowMissingColumns=True
    )
    segment_exprs = (
        f"place DIV {SEGMENT_TURNS} AS segment",
        f"n_turns DIV {SEGMENT_TURNS} + 1 AS n_segments",
    )
    return stage(_collect_segments(with_sentinels.selectExpr("*", *segment_exprs)))


def _collect_segments(df: DataFrame) -> DataFrame:
    return df.groupBy(*SEGMENT_KEY, "n_segments").agg(
        F.sort_array(F.collect_list("item")).alias("turns")
    )
