"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005), in Spark expressions.

Each key is scored against every shard and assigned to the one with the highest score. A score depends only on the key,
the shard and its weight. Adding a shard or increasing its weight therefore only moves rows into that shard, and
removing a shard or decreasing its weight only moves rows out of it.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmine.llm.rows import wrap_input_row, unwrap_input_row
from shelfmine.sources.results import new_run

# Total number of hash buckets across all shards for slot numbering. Bounds the size of the broadcast offsets table.
NUM_HASH_RANGES = 1 << 17

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard ID to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for a key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a valid key.
    """
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    weights = _get_shard_weights(shards)

    def score_shard(hash_value: Column, index: Column) -> Column:
        shard = F.get(F.lit(list(weights)), index)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(hash_value, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (F.log(uniform) / F.get(F.lit(list(weights.values())), index)),
            shard.alias("shard"),
        )

    return F.array_max(
        F.transform(F.array_repeat(key_hash, len(weights)), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a gapless 0-based index in the shard in deterministic pseudo-random order.

    To avoid processing a whole shard in one task, rows are hashed into buckets, ranked within each bucket, and offset
    by the sizes of the preceding buckets. This reads the ``key`` and ``tie_break`` columns twice.

    Rows with the same key, including null, share a shard and get distinct slots. The ``tie_break`` columns order such
    rows and spread them across buckets; rows that still tie get adjacent slots in arbitrary order. Document text is
    not used. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    n_buckets = max(1, NUM_HASH_RANGES // len(_get_shard_weights(shards)))
    sort_key = F.struct(F.col(key).cast("string"), *tie_break)
    bucketed = wrap_input_row(
        df,
        shard=shard_for_key(key, shards),
        order=sort_key,
        stretch=F.pmod(F.xxhash64(sort_key), F.lit(n_buckets)),
    )
    bucket_sizes = bucketed.groupBy("shard", "stretch").agg(F.count("*").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("size")
    offsets = bucket_sizes.select("shard", "stretch", bucket_offset.alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("order"))
    ranked = bucketed.withColumn("rank", rank).join(
        F.broadcast(offsets), ["shard", "stretch"]
    )
    return unwrap_input_row(
        ranked.withColumn("slot", F.col("before") + F.col("rank") - 1),
        ["shard", "slot"],
    )


def plan_moves(
    df: DataFrame, old_shards: ShardSpec, new_shards: ShardSpec, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose shard differs between two layouts, with ``shard`` and ``new_shard``. Needs no shuffle.

    Rows with the same key, including null, move together. Document text is not used. Empty input gives empty output.
    Existing ``shard`` and ``new_shard`` columns are overwritten.
    """
    with_shards = wrap_input_row(
        df,
        shard=shard_for_key(key, old_shards),
        new_shard=shard_for_key(key, new_shards),
    )
    return unwrap_input_row(
        with_shards.filter("shard <> new_shard"), ["shard", "new_shard"]
    )


def write_shards(assigned: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the output of `assign_shards` to the ``shards`` table of a new run and read it back.

    The table is partitioned by shard, and each file holds consecutive slots in order. Nulls, long texts, duplicate rows
    and extra columns are written unchanged. Empty input gives an empty table.
    """
    with new_run(assigned.sparkSession, output_dir) as tables:
        ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        ordered.write.partitionBy("shard").parquet(tables.path("shards"))
    return assigned.sparkSession.read.schema(assigned.schema).parquet(
        tables.path("shards")
    )


def _get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive."
        )
    return {shard: float(weight) for shard, weight in weights.items()}
