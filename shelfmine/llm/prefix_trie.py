"""Build a prefix trie of conversations to find shared prefixes and measure how much text prefix caching would save.

Each conversation is encoded as a path of digests, one per turn, so no text is shuffled. Spark range-partitions and
sorts the paths, and `prefix_forest` converts each sorted run into branches. The few nodes on run boundaries are sorted
and merged the same way until the remainder fits in one run. Frequent prefixes are therefore spread across tasks and do
not cause skew.

Long conversations have one path per segment. Each path starts with a digest of all preceding segments (its *stem*), so
deeper segments form separate tries. These are built first, and their totals become weights of the paths above them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmine.llm.conversations import (
    DIGEST_BYTES,
    SEGMENT_KEY,
    segment_conversations,
    normalize_turns,
    sha256_by_key,
    turn_digest,
)
from shelfmine.llm.prefix_forest import WEIGHT_COLUMNS, Node, build_forest
from shelfmine.operators.skew import salted_join
from shelfmine.workspace import stage

# Paths per run, as a multiple of the maximum path length in digests. A run leaves at most two open nodes per digest.
RUN_FACTOR = 16
PIECE_BITS = 12

_PATH_COLUMNS = ["path", "chars", "first_depth", *WEIGHT_COLUMNS]
_FOREST_SCHEMA = pa.schema(
    {"path": pa.binary(), "chars": pa.list_(pa.int32())}
    | dict.fromkeys(["first_depth", *WEIGHT_COLUMNS], pa.int64())
    | {
        "is_open": pa.bool_(),
        "node": pa.binary(),
        "parent": pa.binary(),
        "saved": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A materialized trie of ``branches`` (see `build_forest`). ``ends`` maps each ``conv_id`` to its last ``node``.

    A node is a distinct prefix of turns, and its members are the conversations that start with that prefix. Results
    identify a node by its minimum member ID and its depth, which also locate its text.
    """

    branches: DataFrame
    ends: DataFrame

    def nodes(self) -> DataFrame:
        """Return ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, n_chars`` per node.

        ``n_chars`` is the length of the node's last turn in code points. ``saved_tokens`` is the sum of
        ``(n_convs - 1) * n_chars`` over its subtree, which has ``n_leaves`` leaves. The root has depth 0, no text and
        no parent.
        """
        parents = self.branches.where("n_children > 0").selectExpr(
            "node parent", "conv_id above", "n_children siblings"
        )
        with_parents = salted_join(
            self.branches, parents, ["parent"], ["node"], size="siblings"
        )
        nodes = with_parents.select(
            "*", F.posexplode("saved").alias("step", "saved_tokens")
        )
        step = F.col("step")
        # Drop the stems of deeper segments, which duplicate the last node of the previous segment.
        return nodes.where("step > 0 OR first_depth = 0 OR parent IS NOT NULL").select(
            "conv_id",
            (F.col("first_depth") + step).alias("depth"),
            F.when(step == 0, F.col("above"))
            .otherwise(F.col("conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            _child_count_at(step).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.get("chars", step).cast("long").alias("n_chars"),
        )

    def last_nodes(self) -> DataFrame:
        """Return each conversation's last node as ``conv_id, node_conv_id, depth``. Only duplicates share one."""
        nodes = self._lowest_nodes().withColumnRenamed("conv_id", "node_conv_id")
        return salted_join(
            self.ends, nodes, ["node"], ["conv_id"], size="n_convs"
        ).drop("node", "n_convs")

    def end_checksums(self) -> DataFrame:
        """Return ``conv_id, depth, sha256`` for each node at which at least one conversation ends.

        The checksum covers the IDs of those conversations, comma-separated in ascending order. IDs are
        range-partitioned and concatenated in chunks, so only the hashing of a hot node runs in a single task.
        """
        sorted_ends = self.ends.repartitionByRange(
            "node", "conv_id"
        ).sortWithinPartitions("node", "conv_id")
        chunked_ends = sorted_ends.withColumn(
            "piece", F.shiftright(F.monotonically_increasing_id(), PIECE_BITS)
        )
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunks = chunked_ends.groupBy("node", "piece").agg(joined_ids.alias("text"))
        return (
            self._lowest_nodes()
            .join(sha256_by_key(chunks, "node", ["piece"], ","), "node")
            .drop("node", "n_convs")
        )

    def _lowest_nodes(self) -> DataFrame:
        return self.branches.selectExpr(
            "node", "conv_id", "first_depth + size(saved) - 1 AS depth", "n_convs"
        )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id, turn, role, text`` rows. Turns are equal if their role and text match.

    Rows are ordered by ``turn`` (nulls first), with ties broken by role and then digest. Duplicate rows count as
    separate turns. Null roles and texts are treated as empty, and rows with a null ``conv_id`` are ignored. Texts and
    conversations may have any length. IDs in ``conv_ids`` that have no rows are members of the root only. With no
    conversations, the trie is empty and has no root. Other columns are ignored.
    """
    digest = turn_digest(F.col("role"), F.col("text")).alias("digest")
    chars = F.length("text").alias("chars")
    digests = stage(
        normalize_turns(turns).select("conv_id", "turn", "role", digest, chars)
    )
    unsplit, split, segment_length = segment_conversations(digests, conv_ids)
    paths = _paths(unsplit, F.lit("00" * DIGEST_BYTES), segment_length)
    if split is not None:
        split_paths = stage(
            _paths(
                split.join(_compute_prefix_digests(split), SEGMENT_KEY),
                F.col("stem"),
                segment_length,
            )
        )
        paths = paths.unionByName(_add_subtree_weights(split_paths, segment_length))
    paths = stage(paths)
    path_hash = F.unhex(F.substring(F.sha2("path", 256), 1, 2 * DIGEST_BYTES)).alias(
        "node"
    )
    return PrefixTrie(
        _build_branches(paths, segment_length),
        paths.where("is_last").select("conv_id", path_hash),
    )


def _child_count_at(step: Column) -> Column:
    """Return the child count of the node at ``step`` in a branch. Every node except the deepest has one child."""
    return F.when(step < F.array_size("saved") - 1, 1).otherwise(F.col("n_children"))


def _paths(segments: DataFrame, stem: Column, length: int) -> DataFrame:
    weights = {"n_convs": 1, "n_children": 0, "n_leaves": 0, "saved_below": 0}
    return segments.select(
        *SEGMENT_KEY,
        (F.col("segment") == F.col("n_segments") - 1).alias("is_last"),
        F.unhex(F.concat(stem, F.array_join("turns.digest", ""))).alias("path"),
        F.array_prepend("turns.chars", 0).alias("chars"),
        (F.col("segment") * length).alias("first_depth"),
        *(F.lit(value).cast("long").alias(name) for name, value in weights.items()),
    )


def _compute_prefix_digests(segments: DataFrame) -> DataFrame:
    """Return ``conv_id, segment, stem``. The stem is the XOR of the preceding segments, each hashed with its index."""
    digests = segments.select(
        *SEGMENT_KEY,
        F.sha2(F.concat_ws(":", "segment", "turns.digest"), 256).alias("digest"),
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    words = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in range(1, 2 * DIGEST_BYTES, 8)
    )
    stem = F.concat(
        *(
            F.lpad(F.hex(F.zeroifnull(F.bit_xor(word).over(preceding_window))), 8, "0")
            for word in words
        )
    )
    return digests.select(*SEGMENT_KEY, stem.alias("stem"))


def _add_subtree_weights(paths: DataFrame, length: int) -> DataFrame:
    """Add the child counts, leaf counts and savings of deeper segments' subtries to the paths of long conversations.

    Each subtrie is attributed only to its minimum member ID, so every ancestor counts it exactly once.
    """
    deeper_paths = paths.where("segment > 0").withColumn(
        "n_children", (~F.col("is_last")).cast("long")
    )
    root_branches = _build_branches(deeper_paths, length).where(F.isnull("parent"))
    subtries = root_branches.withColumn(
        "segment", F.expr(f"first_depth DIV {length} - 1")
    )
    suffix_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("segment"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weights = {
        "n_children": _child_count_at(F.lit(0)),
        "n_leaves": F.sum("n_leaves").over(suffix_window),
        "saved_below": F.sum(F.get("saved", 0)).over(suffix_window),
    }
    weighted = paths.select(*SEGMENT_KEY).join(subtries, SEGMENT_KEY, "left")
    weighted = weighted.select(
        *SEGMENT_KEY,
        *(F.zeroifnull(weight).alias(name) for name, weight in weights.items()),
    )
    return paths.drop(*weights).join(weighted, SEGMENT_KEY)


def _build_branches(paths: DataFrame, length: int) -> DataFrame:
    """Build all branches of the staged ``paths``. Each merge level is staged and shrinks the input severalfold."""
    spark = paths.sparkSession
    run_size = RUN_FACTOR * (length + 1)
    levels = []
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    while n_paths := paths.count():
        if is_only_run := n_paths <= run_size:
            partitioned = paths.select(_PATH_COLUMNS).repartition(1)
        else:
            partitioned = paths.select(_PATH_COLUMNS).repartitionByRange(
                min(n_paths // run_size, max_partitions), "path", "conv_id"
            )
        build_batches = partial(_build_forest_batches, run_size, is_only_run)
        level = stage(
            partitioned.sortWithinPartitions("path", "conv_id").mapInArrow(
                build_batches, from_arrow_schema(_FOREST_SCHEMA)
            )
        )
        levels.append(level.where("NOT is_open"))
        paths = level.where("is_open")
    forest = reduce(
        DataFrame.union, levels or [spark.createDataFrame(_FOREST_SCHEMA.empty_table())]
    )
    return forest.drop("path", "is_open", "saved_below")


def _build_forest_batches(
    run_size: int, is_everything: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nodes = (Node(**row) for batch in batches for row in batch.to_pylist())
    while run := list(islice(nodes, run_size)):
        yield pa.RecordBatch.from_pylist(
            build_forest(run, is_everything), _FOREST_SCHEMA
        )
