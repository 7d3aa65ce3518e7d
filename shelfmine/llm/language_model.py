"""Text scoring with an n-gram model that is trained on the corpus and may be as large as the corpus itself.

N-grams are not pruned, and the model is never collected or broadcast. Texts are tokenized once, in blocks. Each block
counts its n-grams, Spark aggregates the counts by key range, and each block receives the totals for only the n-grams
it contains. It uses them to build and traverse the part of the automaton that is reachable from its texts.

Nearly every token starts a new trigram, so n-grams are shuffled as one packed row per block and key range rather than
one row each. A frequent n-gram occurs in every block, so counts are pre-aggregated in groups of blocks ("teams") to
limit the fan-in of its key range. The ``sender`` column identifies the source of a row of partial counts.

A model can also be persisted as the total counts of each key range. When new texts are scored, those counts are
aggregated with the blocks' counts as additional senders.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfmine.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    factorize,
    stable_argsort,
    iter_text_blocks,
)
from shelfmine.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Ngrams,
    Smoothing,
    extract_ngrams,
    tokenize,
)
from shelfmine.session import SHUFFLE_CLEANUP_SETTINGS, preferring
from shelfmine.sources.results import Results, get_latest_run, new_run
from shelfmine.workspace import stage

BLOCK_BYTES = 4 << 20
TOKENS_PER_RANGE = 1 << 20
# Approximate maximum fan-in of an aggregation: the blocks in a group (64 GB of text), or the groups in a petabyte.
BLOCKS_PER_GROUP = 1 << 14

# Each block is a single row, so it is never split. Small row groups keep readers from loading many blocks at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": 1,
}

_COUNT_OVERFLOW = 255
_BLOCK_SCHEMA = "doc_id array<long>, train array<boolean>, labels binary, hashes binary, tokens long"
_PARTIAL_COUNT_SCHEMA = (
    "sender long, key_range long, keys binary, counts binary, large_counts binary"
)
_TOTAL_COUNT_SCHEMA = "sender long, key_range long, counts binary, large_counts binary, occurrences long, types long"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Persisted n-gram counts of a corpus, used to score other texts without retraining."""

    tables: Results

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Open the latest fully written model under ``folder``."""
        return cls(get_latest_run(spark, folder))

    @cached_property
    def sizes(self) -> dict[int, int]:
        """The number of distinct n-grams of each length, from 1 up to the model's order."""
        return dict(sorted(self.tables.read("sizes").collect()))

    def score(self, docs: DataFrame, smoothing: Smoothing = Smoothing()) -> DataFrame:
        """Score ``docs`` as `score_documents` would if they were held out from the model's training corpus."""
        return score_documents(docs, F.lit(False), len(self.sizes), smoothing, self)


def train_language_model(
    docs: DataFrame, folder: str | None = None, order: int = 3
) -> LanguageModel:
    """Count the n-grams of all texts and write them as a new version under ``folder`` (default: the shared folder).

    Null texts are treated as empty, long texts are not truncated, and duplicate rows are each counted. Empty input
    produces a model with an empty vocabulary. Only the ``text`` column is read.
    """
    if order < 1:
        raise ValueError("The order of the model must be at least 1.")
    spark = docs.sparkSession
    blocks, n_ranges, n_groups = _build_token_blocks(
        docs.select(F.lit(None).alias("doc_id"), "text"), F.lit(True)
    )

    def sum_key_range(rows: pa.Table) -> pa.Table:
        (keys, counts), sender = _sum_counts_by_key(rows), pa.scalar(
            -1 - rows["key_range"][0].as_py()
        )
        return pa.table(
            _partition_by_key_range(
                sender, keys[counts > 0], counts[counts > 0], n_ranges * n_groups
            )
        )

    with new_run(spark, folder) as tables, preferring(spark, SHUFFLE_CLEANUP_SETTINGS):
        sizes = []
        for n in range(1, order + 1):
            block_counts = _count_within_blocks(blocks, n, n_ranges)
            partial_counts = (
                block_counts
                if n_groups == 1
                else _combine_group_counts(
                    _group_senders(block_counts, n_groups), n_ranges * n_groups
                )
            )
            totals = partial_counts.groupBy("key_range").applyInArrow(
                sum_key_range, _PARTIAL_COUNT_SCHEMA
            )
            stored = tables.write(f"ngrams_{n}", totals, **_SMALL_ROW_GROUP_OPTIONS)
            sizes.append(
                stored.selectExpr(
                    f"{n} AS n", "zeroifnull(sum(length(counts))) AS ngrams"
                )
            )
        tables.write("sizes", reduce(DataFrame.union, sizes))
    return LanguageModel(tables)


def score_documents(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Train on the rows where ``train`` is true, on top of an optional stored ``model``, and score every text in full.

    Tokens are words, with A to Z lowercased, plus one end token. Returns ``doc_id``, ``held_out`` (not trained on),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10 probability under add-one
    unigrams (``base_score``) and under the model (``score``), and the model's per-token ``perplexity``.

    A null text is treated as empty and has only the end token. A long text gets its own block. A null ``train`` means
    held out. Duplicate rows are each trained on and scored, and ids are only passed through. Without training data,
    every token is unknown and scores are zero. Empty input produces empty output. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("The order of the model must be at least 1.")
    if model and order > len(model.sizes):
        raise ValueError(
            f"The stored model has the order {len(model.sizes)}, but {order} was asked for."
        )
    blocks, n_ranges, n_groups = _build_token_blocks(
        docs, train, max(model.sizes.values()) if model else 0
    )

    def compute_training_counts(n: int) -> DataFrame:
        partial_counts = _count_within_blocks(blocks, n, n_ranges)
        if model:
            partial_counts = partial_counts.union(
                _load_model_counts(model, n, n_ranges)
            )
        total_counts = (
            _aggregate_counts(partial_counts)
            if n_groups == 1
            else _aggregate_counts_two_level(partial_counts, n_ranges, n_groups)
        )
        return stage(
            total_counts.withColumnRenamed("sender", "block").withColumn("n", F.lit(n)),
            _SMALL_ROW_GROUP_OPTIONS,
        )

    # Clean up the shuffle files for each n-gram length before writing those for the next.
    with preferring(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        counts_by_order = [compute_training_counts(n) for n in range(order, 0, -1)]
    train_tokens, vocab_size = (
        total or 0
        for total in counts_by_order[-1]
        .agg(F.sum("occurrences"), F.sum("types"))
        .first()
    )

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        levels = _extract_block_ngrams(block, order)
        counts = []
        for n, level in enumerate(levels, start=1):
            level_totals = totals.filter(pc.field("n") == n).sort_by("key_range")
            counts.append(np.empty(len(level.keys), np.int64))
            counts[-1][stable_argsort(_assign_key_ranges(level.keys, n_ranges))] = (
                _unpack_counts(level_totals)
            )
        return _score_block(block, levels, counts, train_tokens, vocab_size, smoothing)

    totals = (
        reduce(DataFrame.union, counts_by_order)
        .filter("block >= 0")
        .drop("occurrences", "types")
    )
    scored = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _build_token_blocks(
    docs: DataFrame, train: Column, n_stored_ngrams: int = 0
) -> tuple[DataFrame, int, int]:
    """Return the staged token blocks and the numbers of key ranges and groups to use for aggregating their counts."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(train, F.lit(False)).alias("train"),
        F.col("text").cast("string"),
    )
    tokenized = texts.mapInArrow(_tokenize_blocks, _BLOCK_SCHEMA)
    blocks = stage(
        tokenized.withColumn("block", F.monotonically_increasing_id()),
        _SMALL_ROW_GROUP_OPTIONS,
    )
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.zeroifnull(F.sum("tokens"))).first()
    n_groups = max(math.ceil(n_blocks / BLOCKS_PER_GROUP), 1)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks,
        math.ceil(
            max((n_tokens + n_stored_ngrams) / TOKENS_PER_RANGE, n_partitions)
            / n_groups
        ),
        n_groups,
    )


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], BLOCK_BYTES)
    ):
        arrays = dict(zip(["labels", "hashes"], tokenize(rows["text"])))
        list_columns = {
            name: to_list_array(lengths_to_offsets([len(rows)]), rows[name])
            for name in ("doc_id", "train")
        }
        binary_columns = {
            name: to_binary_array(lengths_to_offsets([len(values)]), values)
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            list_columns | binary_columns | {"tokens": [len(arrays["labels"])]}
        )


def _extract_block_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> list[Ngrams]:
    return extract_ngrams(
        order,
        from_binary_array(block["labels"], np.int32),
        from_binary_array(block["hashes"], np.uint64),
    )


def _get_text_offsets(labels: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(labels == END_TOKEN) + 1)


def _assign_key_ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((keys >> 32) * n_ranges >> 32).view(np.int64)


def _pack_counts(offsets: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """Encode ragged counts as one byte each, storing the few that overflow in a second column."""
    is_large = counts >= _COUNT_OVERFLOW
    return {
        "counts": to_binary_array(
            offsets, np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8)
        ),
        "large_counts": to_binary_array(
            lengths_to_offsets(is_large)[offsets], counts[is_large]
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary_array(rows["counts"], np.uint8).astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = from_binary_array(
        rows["large_counts"], np.int64
    )
    return counts


def _count_within_blocks(blocks: DataFrame, n: int, n_ranges: int) -> DataFrame:
    """Return all of each block's ``n``-grams with their counts in its training texts, as `_PARTIAL_COUNT_SCHEMA` rows."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            levels = _extract_block_ngrams(block, n)
            keys = levels[-1].keys
            ending_at = levels[-1].ending_at
            train = block["train"][0].values.to_numpy(zero_copy_only=False)
            train_mask = np.repeat(
                train, np.diff(_get_text_offsets(levels[0].ending_at))
            ) & (ending_at >= 0)
            yield _partition_by_key_range(
                block["block"][0],
                keys,
                np.bincount(ending_at[train_mask], minlength=len(keys)),
                n_ranges,
            )

    return blocks.drop("doc_id").mapInArrow(count_ngrams, _PARTIAL_COUNT_SCHEMA)


def _load_model_counts(model: LanguageModel, n: int, n_ranges: int) -> DataFrame:
    """Load the model's ``n``-grams as `_PARTIAL_COUNT_SCHEMA` rows. Their sender ids are negative, unlike block ids."""

    def split_by_key_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for stored_row in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            keys = from_binary_array(stored_row["keys"], np.uint64)
            yield _partition_by_key_range(
                stored_row["sender"][0], keys, _unpack_counts(stored_row), n_ranges
            )

    return model.tables.read(f"ngrams_{n}").mapInArrow(
        split_by_key_range, _PARTIAL_COUNT_SCHEMA
    )


def _aggregate_counts(partial_counts: DataFrame) -> DataFrame:
    """For each input row, return the counts of its keys summed over all senders."""

    def aggregate_key_range(rows: pa.Table) -> pa.Table:
        # Swap bytes because keys in the same range share their leading bits, which makes those useless for sorting.
        _, key_indices = factorize(
            from_binary_array(rows["keys"], np.uint64).byteswap()
        )
        totals = np.bincount(key_indices, _unpack_counts(rows)).astype(np.int64)
        return _build_total_count_rows(
            rows, totals[key_indices], totals.sum(), np.count_nonzero(totals)
        )

    return partial_counts.groupBy("key_range").applyInArrow(
        aggregate_key_range, _TOTAL_COUNT_SCHEMA
    )


def _aggregate_counts_two_level(
    partial_counts: DataFrame, n_ranges: int, n_groups: int
) -> DataFrame:
    """Run `_aggregate_counts` in two levels. Each group acts as one sender, over ``n_groups`` times as many ranges."""

    def distribute_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        _, key_indices = np.unique(
            from_binary_array(rows["keys"], np.uint64), return_inverse=True
        )
        n_occurrences, n_types = (
            pc.sum(totals[name]).as_py() for name in ("occurrences", "types")
        )
        return _build_total_count_rows(
            rows,
            _unpack_counts(totals.sort_by("key_range"))[key_indices],
            n_occurrences,
            n_types,
        )

    grouped_counts = _group_senders(partial_counts, n_groups)
    total_counts = _aggregate_counts(
        _combine_group_counts(grouped_counts, n_ranges * n_groups)
    )
    total_counts = total_counts.withColumn(
        "team_range", F.expr(f"key_range DIV {n_groups}")
    )
    return grouped_counts.cogroup(
        total_counts.groupBy("sender", "team_range")
    ).applyInArrow(distribute_totals, _TOTAL_COUNT_SCHEMA)


def _group_senders(partial_counts: DataFrame, n_groups: int) -> GroupedData:
    return partial_counts.withColumn(
        "team", F.pmod(F.xxhash64("sender"), F.lit(n_groups))
    ).groupBy("team", "key_range")


def _combine_group_counts(grouped_counts: GroupedData, n_ranges: int) -> DataFrame:
    def combine(rows: pa.Table) -> pa.Table:
        return pa.table(
            _partition_by_key_range(
                rows["team"][0], *_sum_counts_by_key(rows), n_ranges
            )
        )

    return grouped_counts.applyInArrow(combine, _PARTIAL_COUNT_SCHEMA)


def _sum_counts_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of ``rows`` in ascending order, and their summed counts."""
    keys, key_indices = np.unique(
        from_binary_array(rows["keys"], np.uint64), return_inverse=True
    )
    return keys, np.bincount(key_indices, _unpack_counts(rows)).astype(np.int64)


def _partition_by_key_range(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Pack a sender's distinct ``keys`` and ``counts`` into one row per key range, preserving key order in each row."""
    key_range = _assign_key_ranges(keys, n_ranges)
    order = stable_argsort(key_range)
    offsets = np.append(
        np.flatnonzero(np.diff(key_range[order], prepend=-1)), len(keys)
    )
    return pa.record_batch(
        {
            "sender": pa.repeat(sender, len(offsets) - 1),
            "key_range": key_range[order[offsets[:-1]]],
            "keys": to_binary_array(offsets, keys[order]),
            **_pack_counts(offsets, counts[order]),
        }
    )


def _build_total_count_rows(
    rows: pa.Table, totals: np.ndarray, n_occurrences: int, n_types: int
) -> pa.Table:
    """Pack the ``totals`` for each row's keys. Only the lowest sender gets the range's stats, to avoid double counting."""
    is_min_sender = np.arange(len(rows)) == rows["sender"].to_numpy().argmin()
    return pa.table(
        {
            "sender": rows["sender"],
            "key_range": rows["key_range"],
            **_pack_counts(
                lengths_to_offsets(pc.binary_length(rows["keys"]).to_numpy() // 8),
                totals,
            ),
            "occurrences": is_min_sender * n_occurrences,
            "types": is_min_sender * n_types,
        }
    )


def _score_block(
    block: pa.Table,
    levels: list[Ngrams],
    counts: list[np.ndarray],
    train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> pa.Table:
    labels = levels[0].ending_at
    unigram_total = train_tokens + vocab_size + 1
    offsets = _get_text_offsets(labels)
    automaton = BackoffAutomaton.over(levels, counts, unigram_total, smoothing)
    return pa.table(
        {
            "doc_id": block["doc_id"][0].values,
            "held_out": pc.invert(block["train"][0].values),
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(lengths_to_offsets((counts[0] > 0)[labels])[offsets]),
            "train_tokens": np.full(len(offsets) - 1, train_tokens),
            "base_score": np.add.reduceat(
                np.log10((counts[0] + 1) / unigram_total)[labels], offsets[:-1]
            ),
            "score": np.add.reduceat(automaton.traverse(labels), offsets[:-1]),
        }
    )
