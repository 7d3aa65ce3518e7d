"""Training sequences built by power-of-two decomposition (Pouransari et al. 2024, "Dataset Decomposition").

A document of 4096 + 4096 + 512 + 8 + 1 tokens becomes five sequences of exactly those lengths. Sequences of equal
length form a bucket and can be stacked into batches, so no padding is needed and no sequence spans two documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmine.llm.arrays import to_list_array, lengths_to_offsets
from shelfmine.llm.token_store import StorageLayout
from shelfmine.llm.tokenizing import SMALL_BATCH_CONF, TextEncoder, partition_documents
from shelfmine.session import preferring
from shelfmine.sources.results import Results, get_latest_run, new_run

_STORED_SCHEMA = "doc_id long, part int, start long, length long, doc_tokens long, rank long, ids array<int>"


@dataclass(frozen=True)
class PackedCorpus:
    """Persisted training sequences. Within each file, buckets are contiguous and sorted by descending length."""

    tables: Results

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PackedCorpus":
        """Open the latest fully written corpus under ``folder``."""
        return cls(get_latest_run(spark, folder))

    def sequences(self) -> DataFrame:
        """Return ``sequence_id, length, slot, doc_id, start, doc_tokens, ids``. Filter on ``length`` to prune buckets.

        ``start`` is the sequence's token offset in its document. ``slot`` is its zero-based index in its bucket, in
        packing order. ``sequence_id`` is a global index starting at the longest bucket. Neither index has gaps.
        """
        stored = self.tables.read("sequences")
        return stored.join(
            F.broadcast(self.tables.read("parts")), ["length", "part"]
        ).select(
            (F.col("first_id") + F.col("rank")).alias("sequence_id"),
            "length",
            (F.col("first_slot") + F.col("rank")).alias("slot"),
            *("doc_id", "start", "doc_tokens", "ids"),
        )

    def buckets(self) -> DataFrame:
        """Return ``length, sequences, tokens`` for each bucket, for planning a sequence length curriculum."""
        sizes = (
            self.tables.read("parts")
            .groupBy("length")
            .agg(F.sum("size").alias("sequences"))
        )
        return sizes.withColumn("tokens", F.col("length") * F.col("sequences"))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    max_length: int = 4096,
    folder: str | None = None,
    special_as_text: bool = False,
    ordered: bool = True,
) -> PackedCorpus:
    """Encode each text in full with the ``tokenizer`` file, append ``end_id``, and write the token ids as sequences.

    Each token belongs to exactly one sequence. The result is a new version under ``folder`` (default: the shared
    folder). Token ids are never shuffled. If ``ordered``, texts are first sorted by document id, so sequence numbering
    does not depend on how ``docs`` is partitioned. Otherwise the same sequences are numbered in input order, and the
    texts are not shuffled either. See `TextEncoder` for ``special_as_text``.

    A null or empty text produces one sequence containing only ``end_id``; a long text produces as many ``max_length``
    sequences as it can fill. Every row is packed, including duplicates. If ``ordered``, null ids sort last and ties on
    id are broken by a hash of the text. Empty input produces no sequences. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    spark = docs.sparkSession
    encoder = TextEncoder(spark, tokenizer, end_id, special_as_text)

    def split_into_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(max_length.bit_length(), np.int64)
        for rows, token_ids, doc_offsets in encoder.encode(batches):
            doc_tokens = np.diff(doc_offsets)
            doc_indices, buckets = decompose_into_buckets(doc_tokens, max_length)
            ranks = np.empty_like(buckets)
            for bucket, count in enumerate(np.bincount(buckets)):
                ranks[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
                bucket_counts[bucket] += count
            sequence_offsets = lengths_to_offsets(max_length >> buckets)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "part": rows["part"].take(doc_indices),
                    "start": sequence_offsets[:-1] - doc_offsets[doc_indices],
                    "length": np.diff(sequence_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "rank": ranks,
                    "ids": to_list_array(sequence_offsets, token_ids),
                }
            )

    with new_run(spark, folder) as tables, preferring(spark, SMALL_BATCH_CONF):
        sequences = partition_documents(docs, ordered=ordered).mapInArrow(
            split_into_sequences, _STORED_SCHEMA
        )
        bucketed = sequences.sortWithinPartitions(F.desc("length"), "rank")
        bucketed.write.options(**StorageLayout().writer_options()).parquet(
            tables.path("sequences")
        )
        sizes = (
            tables.read("sequences")
            .groupBy("length", "part")
            .agg(F.count("*").alias("size"))
        )
        offset_columns = {
            "first_id": F.sum("size").over(Window.orderBy(F.desc("length"), "part"))
            - F.col("size"),
            "first_slot": F.sum("size").over(
                Window.partitionBy("length").orderBy("part")
            )
            - F.col("size"),
        }
        tables.write("parts", sizes.withColumns(offset_columns))
    return PackedCorpus(tables)


def decompose_into_buckets(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document index and bucket, longest first per document. Bucket b has length ``max_length >> b``."""
    sequence_counts = doc_tokens[:, None] // (
        max_length >> np.arange(max_length.bit_length())
    )
    sequence_counts[:, 1:] &= 1
    return np.divmod(
        np.repeat(np.arange(sequence_counts.size), sequence_counts.ravel()),
        sequence_counts.shape[1],
    )
