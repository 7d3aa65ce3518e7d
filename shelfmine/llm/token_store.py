"""Parquet storage for a tokenized corpus, with selective reads of documents, token ranges and metadata.

``documents`` has one row per document, sorted by ``doc_id`` across files, with the token ids in a list column. Its
offset columns increase monotonically, so they are delta-encoded, and filters on them can skip most data using row
group statistics and page indexes. ``parts`` holds the global start offset of each range partition. The number of
partitions is bounded, so reads never shuffle token ids.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmine.llm.arrays import to_list_array
from shelfmine.llm.tokenizing import SMALL_BATCH_CONF, TextEncoder, partition_documents
from shelfmine.session import preferring
from shelfmine.sources.results import Results, get_latest_run, new_run

_ENCODED_SCHEMA = "part_start long, part_end long, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings. A selective read scans at least one page.

    ``dictionary`` bit-packs each id to the width needed for the row group's vocabulary, and usually produces smaller
    files. ``delta`` needs no dictionary page, so each page can be decoded independently.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, bool | int | str]:
        """Return Spark's Parquet writer options. Parquet v2 delta-encodes integers that have no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are encoded by dictionary or delta, not by {self.encoding!r}."
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a stored tokenized corpus. ``start`` is a document's token offset within the whole corpus."""

    tables: Results

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str) -> "TokenStore":
        """Open the latest fully written store under ``base_dir``."""
        return cls(get_latest_run(spark, base_dir))

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` and any ``metadata``. Filters on ``doc_id`` skip unrelated pages."""
        return self._placed(self.tables.read("documents"))

    def metadata(self) -> DataFrame:
        """Return `documents` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in the range ``[start, stop)`` as one ``doc_id, start, ids`` row per document."""
        parts = self.tables.read("parts").filter(
            (F.col("first") < stop) & (F.col("first") + F.col("size") > start)
        )
        low, high = parts.agg(
            F.min(F.struct("part", "first")), F.max(F.struct("part", "first"))
        ).first()
        predicate = F.lit(False)
        if low and start < stop:
            part = F.col("part")
            from_start = (part > low.part) | (F.col("part_end") > start - low.first)
            before_stop = (part < high.part) | (F.col("part_start") < stop - high.first)
            predicate = part.between(low.part, high.part) & from_start & before_stop
        first = F.greatest("start", F.lit(start))
        end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        ids = F.slice(
            "ids", (first - F.col("start") + 1).cast("int"), (end - first).cast("int")
        )
        documents = self._placed(self.tables.read("documents").filter(predicate))
        return documents.select("doc_id", first.alias("start"), ids.alias("ids"))

    def _placed(self, docs: DataFrame) -> DataFrame:
        return docs.join(F.broadcast(self.tables.read("parts")), "part").select(
            "doc_id",
            (F.col("first") + F.col("part_start")).alias("start"),
            (F.col("part_end") - F.col("part_start")).alias("n_tokens"),
            "ids",
            *(["metadata"] if "metadata" in docs.columns else []),
        )


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    base_dir: str | None = None,
    metadata_cols: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
    special_as_text: bool = False,
) -> TokenStore:
    """Tokenize each document, append ``eos_id``, and write the token ids in ``doc_id`` order.

    The store is written as a new version under ``base_dir``, which defaults to the shared directory. ``metadata_cols``
    are stored in a ``metadata`` struct; other columns are ignored. See `TextEncoder` for ``special_as_text``.

    Null or empty text is stored as just the EOS id, and long text is not truncated. Rows are not deduplicated: null
    ``doc_id`` values sort last, and ties are ordered by a hash of the text. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = TextEncoder(spark, tokenizer_path, eos_id, special_as_text)
    sorted_docs = partition_documents(
        docs, [F.struct(*metadata_cols).alias("metadata")] if metadata_cols else []
    )
    schema = StructType(
        [*sorted_docs.drop("text").schema, *StructType.fromDDL(_ENCODED_SCHEMA)]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_offset = 0
        for batch, ids, offsets in encoder.encode(batches):
            encoded = [
                base_offset + offsets[:-1],
                base_offset + offsets[1:],
                to_list_array(offsets, ids),
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *encoded], schema.names
            )
            base_offset += len(ids)

    with new_run(spark, base_dir) as tables, preferring(spark, SMALL_BATCH_CONF):
        sorted_docs.mapInArrow(encode_partition, schema).write.options(
            **options
        ).parquet(tables.path("documents"))
        sizes = (
            tables.read("documents")
            .groupBy("part")
            .agg(F.max("part_end").alias("size"))
        )
        tables.write(
            "parts",
            sizes.withColumn(
                "first", F.sum("size").over(Window.orderBy("part")) - F.col("size")
            ),
        )
    return TokenStore(tables)
