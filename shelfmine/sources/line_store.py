"""A persistent store of deduplicated lines, bucketed so that chapter operations do not shuffle text.

Lines are stored as Parquet, bucketed and sorted by book and block to match the window partitioning in
`operators.lines`. This also distributes a large book across all buckets. Each load atomically appends a run containing
only its new lines. Concurrent loads are not supported.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.filesystem import SparkPath
from shelfmine.operators.lines import BLOCK_KEY, deduplicate_lines, line_block_id
from shelfmine.sources.results import (
    Results,
    list_completed_runs,
    get_latest_run,
    new_run,
)

# Session config key for the path of a line store to read instead of the table of downloaded lines.
STORE_SETTING = "spark.shelfmine.lineStore"
BYTES_PER_BUCKET = 128 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000

_STORE_SCHEMA = (
    "book_id bigint, line_no bigint, text string, fetched_at timestamp, block bigint"
)
_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


@dataclass(frozen=True)
class LineStore:
    """A bucketed table of deduplicated lines, stored in ``folder``."""

    spark: SparkSession
    folder: str

    def lines(self) -> DataFrame:
        """Return the deduplicated lines, partitioned by book and ``block``. Later loads do not change the result."""
        num_buckets = self._buckets()
        run_names = ",".join(run.folder.rpartition("/")[2] for run in self._loads())
        location = f"{SparkPath(self.spark, str(self.folder)).in_full()}/{{{run_names}}}/lines".replace(
            "'", "\\'"
        )
        bucket_spec = f"CLUSTERED BY (book_id, block) SORTED BY (book_id, block, line_no) INTO {num_buckets} BUCKETS"
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_STORE_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def received(self) -> DataFrame:
        """Return ``book_id, rows``: each book's input row count across all loads, including duplicates."""
        return (
            self._table("received").groupBy("book_id").agg(F.sum("rows").alias("rows"))
        )

    def load(self, downloads_df: DataFrame, num_buckets: int | None = None) -> None:
        """Append the new lines in ``downloads_df``, which must be a file scan. Previously loaded files are skipped.

        The first load fixes ``num_buckets``, which by default is derived from its input size.
        """
        df = downloads_df.select(
            "*", *(f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS)
        )
        previous_runs = self._loads()
        if previous_runs:
            df = df.join(self._table("files"), _FILE_METADATA_COLUMNS, "left_anti")
        lines_df = deduplicate_lines(df.drop(*_FILE_METADATA_COLUMNS)).select(
            "*", line_block_id()
        )
        if previous_runs:
            if df.isEmpty():
                return
            lines_df = lines_df.join(self.lines(), ["book_id", "line_no"], "left_anti")
            num_buckets = self._buckets()
        with new_run(
            self.spark, self.folder
        ) as run, self._catalog_entry() as table_name:
            row_counts_df = df.groupBy("book_id").agg(F.count("*").alias("rows"))
            files_df = run.write_all(
                files=df.select(_FILE_METADATA_COLUMNS).distinct(),
                received=row_counts_df,
            )["files"]
            estimated_buckets = math.ceil(
                (files_df.agg(F.sum("file_size")).first()[0] or 0) / BYTES_PER_BUCKET
            )
            num_buckets = num_buckets or min(
                max(estimated_buckets, MIN_BUCKETS), MAX_BUCKETS
            )
            run.write(
                "layout",
                self.spark.range(1, numPartitions=1).select(
                    F.lit(num_buckets).alias("buckets")
                ),
            )
            writer = (
                lines_df.repartition(num_buckets, *BLOCK_KEY)
                .write.bucketBy(num_buckets, *BLOCK_KEY)
                .sortBy(*BLOCK_KEY, "line_no")
            )
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=SparkPath(self.spark, run.path("lines")).in_full(),
            )

    def _loads(self) -> list[Results]:
        return list_completed_runs(self.spark, self.folder)

    def _buckets(self) -> int:
        return get_latest_run(self.spark, self.folder).read("layout").first().buckets

    def _table(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(*(run.path(table_name) for run in self._loads()))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark reads bucketing metadata only from its catalog."""
        table_name = f"shelfmine_lines_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
