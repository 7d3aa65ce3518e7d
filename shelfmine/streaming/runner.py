"""Shared infrastructure for streaming jobs: the file source, the output directory and query execution."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmine.session import preferring
from shelfmine.sources.keyed_table import KeyedTable
from shelfmine.sources.library import SCHEMAS, Library
from shelfmine.sources.versions import VersionStore
from shelfmine.workspace import new_scratch_path

REPLAY_BATCHES = 3
MIN_REPLAY_FILES = 9

# By default, Spark ignores files that are more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"

# Without a watermark, state grows unbounded, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSource:
    """Input location and trigger settings for a streaming job.

    ``inbox`` is the landing directory for Parquet files; if unset, the library's stored table is replayed
    in a few micro-batches. With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely;
    without one, it stops after processing all available data.
    """

    inbox: str | None = None
    files_per_batch: int = 1000
    interval: str | None = None


class StreamJob:
    """A streaming job that stores its checkpoint and tables in ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        source: StreamSource,
    ):
        self.library = Library(spark, input_dir)
        self.folder = output_dir or new_scratch_path(spark)
        self._spark = spark
        self._feed = source

    def arrivals(self, table_name: str) -> DataFrame:
        """Read the input as a stream, using the declared schema of ``table_name``."""
        source = self._feed if self._feed.inbox else self._replay(table_name)
        reader = self._spark.readStream.schema(SCHEMAS[table_name])
        return reader.options(
            maxFilesPerTrigger=source.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(source.inbox)

    def table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a keyed table in this job's output directory."""
        return KeyedTable(self._spark, f"{self.folder}/{name}", schema, key)

    def apply_updates(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
        self.run(stream.writeStream.outputMode("update").foreachBatch(process_batch))

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query from its checkpoint and wait for it to terminate."""
        trigger = (
            {"processingTime": self._feed.interval}
            if self._feed.interval
            else {"availableNow": True}
        )
        # A query copies the session config on start, so the original settings can be restored immediately.
        with preferring(self._spark, self._default_settings()):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
        query.awaitTermination()

    def _default_settings(self) -> dict[str, str]:
        """Return config defaults. Spark never coalesces state partitions, and the default 200 overload one machine."""
        sc = self._spark.sparkContext
        local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        return (
            _STATE_STORE_SETTINGS | local_settings
            if sc.master.startswith("local")
            else _STATE_STORE_SETTINGS
        )

    def _replay(self, table_name: str) -> StreamSource:
        """Write a stored table as stream input files, preserving row order. A restart reuses the same files."""
        replay_store = VersionStore(self._spark, f"{self.folder}/replay")
        if not replay_store.finished():
            df = self.library.table(table_name)
            replay_store.write(
                1, df, maxRecordsPerFile=math.ceil(df.count() / MIN_REPLAY_FILES)
            )
        replay_dir = replay_store.finished()[1]
        files = (
            self._spark.read.schema(SCHEMAS[table_name])
            .parquet(replay_dir)
            .inputFiles()
        )
        return StreamSource(
            replay_dir, files_per_batch=max(1, math.ceil(len(files) / REPLAY_BATCHES))
        )
