"""Versioned folders that become visible only once committed.

All of the library's storage goes through this module. Each write attempt gets its own folder and commits by creating
Spark's ``_SUCCESS`` marker, so an interrupted job exposes no partial output and existing data is never overwritten.
"""

import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmine.filesystem import SparkPath

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")


class VersionStore:
    """Manages the versions under ``folder``, on any file system that Spark can write to. Assumes a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._written: dict[int, str] = {}
        self._complete: set[str] = set()

    def finished(self) -> dict[int, str]:
        """Map each committed version number to its folder, in ascending order."""
        committed = {}
        for name in SparkPath(self._spark, self._folder).names():
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            marker_path = f"{self._folder}/{name}/{_SUCCESS_MARKER}"
            if match and (
                name in self._complete or SparkPath(self._spark, marker_path).exists()
            ):
                self._complete.add(name)
                committed[int(match[1])] = f"{self._folder}/{name}"
        return dict(sorted(committed.items()))

    def next_number(self) -> int:
        """Return the latest committed version number plus one."""
        return max(self.finished(), default=0) + 1

    def new_folder(self, version: int) -> str:
        """Return a unique folder path for an attempt to write ``version``."""
        return f"{self._folder}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def finish(self, folder: str) -> None:
        """Commit a multi-table version by creating its success marker."""
        SparkPath(self._spark, f"{folder}/{_SUCCESS_MARKER}").create_file()

    def write(
        self,
        version: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: int | str,
    ) -> DataFrame:
        """Write ``df`` as ``version`` and read it back."""
        folder = self.new_folder(version)
        writer = df.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(list(partition_by)).parquet(folder)
        self._written[version] = folder
        return self._spark.read.schema(df.schema).parquet(folder)

    def discard_own(self, before: int, keep: Collection[int] = ()) -> None:
        """Delete the versions older than ``before`` that this instance wrote, except those in ``keep``."""
        for version in [
            version
            for version in self._written
            if version < before and version not in keep
        ]:
            SparkPath(self._spark, self._written.pop(version)).delete()
