"""File operations missing from the DataFrame API, for any file system that Spark is configured to use."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class SparkPath:
    """A file or directory accessed through the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def in_full(self) -> str:
        """Return the fully qualified path, so that a catalog does not resolve it against its warehouse directory."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._path)

    def matching_folders(self) -> list[str]:
        """Expand this path as a glob and return the full paths of the matching directories."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
            if status.isDirectory()
        ]

    def file_uris(self, glob: str, name_filter: Callable[[str], object]) -> list[str]:
        """Return the URIs of the non-empty files in this directory that match ``glob`` and pass ``name_filter``."""
        statuses = self._files.listStatus(
            self._path, self._jvm.org.apache.hadoop.fs.GlobFilter(glob)
        )
        # Fetch all paths as a single string: one Py4J call per file would take minutes for a million files.
        jvm_paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            jvm_paths
        ).mkString("\0")
        matched = [
            statuses[i]
            for i, path in enumerate(joined_paths.split("\0"))
            if name_filter(path.rpartition("/")[2])
        ]
        return [
            status.getPath().toUri().toString()
            for status in matched
            if status.isFile() and status.getLen()
        ]

    def create_file(self) -> None:
        """Create an empty file."""
        self._files.create(self._path, False).close()

    def create_folder(self) -> str:
        """Create a directory and return its fully qualified URI. Raise `FileExistsError` if the path exists."""
        if self.exists():
            raise FileExistsError(f"{self._path.toString()} already exists.")
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def delete(self) -> None:
        """Delete the file or directory recursively."""
        self._files.delete(self._path, True)
