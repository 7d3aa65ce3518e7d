"""Read and write folders of UTF-8 text files, one document per file."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfmine.filesystem import SparkPath

# Matches what must be escaped in a file name: "/", null bytes, the names "." and "..", and names that Hadoop treats as
# checksum files. A percent sign is escaped only where it could be mistaken for one of these escape sequences.
_UNSAFE_FILENAME_PATTERN = re.compile(
    r"[/\x00]|^\.(?=\.?\Z|.*\.crc\Z)|%(?=00|25|2E|2F)", re.DOTALL
)
_ESCAPES = {"%00": "\x00", "%2E": ".", "%2F": "/", "%25": "%"}

# Spark skips files that start with "_" or "." or are marked as being copied, and cannot open names with ":".
_SPARK_UNREADABLE_PATTERN = r"^[_.]|:|\._COPYING_$"
_TEMP_SUFFIX = ".shelfmine-draft"


def read_text_folder(
    spark: SparkSession, folder: str, escaped_names: bool = False
) -> DataFrame:
    """Read each non-empty file in a folder or glob, regardless of name, as ``doc_id, text``, preserving every byte.

    Files that Spark cannot scan are read through Arrow, also on the executors. Only subfolders and Hadoop checksum
    files are skipped. If ``escaped_names`` is set, the percent-encoding applied by `write_text_folder` is decoded.
    """
    folder = str(folder)
    if SparkPath(spark, folder).is_folder():
        folders, glob = [folder], "*"
    else:
        parent, _, glob = folder.rpartition("/")
        folders = SparkPath(spark, parent or ".").matching_folders()
        if not folders or not (
            re.search(r"[*?\[{]", folder) or SparkPath(spark, folder).exists()
        ):
            raise FileNotFoundError(f"There is no folder or file at {folder}.")

    escaped_folders = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in folders]
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(escaped_folders)
    )
    files_df = scan_df.filter(
        ~F.col("_metadata.file_name").rlike(_SPARK_UNREADABLE_PATTERN)
    ).select("path", "content")
    fallback_uris = [
        uri
        for path in folders
        for uri in SparkPath(spark, path).file_uris(glob, _needs_arrow)
    ]
    if fallback_uris:
        uris_df = spark.createDataFrame(pa.table({"uri": fallback_uris}))
        files_df = files_df.union(
            uris_df.mapInArrow(_read_files, "path string, content binary")
        )

    file_name = F.substring_index("path", "/", -1)
    for escape, character in _ESCAPES.items() if escaped_names else ():
        file_name = F.replace(file_name, F.lit(escape), F.lit(character))
    return files_df.select(
        file_name.alias("doc_id"), F.col("content").cast("string").alias("text")
    )


def write_text_folder(files_df: DataFrame, folder: str) -> None:
    """Write each row with non-null ``text`` to a file named after its ``doc_id`` in ``folder``, which must not exist.

    Executors write each file under a temporary name and then rename it, so a failed or repeated task leaves no
    truncated output. Only characters that are unsafe in a file name are percent-encoded.
    """
    uri = SparkPath(files_df.sparkSession, str(folder)).create_folder()
    content_df = files_df.filter(F.col("text").isNotNull()).select(
        "doc_id", F.col("text").cast("binary")
    )
    content_df.foreachPartition(partial(_write_files, uri))


def _needs_arrow(name: str) -> bool:
    return bool(re.search(_SPARK_UNREADABLE_PATTERN, name)) and not name.endswith(
        _TEMP_SUFFIX
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            yield pa.record_batch({"path": [path], "content": [stream.readall()]})


def _write_files(uri: str, rows: Iterator[Row]) -> None:
    filesystem, root = _resolve_filesystem(uri)
    for doc_id, content in rows:
        file_name = _UNSAFE_FILENAME_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", doc_id
        )
        temp_path = f"{root}/_{uuid.uuid4().hex}{_TEMP_SUFFIX}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{root}/{file_name}")
