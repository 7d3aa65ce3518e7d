"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfmine.session import SHUFFLE_CLEANUP_SETTINGS, preferring

MAX_CONCURRENT_ACTIONS = 4

T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfmine-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/shelfmine-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, for results that several downstream steps read."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, options: Mapping[str, int | str] | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory with the given writer ``options``, and read them back.

    Prefer this to `materialize` for large results: the files are compressed, and reads benefit from column pruning and
    predicate pushdown.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(compression="zstd", **(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """`materialize` the input of a long job, and delete the shuffle files that would otherwise stay on disk."""
    with preferring(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # The setting is read when a DataFrame is created, so create a new one here.
        return materialize(rows.select("*"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
