"""Job result tables. Each run writes to its own folder, which is committed atomically."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmine.filesystem import SparkPath
from shelfmine.session import SHUFFLE_CLEANUP_SETTINGS, preferring
from shelfmine.sources.versions import VersionStore
from shelfmine.workspace import run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

# Used when the session sets no codec. Results are mostly text, which Spark's default codec compresses far less.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Results:
    """The Parquet tables of one run."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}"

    def has(self, table_name: str) -> bool:
        """Return whether a table exists."""
        return SparkPath(self.spark, self.path(table_name)).exists()

    def read(self, table_name: str) -> DataFrame:
        """Read a table from this run."""
        return self.spark.read.parquet(self.path(table_name))

    def write(self, table_name: str, df: DataFrame, **options: int | str) -> DataFrame:
        """Write a table and read it back, so that later steps neither recompute it nor need its shuffle files."""
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or COMPRESSION
        )
        with preferring(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.option("compression", codec).options(**options).parquet(
                self.path(table_name)
            )
        return self.spark.read.schema(df.schema).parquet(self.path(table_name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        write_tasks = [
            partial(self.write, table_name, df) for table_name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))


@contextmanager
def new_run(spark: SparkSession, output_dir: str | None) -> Iterator[Results]:
    """Start a run under ``output_dir``, or in the shared scratch folder, and commit it if the block succeeds."""
    store = VersionStore(spark, output_dir or new_scratch_path(spark))
    results = Results(spark, store.new_folder(store.next_number()))
    yield results
    store.finish(results.folder)
    log.info("Results are in %s", results.folder)


def list_completed_runs(spark: SparkSession, output_dir: str) -> list[Results]:
    """Return the completed runs under ``output_dir``, oldest first."""
    return [
        Results(spark, folder)
        for folder in VersionStore(spark, output_dir).finished().values()
    ]


def get_latest_run(spark: SparkSession, output_dir: str) -> Results:
    """Return the latest completed run under ``output_dir``."""
    completed_runs = list_completed_runs(spark, output_dir)
    if not completed_runs:
        raise FileNotFoundError(f"No run has finished in {output_dir}.")
    return completed_runs[-1]


def get_model_dir(store_dir: str, model_id: int) -> str:
    """Return the directory that holds a model's runs in a model store."""
    return f"{store_dir}/model-{model_id}"


def list_stored_models(spark: SparkSession, folder: str) -> list[Results]:
    """Return the latest completed run of each model in ``folder``, a model store or a single model's output folder."""
    model_dirs = [
        f"{folder}/{name}"
        for name in SparkPath(spark, str(folder)).names()
        if name.startswith("model-")
    ]
    completed_dirs = [
        model_dir
        for model_dir in model_dirs
        if VersionStore(spark, model_dir).finished()
    ]
    return [
        get_latest_run(spark, model_dir) for model_dir in completed_dirs or [folder]
    ]
