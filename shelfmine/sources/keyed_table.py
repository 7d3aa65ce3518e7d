"""Upserts on plain Parquet."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmine.filesystem import SparkPath
from shelfmine.operators.skew import with_group_aggregates
from shelfmine.sources.versions import VersionStore

CHANGES_PER_SNAPSHOT = 16

# Session config key for the bucket count of a new table. An existing table keeps its bucket count.
BUCKETS_SETTING = "spark.shelfmine.buckets"
DEFAULT_BUCKETS = 8


class _BucketVersion(NamedTuple):
    """The delta or snapshot of one bucket at one version."""

    version: int
    is_snapshot: bool
    path: str


class KeyedTable:
    """A merge-on-read table in which the latest rows for a key replace all of its earlier rows.

    Rows are bucketed by a hash of the first key column. An upsert writes only the changed keys, as one atomic
    version. Reads merge each bucket's last snapshot with its later deltas, and a bucket is compacted into a new
    snapshot once it has `CHANGES_PER_SNAPSHOT` deltas. If a key can have many rows, set ``spread_by`` to columns that
    distinguish them, to mitigate skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        spread_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = f"{schema}, _erased boolean, _version long"
        self._key = list(key)
        self._spread_by = spread_by
        self._changes = VersionStore(spark, f"{folder}/changes")
        self._snapshots = VersionStore(spark, f"{folder}/snapshots")
        self._listings: dict[str, list[str]] = {}

    def next_version(self) -> int:
        """Return the default version number for the next upsert."""
        return max([0, *self._changes.finished(), *self._snapshots.finished()]) + 1

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert the keys in ``df``, delete any other keys in ``replacing``, and return the written delta.

        Streaming jobs pass their batch ID as ``version``, since rewriting a version is idempotent.
        """
        version = self.next_version() if version is None else version
        if replacing is not None:
            tombstones = replacing.select(*self._key, F.lit(True).alias("_erased"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        delta_df = self._write(
            self._changes,
            version,
            df.withColumn("_version", F.lit(version).cast("long")),
        )
        active = self._live_pieces()
        if to_compact := [
            bucket
            for bucket, entries in active.items()
            if len(entries) > CHANGES_PER_SNAPSHOT
        ]:
            self._write(self._snapshots, version, self._newest(to_compact))
            # Retain the compacted versions until the next snapshot, as readers may still be using them.
            for is_snapshot, store in enumerate([self._changes, self._snapshots]):
                in_use = {
                    entry.version
                    for entries in active.values()
                    for entry in entries
                    if entry.is_snapshot == is_snapshot
                }
                store.discard_own(before=version, keep=in_use)
        return delta_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were ``before`` a version.

        The next upserts do not affect the returned DataFrame.
        """
        return _drop_tombstones(self._newest(None, before))

    def read_buckets(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but prune to the buckets that ``keys`` (values of the first key column) hash to."""
        return _drop_tombstones(
            self._newest(keys.agg(F.collect_set(self._bucket())).first()[0], before)
        )

    def _bucket(self) -> Column:
        """Return an expression for a row's bucket name, such as ``3of8``."""
        existing_bucket = next(iter(self._live_pieces()), None)
        num_buckets = int(
            existing_bucket.partition("of")[2]
            if existing_bucket
            else self._spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        return F.concat(
            F.pmod(F.xxhash64(F.col(self._key[0]).cast("string")), F.lit(num_buckets)),
            F.lit(f"of{num_buckets}"),
        )

    def _write(self, store: VersionStore, version: int, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
            "rebalance", "_bucket"
        )
        return store.write(version, bucketed_df, partition_by=["_bucket"])

    def _newest(
        self, buckets: Collection[str] | None, before: int | None = None
    ) -> DataFrame:
        """Return the rows of each key's latest version, including tombstones."""
        active = [
            entries
            for bucket, entries in self._live_pieces(before).items()
            if buckets is None or bucket in buckets
        ]
        if not active:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = self._spark.read.schema(self._schema).parquet(
            *(entry.path for entries in active for entry in entries)
        )
        if max(map(len, active)) == 1:
            return df
        if self._spread_by:
            df = with_group_aggregates(
                df, self._key, self._spread_by, _last=F.max("_version")
            )
        else:
            df = df.withColumn(
                "_last", F.max("_version").over(Window.partitionBy(*self._key))
            )
        return df.filter("_version = _last").drop("_last")

    def _live_pieces(
        self, before: int | None = None
    ) -> dict[str, list[_BucketVersion]]:
        """Map each bucket to its latest snapshot and subsequent deltas."""
        committed = [
            (version, bool(is_snapshot), folder)
            for is_snapshot, store in enumerate([self._changes, self._snapshots])
            for version, folder in store.finished().items()
            if before is None or version < before
        ]
        active = defaultdict(list)
        for version, is_snapshot, folder in sorted(committed):
            if folder not in self._listings:
                self._listings[folder] = SparkPath(self._spark, folder).names()
            for name in self._listings[folder]:
                if bucket := name.partition("_bucket=")[2]:
                    previous = [] if is_snapshot else active[bucket]
                    active[bucket] = [
                        *previous,
                        _BucketVersion(version, is_snapshot, f"{folder}/{name}"),
                    ]
        return active


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_erased").isNull()).drop("_erased", "_version")
