"""Recommended Spark session settings for the library's jobs. They do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if a downstream operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show that every build-side partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# These cannot be changed once the session has started.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every column slows down query planning in each training iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up the checkpoints and shuffle files left over from model training.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Every sort and aggregation in every task starts by zeroing a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Let Python workers reuse memory across iterations instead of reallocating it from the OS.
    "spark.executorEnv.ARROW_DEFAULT_MEMORY_POOL": "system",
    "spark.executorEnv.MALLOC_MMAP_MAX_": "0",
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
}

# Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "shelfmine", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master and resource sizing through ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the ``settings`` that are not already set and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set, and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
