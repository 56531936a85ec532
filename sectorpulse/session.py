"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning for the feed's tables. These settings do not affect results.
TUNING = {
    # Prefer shuffled hash join to sort-merge join when AQE finds every partition of one side within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # List a month's day partitions in parallel. By default their thousands of minute partitions are listed serially.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "24",
    # Whole-stage codegen for a 61-field row produces one method that is too large to JIT-compile. Above this limit
    # Spark falls back to smaller methods, which parse event lines more than twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    **TUNING,
}

# Library-specific limits, configurable like any other Spark setting.
HOT_KEY_ROWS = "spark.sectorpulse.hotKeyRows"
MAX_BROADCAST_BYTES = "spark.sectorpulse.maxBroadcastBytes"
_DEFAULT_LIMITS = {HOT_KEY_ROWS: 50_000, MAX_BROADCAST_BYTES: 64 * 2**20}


def build_session(app_name: str) -> SparkSession:
    """Start or join a session. The master, resources and ``spark.checkpoint.dir`` come from the deployment."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    _set_missing_configs(spark, DEFAULTS)
    return spark


def apply_tuning_defaults(
    spark: SparkSession, settings: Mapping[str, str] = TUNING
) -> None:
    """Apply tuning defaults to an existing session without overriding values that are already set."""
    _set_missing_configs(spark, settings)


def limit(spark: SparkSession, key: str) -> int:
    """Return the configured value of a library limit, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    added_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run actions concurrently so none waits on another's straggler tasks. Errors are raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    for future in futures:
        future.result()


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
