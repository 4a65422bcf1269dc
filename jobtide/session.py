"""Spark session defaults, library settings and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS = "spark.jobtide.sliceRows"
BROADCAST_BYTES = "spark.jobtide.broadcastBytes"
CONCURRENT_JOBS = "spark.jobtide.concurrentJobs"
PUSHED_KEYS = "spark.jobtide.pushedKeys"
BUCKET_ROWS = "spark.jobtide.bucketRows"

_SETTING_DEFAULTS = {
    SLICE_ROWS: 50_000,
    BROADCAST_BYTES: 64 * 1024 * 1024,
    CONCURRENT_JOBS: 8,
    PUSHED_KEYS: 10_000,
    BUCKET_ROWS: 250_000,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96 encoding, this one has statistics for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep hundreds of sketches per task in a hash table instead of falling back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Successive batches run the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use JVM case mappings to avoid several seconds of loading ICU tables on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a Spark session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("jobtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Read one of the library's numeric settings from the session."""
    return int(spark.conf.get(name, str(_SETTING_DEFAULTS[name])))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(get_setting(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
