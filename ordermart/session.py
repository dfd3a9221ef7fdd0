"""Required Spark session configuration and concurrent job execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Day and month boundaries are at midnight UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this encoding lets a month filter skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers need many times an Arrow batch's size in memory, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a running session. Called by all of the library's readers."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session for the library's jobs. `master` defaults to the spark-submit setting."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression slows planning severalfold.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A refresh generates more classes than the default cache holds, and reuses them each batch.
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName("ordermart").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently, waiting for all before returning or raising."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
