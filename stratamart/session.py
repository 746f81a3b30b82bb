"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Splitting a skewed join is worth an extra shuffle when a single key dominates a table.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is far slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The settings are for tuning only and do not affect the library's results."""
    builder = SparkSession.builder.appName("stratamart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def background(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits calls to a thread pool in the caller's job group. Wait for all calls on exit."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with background(spark, len(jobs)) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
