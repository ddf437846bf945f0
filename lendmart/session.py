"""Helpers for creating a Spark session and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # An amount that overflows its column must fail the load instead of becoming null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a small cached delivery would be written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tables have too few monthly partitions to justify a Spark job for each file listing.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # A load or streaming micro-batch reuses far more generated classes than the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "lendmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for warehouse jobs. Master, memory and partitions come from spark-submit."""
    options = {**SPARK_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_session(action)) for action in actions]
    return [future.result() for future in futures]
