"""Helpers for configuring a Spark session and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect results. Values passed to spark-submit take precedence.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash joins to sort-merge joins when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # IDs compress well, so even a small shuffle benefits from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs have many stages in common, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Reduce overhead when building and re-optimizing query plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARALLEL_ACTIONS = 12


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. Leave `master` unset when using spark-submit."""
    overrides = {**(conf or {}), **({"spark.master": master} if master else {})}
    # Settings from spark-submit and spark-defaults.conf are only readable once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submitted_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not submitted_conf.contains(key)
    }
    return SparkSession.builder.config(map={**defaults, **overrides}).getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool so that small Spark jobs run concurrently.

    Jobs inherit the caller's job group and tags. The first exception in input order is re-raised.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
