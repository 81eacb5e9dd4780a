"""Spark session configuration and concurrent job execution."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings only affect performance. Results are the same in any session and time zone.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Many jobs share stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Sorting or grouping this many rows uses only a small fraction of a task's memory.
ROWS_PER_TASK = 250_000
# Lower bound on a trip's size in any encoding: the size of its ID, an MD5 hash.
MIN_ROW_BYTES = 16

# Maps (session, config key) to a stack holding the original value once per active override.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("flagfall").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage that the session is configured for."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate the task count needed to process ``num_rows`` on the full cluster without spilling."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / ROWS_PER_TASK)
    )


def estimate_task_count_from_files(spark: SparkSession, *models: DataFrame) -> int:
    """Apply :func:`estimate_task_count` to the maximum row count the models' files could hold. Opens no files."""
    sizes = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        for df in models
    )
    return estimate_task_count(spark, sum(sizes) // MIN_ROW_BYTES)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Use only for settings that do not affect results.

    Each setting is restored when the last concurrent context that overrides it exits.
    """
    with _CONF_OVERRIDES_LOCK:
        for key, value in settings.items():
            original_values = _CONF_OVERRIDES.setdefault((spark, key), [])
            original_values.append(
                original_values[0] if original_values else spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            for key in settings:
                value = _CONF_OVERRIDES[spark, key].pop()
                if _CONF_OVERRIDES[spark, key]:
                    continue
                del _CONF_OVERRIDES[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
