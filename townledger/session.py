"""SparkSession configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Tuning only: results do not depend on these options, the session time zone or ANSI mode.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can hold a multi-megabyte document, and a column batch must stay under 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A full build compiles far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Prevents a thread from saving and later restoring another thread's temporary config override.
_CONFIG_LOCK = RLock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("townledger").config(
        map={**DEFAULT_SPARK_CONF, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL options, restoring the previous values on exit.

    Keep the block short, as it holds the config lock.
    """
    with _CONFIG_LOCK:
        previous_options = {key: spark.conf.get(key, None) for key in options}
        try:
            _apply_options(spark, options)
            yield
        finally:
            _apply_options(spark, previous_options)


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus SQL ``options``, isolated from other jobs."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    with _CONFIG_LOCK:
        target_conf = {**spark.conf.getAll, **options}
    for key, value in target_conf.items() - inherited_conf.items():
        # A builder can leave cluster-level options in a running session. They have no effect
        # there, so failing to copy them is harmless.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item concurrently, so small jobs use capacity large ones leave idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def _apply_options(spark: SparkSession, options: Mapping[str, str | None]) -> None:
    for key, value in options.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
