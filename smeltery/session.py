"""Session setup and concurrent submission of Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only reduce run time and memory use; they do not affect results.
TUNING_DEFAULTS = {
    # Loads write valid and rejected rows together, which would otherwise require a sort in every task.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Lookup table partitions are small enough for a shuffled hash join, which avoids sorting sales for every join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The order stream keeps state for every order, which the default state store would hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Like `TUNING_DEFAULTS`, but these must be set before the session starts.
_STARTUP_CONFIG = {
    # Recording a call site per column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A merge generates more classes than the default codegen cache holds, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, compiling those classes also triggers a remote lookup for every name.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying `TUNING_DEFAULTS` unless overridden by `settings` or `spark-submit`."""
    builder = SparkSession.builder.appName("smeltery").config(map=_STARTUP_CONFIG)
    spark = (
        (builder.master(master) if master else builder)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call `func` on each item concurrently so that their Spark jobs share the cluster.

    A failed call does not cancel the others; the first failure in input order is raised once all have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
