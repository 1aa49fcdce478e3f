"""Helpers for materializing a job's intermediate results and joining them back to the documents.

Each step is written to the cluster's shared storage, so it survives executor loss. A join between materialized steps
also has a plain shuffle on both sides, which lets adaptive query execution split skewed partitions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from smeltery.storage.scratch import materialize, scratch_scope

MAX_BROADCAST_KEYS = 1_000_000

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable small Arrow batches and shuffle file cleanup for writes inside the block."""
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage with `step_settings` applied."""
    with step_settings(rows.sparkSession):
        return materialize(rows)


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then clean up its intermediate steps."""

    @wraps(compute)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(store, compute(*args, **kwargs))

    return wrapper


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` with `keys`, which has a single integer column named after the join key."""
    return rows.join(_distinct_keys(keys), keys.columns, "semi")


def exclude_by_text_hash(docs: DataFrame, excluded_hashes: DataFrame) -> DataFrame:
    """Drop the documents whose text hash is in `excluded_hashes`, which has a single `text_hash` column."""
    keys = _distinct_keys(excluded_hashes)
    return docs.join(keys, xxhash64("text") == keys["text_hash"], "anti")


def row_key() -> Column:
    """Build a composite key that distinguishes documents sharing an id and sorts by id, nulls last."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return struct(sort_id.alias("doc_id"), xxhash64("text").alias("text_hash"))


def join_on_row_key(docs: DataFrame, results: DataFrame, column: str) -> DataFrame:
    """Left-join `column` from `results` onto the documents. `results` must have at most one row per `row_key`."""
    lookup = results.select("row", column)
    return (
        docs.drop(column)
        .join(lookup, row_key() == lookup["row"], "left")
        .drop(lookup["row"])
    )


def _distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate the keys, and broadcast them if there are few enough, to avoid shuffling the other join side."""
    unique_keys = store(keys.distinct())
    return (
        broadcast(unique_keys)
        if unique_keys.count() <= MAX_BROADCAST_KEYS
        else unique_keys
    )
