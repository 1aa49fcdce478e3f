"""Tuning heuristics based on input size. They affect performance only, never results."""

import math

from pyspark.sql import DataFrame

_MIN_BYTES_PER_TASK = 2**18
_AMPLE_BYTES_PER_CORE = 32 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file metadata without scanning the data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within Spark's automatic broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_parsed_on_demand(rows: DataFrame) -> bool:
    """Return whether `rows` is produced in Python by `mapInArrow`, which makes it expensive to recompute."""
    return "MapInArrow" in rows._jdf.queryExecution().optimizedPlan().toString()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows by `keys` ahead of expensive parsing if the scan could leave cores idle.

    A small table has few row groups, each read by one task. Larger inputs are not repartitioned.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if _MIN_BYTES_PER_TASK < size_bytes < n_cores * _AMPLE_BYTES_PER_CORE:
        return rows.repartition(
            min(n_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)), *keys
        )
    return rows
