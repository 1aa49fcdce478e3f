"""Data skipping: scan only the key ranges of a stored table that a batch can match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id

from smeltery.operators.sizing import fits_broadcast

MAX_RANGES = 8


def key_range_predicate(stored: DataFrame, batch: DataFrame, key: str) -> Column:
    """Build a predicate of at most `MAX_RANGES` ranges that matches every row of `stored` whose `key` is in `batch`.

    It is pushed down to Parquet row groups and pages, so most of a table sorted by the key is neither read nor
    shuffled. For a small table the predicate is always true, since scanning the batch is not worth the cost.
    """
    if fits_broadcast(stored):
        return lit(True)
    keys_df = (
        batch.select(key).filter(isnotnull(key)).repartitionByRange(MAX_RANGES, key)
    )
    return _in_ranges(
        col(key),
        sorted(row[1:] for row in _get_partition_bounds(keys_df, key).collect()),
    )


def _get_partition_bounds(keys_df: DataFrame, key: str) -> DataFrame:
    return keys_df.groupBy(spark_partition_id()).agg(F.min(key), F.max(key))


def _in_ranges(key: Column, ranges: Sequence[tuple]) -> Column:
    """Build a binary search over sorted ranges, using comparisons that Spark can push down to the scan."""
    if len(ranges) <= 1:
        return key.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (key <= lower[-1][1]) & _in_ranges(key, lower) | (
        key >= upper[0][0]
    ) & _in_ranges(key, upper)
