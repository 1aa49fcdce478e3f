"""Sorting, partitioning and writer options for Parquet output."""

from pyspark.sql import Column, DataFrame, DataFrameWriter

from smeltery.operators.sizing import estimate_size_bytes, get_shuffle_partitions

WHOLE_FILE_COLUMNS = frozenset({"content", "src"})
# Spark pads the partition ID in file names to five digits, so only this many files sort correctly by name.
MAX_SORTED_FILES = 100_000

_BYTES_PER_RANGE_PARTITION = 16 * 2**20

# By default, the writer buffers 100 rows before checking their size, and the reader decodes up to 4,096 rows of a
# row group per batch. When each row contains an entire file, either can use gigabytes of memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def sort_across_files(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort globally so that reading the output files in name order preserves the sort order."""
    if get_shuffle_partitions(df) <= MAX_SORTED_FILES:
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(MAX_SORTED_FILES, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def range_partition(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by `key` so that a later sort within partitions gives the same order as `sort_across_files`."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _BYTES_PER_RANGE_PARTITION,
    )
    return df.repartitionByRange(
        min(num_partitions, get_shuffle_partitions(df), MAX_SORTED_FILES), key
    )


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that emits a `_SUCCESS` marker and limits memory use when rows contain entire files.

    Each task writes one file. Spark pads the per-task file counter to three digits, so more could break name order.
    """
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).option("maxRecordsPerFile", 0)
    return (
        writer
        if WHOLE_FILE_COLUMNS.isdisjoint(df.columns)
        else writer.options(**_SMALL_ROW_GROUP_OPTIONS)
    )
