"""Consecutive row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from smeltery.storage.scratch import materialize

# At 128 MB per block this covers 128 TB of input.
MAX_BROADCAST_BLOCKS = 1_000_000


def add_row_numbers(
    df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers ordered by the `block` and `offset` columns, restarting for each `within` group.

    A block is a run of rows read by one task, such as a file split, and offsets are consecutive within it.
    Only the per-block counts are sorted. The rows are shuffled only if there are over `MAX_BROADCAST_BLOCKS` blocks.
    """
    block_keys = [*within, "block"]
    block_sizes = df.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("offset").alias("last_offset")
    )
    last_row_number = F.sum("size").over(Window.partitionBy(*within).orderBy("block"))
    shifts = materialize(
        block_sizes.select(
            *block_keys, (last_row_number - col("last_offset")).alias("shift")
        )
    )
    if shifts.count() <= MAX_BROADCAST_BLOCKS:
        shifts = broadcast(shifts)
    numbered = df.join(shifts, block_keys).withColumn(
        output_col, col("offset") + col("shift")
    )
    return numbered.drop("block", "offset", "shift")
