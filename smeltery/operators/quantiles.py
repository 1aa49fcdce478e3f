"""Exact percentiles for low-cardinality columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *aggregates: Column
) -> DataFrame:
    """Compute nearest-rank percentiles per group from a histogram with a `count` for each value of `value_col`.

    Returns the keys, `n_rows`, one column per entry in `percents` and any additional `aggregates`. Only each group's
    distinct values are sorted, so the cost does not grow with their frequency.
    """
    window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "_so_far": F.sum("count").over(window.orderBy(value_col)),
            "_all": F.sum("count").over(window),
        }
    )
    percentiles = [
        F.min(
            when(col("_so_far") * 100 >= col("_all") * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"), *percentiles, *aggregates
    )
