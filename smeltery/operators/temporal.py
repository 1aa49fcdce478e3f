"""As-of joins and validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from smeltery.operators.relational import union_by_name


def join_as_of_date(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` to each left row from the latest right row with the same keys on or before its `date_col`.

    `right` must have one non-null value per key and date; null keys never match. Values are forward-filled over
    each key's distinct dates, so the per-key sort is bounded by the number of dates rather than the row count.
    """
    requested_dates = left.select(*keys, date_col, lit(True).alias("_asked"))
    by_date = union_by_name(
        [requested_dates, right.select(*keys, date_col, value_col)]
    ).groupBy(*keys, date_col)
    timeline = by_date.agg(
        F.max("_asked").alias("_asked"), F.max(value_col).alias(value_col)
    )
    latest_value = last(value_col, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    as_of_values = (
        timeline.withColumn(value_col, latest_value).filter("_asked").drop("_asked")
    )
    return left.join(as_of_values, [*keys, date_col], "left")


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse observations, one per key and timestamp, into SCD Type 2 periods with unchanged `tracked_cols`.

    Returns the keys, `valid_from`, `valid_to` (null for the current period) and the tracked columns.

    Periods are first computed within each day, which partitions a hot key by date. Only a day's first and last
    periods can extend into another day, so at most two rows per day reach the single task that merges the key.
    """
    observations = df.select(
        *keys, col(time_col).alias("valid_from"), struct(*tracked_cols).alias("state")
    )
    day_window = Window.partitionBy(*keys, "day").orderBy("valid_from")
    daily_periods = (
        observations.withColumn("day", col("valid_from").cast("date"))
        .withColumn("changed", _state_changed(day_window))
        .filter("changed")
        .withColumns(
            {
                "valid_to": lead("valid_from").over(day_window),
                "place": row_number().over(day_window),
            }
        )
    )
    is_day_boundary = (col("place") == 1) | col("valid_to").isNull()

    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    is_period_start = (col("place") > 1) | _state_changed(key_window)
    merged_periods = (
        daily_periods.filter(is_day_boundary)
        .withColumn("period", count_if(is_period_start).over(key_window))
        .groupBy(*keys, "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(key_window))
        )
    )
    columns = [*keys, "valid_from", "valid_to", "state.*"]
    return merged_periods.select(columns).unionByName(
        daily_periods.filter(~is_day_boundary).select(columns)
    )


def _state_changed(window: WindowSpec) -> Column:
    return ~col("state").eqNullSafe(lag("state").over(window))
