"""Joins and aggregations that stay parallel when keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. A side that was
just deduplicated on the join key does not, so hot keys are detected and salted explicitly.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from smeltery.operators.relational import union_by_name
from smeltery.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Session config key and default for the row count above which a key is salted.
MIN_SPLIT_SETTING = "spark.smeltery.minRowsPerSplit"
MIN_ROWS_PER_SPLIT = 50_000
TOP_VALUES = 2000
SKETCH_COUNTERS = 20_000
GROUP_SALTS = 4096

SaltCounts = Mapping[str, int]
"""Maps each hot key value to its number of salt buckets."""

_SALT = "_salt"
_BYTES_PER_KEY = 32
_MERGING_TASKS = 512


def frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the `TOP_VALUES` most frequent values of each string column, in one pass and fixed memory.

    Returns `column_name`, `key_value`, `approx_rows` and the exact `total_rows`. The estimation error is at most
    3.5 / `SKETCH_COUNTERS` of the total. Per-partition sketches are merged in two stages because a large table
    produces too many for a single task.
    """
    sketches = ", ".join(
        f"struct('{name}', approx_top_k_accumulate({name}, {SKETCH_COUNTERS}))"
        for name in columns
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_COUNTERS}), {TOP_VALUES})"
    return (
        df.select(
            *columns, F.expr(f"pmod(spark_partition_id(), {_MERGING_TASKS}) AS merger")
        )
        .groupBy("merger")
        .agg(F.expr(f"array({sketches}) AS sketches"), count("*").alias("n_rows"))
        .selectExpr("inline(sketches) AS (column_name, sketch)", "n_rows")
        .groupBy("column_name")
        .agg(F.expr(top_k_expr).alias("top"), F.sum("n_rows").alias("total_rows"))
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
    )


def plan_salt_counts(
    df: DataFrame, columns: Sequence[str], rows_per_split: int | None = None
) -> dict[str, SaltCounts]:
    """Return salt counts for values with more than `rows_per_split` rows, up to `TOP_VALUES` values per column.

    The threshold defaults to half the average rows per shuffle partition, subject to the configured minimum. With
    the default, small inputs such as micro-batches are skipped because detection would cost more than the skew.
    """
    salt_counts = {name: {} for name in columns}
    threshold = lit(rows_per_split)
    if rows_per_split is None:
        min_rows = int(
            df.sparkSession.conf.get(MIN_SPLIT_SETTING, str(MIN_ROWS_PER_SPLIT))
        )
        if estimate_size_bytes(df.select(*columns)) < min_rows * _BYTES_PER_KEY:
            return salt_counts
        threshold = greatest(
            lit(min_rows), col("total_rows") / (2 * get_shuffle_partitions(df))
        )
    frequencies = frequent_values(df, columns).withColumn(
        "n_splits", ceil(col("approx_rows") / threshold)
    )
    for row in frequencies.filter("n_splits > 1 AND key_value IS NOT NULL").collect():
        salt_counts[row.column_name][row.key_value] = row.n_splits
    return salt_counts


def salted_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    key: str,
    how: str,
    splits: SaltCounts,
    spread_by: Sequence[str],
    choose: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Run inner, left, semi or anti joins on a string key, salting hot keys to distribute them across tasks.

    `splits` comes from `plan_salt_counts`. A hot key's left rows are salted with a hash of `spread_by`, which unlike
    a random salt is deterministic across task retries. Its right rows are replicated for each salt value. The left
    side is shuffled once for all right sides.

    The optional `choose(df, within=columns)` callback runs before the join to deduplicate left rows with the same
    `key` and `spread_by`. If it also groups by `columns`, it reuses the join's shuffle.
    """
    join_keys = [key]
    if splits:
        n_salts = _salt_count(key, splits)
        left = left.withColumn(_SALT, _assign_salt(n_salts, spread_by))
        right_dfs = [
            right.withColumn(_SALT, _explode_salts(n_salts)) for right in right_dfs
        ]
        join_keys.append(_SALT)
    if choose:
        repartitioned = (
            left.repartition(get_shuffle_partitions(left), *join_keys)
            if splits
            else left.repartition(key)
        )
        left = choose(repartitioned, within=join_keys[1:])
    for right in right_dfs:
        left = left.join(right, join_keys, how)
    return left.drop(_SALT)


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Detect hot keys and run `salted_join`. Skip salting if broadcasting `right` avoids the shuffle."""
    salt_counts = {} if fits_broadcast(right) else plan_salt_counts(left, [key])[key]
    return salted_join(
        left, right, key=key, how=how, splits=salt_counts, spread_by=spread_by
    )


def skew_aware_semi_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose `key` occurs in `right`. The key may be skewed on both sides."""
    return skew_aware_join(
        left, right.select(key).distinct(), key, "left_semi", spread_by
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    rows_per_split: int,
) -> DataFrame:
    """Inner join on a key that may be heavily skewed on either or both sides.

    Each side of a hot key is salted with a hash of its id column, and every pair of salt buckets is joined
    independently. The repartition is explicit because the optimizer would size the shuffle by the small input
    rather than the output.
    """
    all_keys = union_by_name(
        [left.select(col(key).alias("left")), right.select(col(key).alias("right"))]
    )
    salt_counts = plan_salt_counts(all_keys, ["left", "right"], rows_per_split)
    if not any(salt_counts.values()):
        return left.join(right, key)
    n_rows, n_columns = (
        _salt_count(key, salt_counts[side]) for side in ("left", "right")
    )
    left = left.withColumn("_row", _assign_salt(n_rows, [left_id])).withColumn(
        "_column", _explode_salts(n_columns)
    )
    right = right.withColumn("_column", _assign_salt(n_columns, [right_id])).withColumn(
        "_row", _explode_salts(n_rows)
    )
    keys = [key, "_row", "_column"]
    n_partitions = get_shuffle_partitions(left)
    return (
        left.repartition(n_partitions, *keys)
        .join(right.repartition(n_partitions, *keys), keys)
        .drop("_row", "_column")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to every row without moving a whole group to one partition, as a window would.

    `aggs` maps each output column to `F.sum`, `F.min` or `F.max` and its input expression. Each group is
    pre-aggregated in up to `GROUP_SALTS` salt buckets, and only the partial results are merged. Keys must not be null.
    """
    salted = df.withColumn(_SALT, _assign_salt(lit(GROUP_SALTS), spread_by))
    partials = salted.groupBy(*keys, _SALT).agg(
        *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggs.items()]
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(group_totals, [*keys, _SALT]).drop(_SALT)


def _salt_count(key: str, splits: SaltCounts) -> Column:
    counts_by_key = map_from_arrays(
        lit(list(splits)).cast("array<string>"), lit(list(splits.values()))
    )
    return when(col(key).isin(list(splits)), counts_by_key[col(key)]).otherwise(1)


def _assign_salt(n_salts: Column, spread_by: Sequence[str]) -> Column:
    return pmod(F.hash(*spread_by), n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))
