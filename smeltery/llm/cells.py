"""Blocking for similarity joins: group candidate matches into tiles of bounded size.

Members that share a blocking key are assigned to the same cell. Large cells are split into slices, and each slice is
first searched independently, together with a few pivots from its cell. This resolves most members of a large
near-duplicate cluster, so only the remainder have to probe the other slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from smeltery.llm.steps import store
from smeltery.operators.relational import union_by_name

TILE_KEYS = ("cell", "host_slice", "visit")
NUM_PIVOTS = 4


def assign_cells(member_keys: DataFrame) -> DataFrame:
    """Map materialized (`key`, `member`) rows to (`cell`, `member`) so that members with the same key share a cell.

    A key's cell id is its smallest member, so members with many keys in common are compared once rather than per key.
    """
    key_bounds = member_keys.groupBy("key").agg(
        F.min("member").alias("cell"), F.max("member").alias("last")
    )
    cells = store(key_bounds.filter("cell <> last").drop("last"))
    return store(member_keys.join(cells, "key").select("cell", "member").distinct())


def slice_cells(members: DataFrame, capacity: int) -> DataFrame:
    """Add `n_slices` and `slice` to (`cell`, `member`, `weight`) rows, targeting a weight of `capacity` per slice."""
    with_counts = members.join(
        _count_parts_per_cell(members, capacity, "n_slices"), "cell"
    )
    return with_counts.withColumn(
        "slice", pmod(xxhash64("cell", "member"), F.col("n_slices"))
    )


def add_pivots(members: DataFrame, *sort_cols: Column) -> DataFrame:
    """Replicate each cell's first `NUM_PIVOTS` members by each sort column to all its slices, flagged as `pivot`."""
    sliced = members.filter("n_slices > 1")
    window = Window.partitionBy("cell")
    ranked_dfs = [
        sliced.withColumn("rank", row_number().over(window.orderBy(col, "member")))
        for col in sort_cols
    ]
    pivots = union_by_name(
        df.filter(F.col("rank") <= NUM_PIVOTS).drop("rank") for df in ranked_dfs
    )
    replicated_pivots = pivots.withColumns(
        {"slice": explode_part_indices("n_slices"), "pivot": lit(True)}
    )
    return members.withColumn("pivot", lit(False)).unionByName(replicated_pivots)


def visiting_tiles(members: DataFrame, probes: DataFrame, capacity: int) -> DataFrame:
    """Replicate sliced rows into `TILE_KEYS` groups that pair each probe with every member of its cell exactly once.

    `probes` is a subset of `members`. A tile holds one slice plus `visiting` rows with a total weight near `capacity`.
    """
    visit_counts = _count_parts_per_cell(probes, capacity, "n_visits")
    build_side = members.join(visit_counts, "cell").withColumns(
        {
            "host_slice": F.col("slice"),
            "visit": explode_part_indices("n_visits"),
            "visiting": lit(False),
        }
    )
    probe_bucket = pmod(xxhash64("member"), F.col("n_visits"))
    probe_side = probes.join(visit_counts, "cell").withColumns(
        {
            "host_slice": explode_part_indices("n_slices"),
            "visit": probe_bucket,
            "visiting": lit(True),
        }
    )
    return build_side.unionByName(probe_side)


def explode_part_indices(count_col: str) -> Column:
    """Explode each row into the indices 0 to n - 1, where n is its value in `count_col`."""
    return explode(sequence(lit(0), F.col(count_col) - 1))


def _count_parts_per_cell(
    members: DataFrame, capacity: int, output_col: str
) -> DataFrame:
    n_parts = least(ceil(F.sum("weight") / capacity), count("*"))
    return store(members.groupBy("cell").agg(n_parts.alias(output_col)))
