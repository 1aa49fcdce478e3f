"""Connected components by randomised contraction.

Each pass merges every node into its lowest-hash neighbour, which removes a constant fraction of the nodes on
average. A chain of any length therefore takes logarithmically many passes, each cheaper than the one before
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, stack, struct, xxhash64

from smeltery.operators.skew import (
    SaltCounts,
    plan_salt_counts,
    salted_join,
    with_group_totals,
)
from smeltery.storage.scratch import materialize


def find_connected_groups(
    members: DataFrame, rows_per_split: int | None = None
) -> DataFrame:
    """Find the connected components of string `node`s, where nodes that share a `link` value are connected.

    Returns `node`, `group_id` (the component's smallest node) and `group_size` for every non-isolated node.
    A link's members are connected to one hub node rather than pairwise, so a link can have any number of members.
    """
    hubs = with_group_totals(
        members, ["link"], {"hub": (F.min, _priority("node", 0))}, spread_by=["node"]
    )
    edges = _store_edges(hubs.select("node", col("hub.node").alias("neighbour")))

    passes = []
    for seed in count():
        if edges.isEmpty():
            break
        salt_counts = plan_salt_counts(edges, ["node"], rows_per_split)["node"]
        min_priority = F.min(
            least(_priority("node", seed), _priority("neighbour", seed))
        )
        parents = materialize(
            edges.groupBy("node").agg(min_priority["node"].alias("parent"))
        )
        passes.append((parents, salt_counts))
        edges = _store_edges(_contract_edges(edges, parents, salt_counts))

    roots = edges.select("node", col("neighbour").alias("root"))
    for parents, salt_counts in reversed(passes):
        parent_roots = salted_join(
            parents,
            roots.toDF("parent", "root"),
            key="parent",
            how="left",
            splits=salt_counts,
            spread_by=["node"],
        )
        roots = parent_roots.select("node", coalesce("root", "parent").alias("root"))

    aggregates = {"group_id": (F.min, col("node")), "group_size": (F.sum, lit(1))}
    return with_group_totals(
        materialize(roots), ["root"], aggregates, spread_by=["node"]
    ).drop("root")


def _priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )


def _store_edges(pairs: DataFrame) -> DataFrame:
    """Materialize the distinct edges in both directions, dropping self-loops."""
    both_directions = stack(lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return materialize(
        pairs.filter("node <> neighbour").select(both_directions).distinct()
    )


def _contract_edges(
    edges: DataFrame, parents: DataFrame, salt_counts: SaltCounts
) -> DataFrame:
    """Replace both endpoints of each edge with their parents, swapping the endpoints after each join."""
    edges = edges.filter("node < neighbour")
    for _ in range(2):
        joined = salted_join(
            edges,
            parents,
            key="node",
            how="inner",
            splits=salt_counts,
            spread_by=["neighbour"],
        )
        edges = joined.select(
            col("neighbour").alias("node"), col("parent").alias("neighbour")
        )
    return edges
