"""Connected components of a graph with integer nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from smeltery.llm.steps import store

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return `node` and `component` (a representative node) for each node linked to another by an edge (`a`, `b`).

    Each pass contracts every node into its lowest-hash neighbour, removing a constant fraction of the nodes on
    average. Once at most `max_edges_per_task` edges remain, a single task labels the remaining graph.
    """
    edges = store(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= max_edges_per_task:
        return store(
            edges.coalesce(1).mapInArrow(_label_nodes, "node long, component long")
        )

    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    parents = store(
        adjacency.groupBy("node").agg(
            min_by("choice", xxhash64("choice", lit(seed))).alias("parent")
        )
    )
    contracted = edges.join(parents.toDF("a", "parent_a"), "a").join(
        parents.toDF("b", "parent_b"), "b"
    )
    components = connected_components(
        contracted.selectExpr("parent_a AS a", "parent_b AS b"),
        max_edges_per_task,
        seed + 1,
    )
    labelled = parents.join(components.toDF("parent", "component"), "parent", "left")
    return store(
        labelled.select("node", coalesce("component", "parent").alias("component"))
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components by union-find, linking each edge's larger root to the smaller until its endpoints share one."""
    edge_batches = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "component"])
