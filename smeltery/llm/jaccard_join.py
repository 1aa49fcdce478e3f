"""Exact Jaccard self-join on word shingles, using count-vector R-trees.

Each document is represented by its set of distinct `shingle_words`-word shingles, with A-Z lowercased and words split
on ASCII whitespace. A shorter document becomes a single shingle. Documents with no words never match.

A single tree over all documents would prune poorly, so Spark first partitions the sets into cells without losing any
matching pair:

1. Deduplicate documents with identical shingle sets into one node.
2. Filter out sets that share too few of their lowest hashes with other sets to have a match.
3. Assign cells by each set's rarest shingles, since similar sets must share one of them (prefix filtering).

Within each tile of a cell, a `CountTree` prunes by overlap bounds and verifies the remaining candidate pairs. Shingles
are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from smeltery.llm.cells import (
    TILE_KEYS,
    assign_cells,
    slice_cells,
    visiting_tiles,
    add_pivots,
)
from smeltery.llm.components import connected_components
from smeltery.llm.count_tree import CountTree
from smeltery.llm.shared_keys import find_shared_keys
from smeltery.llm.steps import row_key, filter_by_keys, store, stored_result
from smeltery.llm.tasks import map_chunks, map_groups
from smeltery.llm.words import shingle_sets
from smeltery.operators.dedup import keep_first

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SHINGLES_PER_SLICE = 200_000

# Extend a set's prefix by one hash per this many shingles, beyond the minimum prefix that any match must overlap.
_SHINGLES_PER_SPARE_HASH = 8


@dataclass(frozen=True)
class _JoinLayout:
    """Join inputs: `sets` has one row per document, `nodes` one per candidate set, `members` one per node and cell."""

    sets: DataFrame
    nodes: DataFrame
    members: DataFrame
    threshold: Fraction


@stored_result
def jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shingles_per_slice: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are connected when their similarity is at least `threshold`, compared without rounding. Documents
    with null ids are matched normally, and a component containing only null ids gets a null id. A null or empty text
    has no shingles and forms a singleton component. Long texts are not truncated. Each input row produces one output
    row, including duplicates, and empty input produces empty output. Other columns are not read.
    """
    components = _assign_components(
        _build_join_layout(docs, threshold, shingle_words, shingles_per_slice),
        shingles_per_slice,
    )
    return components.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id, preserving all columns.

    Ties on id are broken by the smallest text hash. Documents with no words are all kept.
    """
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("doc"))
    distinct_docs = keep_first(
        keyed_docs, ["row"], [to_json(col("doc").dropFields("text"))]
    )
    return distinct_docs.join(
        _select_representatives(docs, threshold, shingle_words), "row"
    ).select("doc.*")


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shingles_per_slice: int = SHINGLES_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets (`set_a`, `set_b`, `similarity`) and a `doc_id` to `set_id` mapping.

    A cluster of near-duplicates has quadratically many pairs, so prefer `jaccard_components` if clusters are enough.
    """
    layout = _build_join_layout(docs, threshold, shingle_words, shingles_per_slice)
    tiles = _join_shingle_sets(
        visiting_tiles(layout.members, layout.members, shingles_per_slice), layout
    )
    edges = map_groups(
        tiles,
        TILE_KEYS,
        [],
        partial(_find_tile_edges, layout.threshold),
        "a long, b long, similarity double",
    )
    set_ids = layout.nodes.select("member", "set_id")
    set_edges = (
        store(edges.distinct())
        .join(set_ids.toDF("a", "one"), "a")
        .join(set_ids.toDF("b", "other"), "b")
    )
    pairs = set_edges.selectExpr(
        "least(one, other) AS set_a", "greatest(one, other) AS set_b", "similarity"
    )
    return pairs, layout.sets.select(
        "doc_id", when(col("n_shingles") > 0, col("set_id")).alias("set_id")
    )


@stored_result
def _select_representatives(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    components = _assign_components(
        _build_join_layout(docs, threshold, shingle_words, SHINGLES_PER_SLICE),
        SHINGLES_PER_SLICE,
    )
    return components.filter("row = leader").select("row").distinct()


def _build_join_layout(
    docs: DataFrame, threshold: float, shingle_words: int, shingles_per_slice: int
) -> _JoinLayout:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), row_key().alias("row"), "text")

    def summarize_sets(chunk: pa.RecordBatch) -> tuple:
        hash_sets = shingle_sets(chunk["text"], shingle_words)
        return (
            chunk["doc_id"],
            chunk["row"],
            [len(hashes) for hashes in hash_sets],
            *_set_ids(hash_sets),
        )

    schema = "doc_id long, row struct<doc_id: long, text_hash: long>, n_shingles long, set_id binary, holder long"
    sets = store(map_chunks(texts, summarize_sets, schema))
    nodes = _keep_shared_shingles(
        _filter_candidate_sets(texts, sets, exact_threshold, shingle_words),
        exact_threshold,
    )
    prefix_len = (
        F.size("shingles") - _min_overlap(col("n_shingles"), exact_threshold) + 1
    )
    cells = assign_cells(
        nodes.select(
            "member",
            explode(F.slice("shingles", 1, prefix_len.cast("int"))).alias("key"),
        )
    )
    node_stats = nodes.selectExpr(
        "member", "n_shingles AS weight", "size(shingles) AS n_shared", "typicality"
    )
    return _JoinLayout(
        sets,
        nodes,
        store(slice_cells(cells.join(node_stats, "member"), shingles_per_slice)),
        exact_threshold,
    )


def _set_ids(hash_sets: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit digest, and the first 64 bits of that digest as an integer."""
    digests = [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets]
    return digests, np.frombuffer(b"".join(digests), np.int64)[::2]


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    return ceil(size * threshold.numerator / threshold.denominator)


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the distinct sets that pass the prefix filter, each with its `shingles` and a unique `member` id.

    A match can miss at most a fraction 1 - threshold of a set. A prefix of that fraction of the lowest hashes plus k
    more therefore contains the k lowest hashes of the intersection. The same holds for the other set with its own k.
    """

    def extract_prefix_hashes(chunk: pa.RecordBatch) -> tuple:
        hash_sets = shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(hashes) for hashes in hash_sets])
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        prefix_lens = np.minimum(
            max_missing + 1 + sizes // _SHINGLES_PER_SPARE_HASH, sizes
        )
        prefix_hashes = np.concatenate(
            [hashes[:prefix_len] for hashes, prefix_len in zip(hash_sets, prefix_lens)]
        )
        return prefix_hashes, np.repeat(_set_ids(hash_sets)[1], prefix_lens)

    def build_full_sets(chunk: pa.RecordBatch) -> tuple:
        hash_sets = shingle_sets(chunk["text"], shingle_words)
        return _set_ids(hash_sets)[0], [len(hashes) for hashes in hash_sets], hash_sets

    n_keys = int(
        (sets.agg(F.sum("n_shingles")).first()[0] or 0)
        * (1 - threshold + 1 / _SHINGLES_PER_SPARE_HASH)
    )
    shared_keys = find_shared_keys(
        texts.select("text"), extract_prefix_hashes, ["holder"], n_keys
    )
    shared_counts = store(
        shared_keys.groupBy("holder").agg(count("*").alias("n_shared"))
    )
    min_shared = 1 + floor(
        _min_overlap(col("n_shingles"), threshold) / _SHINGLES_PER_SPARE_HASH
    )
    candidates = sets.join(shared_counts, "holder").filter(
        col("n_shared") >= min_shared
    )
    representatives = (
        candidates.groupBy("set_id")
        .agg(F.min("row.text_hash").alias("text_hash"))
        .select("text_hash")
    )
    candidate_texts = (
        filter_by_keys(texts.select("row.text_hash", "text"), representatives)
        .select("text")
        .distinct()
    )
    candidate_sets = map_chunks(
        candidate_texts,
        build_full_sets,
        "set_id binary, n_shingles long, shingles array<long>",
    )
    return store(candidate_sets.withColumn("member", monotonically_increasing_id()))


def _keep_shared_shingles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep only the `shingles` shared with another node, sorted rarest first, and drop nodes left with too few.

    A node's `typicality` is the mean number of nodes containing each of its shingles, with unshared ones counted as 0.
    """
    postings = nodes.select("member", explode("shingles").alias("key"))
    counts = store(postings.groupBy("key").count().filter("count > 1"))
    by_rarity = sort_array(collect_list(struct("count", "key")))["key"]
    shared = (
        postings.join(counts, "key")
        .groupBy("member")
        .agg(by_rarity.alias("shingles"), F.sum("count").alias("n"))
    )
    pruned = (
        shared.join(nodes.drop("shingles"), "member")
        .withColumn("typicality", expr("n / n_shingles"))
        .drop("n")
    )
    return store(
        pruned.filter(F.size("shingles") >= _min_overlap(col("n_shingles"), threshold))
    )


def _join_shingle_sets(tiles: DataFrame, layout: _JoinLayout) -> DataFrame:
    return tiles.join(layout.nodes.select("member", "n_shingles", "shingles"), "member")


def _assign_components(layout: _JoinLayout, shingles_per_slice: int) -> DataFrame:
    """Label each row of `layout.sets` with its `component_id` and `leader`, the component's smallest row key."""
    labels = connected_components(_find_spanning_edges(layout, shingles_per_slice))
    set_ids = layout.nodes.select("member", "set_id")
    set_groups = labels.join(set_ids.toDF("node", "set_id"), "node").join(
        set_ids.toDF("component", "group"), "component"
    )
    doc_groups = layout.sets.filter("n_shingles > 0").join(
        set_groups.select("set_id", "group"), "set_id", "left"
    )
    doc_groups = store(
        doc_groups.select(
            "doc_id", "row", "n_shingles", coalesce("group", "set_id").alias("group")
        )
    )
    leaders = store(
        doc_groups.groupBy("group").agg(
            F.min("doc_id").alias("component_id"), F.min("row").alias("leader")
        )
    )
    empty_docs = layout.sets.filter("n_shingles = 0").selectExpr(
        "doc_id", "row", "n_shingles", "doc_id AS component_id", "row AS leader"
    )
    return doc_groups.join(leaders, "group").drop("group").unionByName(empty_docs)


def _find_spanning_edges(layout: _JoinLayout, shingles_per_slice: int) -> DataFrame:
    """Return edges (`a`, `b`) between nodes that yield the same connected components as the full similarity graph.

    Using the most typical member and a few random ones as pivots gives a large near-duplicate cluster the same label
    in every slice. Members with that label need not be compared with each other, so only the others probe the
    remaining slices. Those with too few shared shingles to match even the cell's smallest set are skipped.
    """
    cluster_fn = partial(_cluster_tile, layout.threshold)
    schema = "cell long, member long, label long"
    multi_slice = layout.members.filter("n_slices > 1")
    slices = add_pivots(layout.members, desc("typicality"), xxhash64("member"))
    slices = _join_shingle_sets(slices, layout).withColumns(
        {"label": col("member"), "visiting": lit(True)}
    )
    labels = store(
        map_groups(
            slices, ["cell", "slice"], [desc("pivot"), "member"], cluster_fn, schema
        )
    )

    if not multi_slice.isEmpty():
        min_labels = labels.groupBy("cell", "member").agg(F.min("label").alias("label"))
        labelled = store(multi_slice.join(min_labels, ["cell", "member"]))
        label_stats = labelled.groupBy("cell", "label").agg(
            count("*").alias("count"), F.min("weight").alias("least")
        )
        cell_stats = label_stats.groupBy("cell").agg(
            max_by("label", "count").alias("common"), F.min("least").alias("least")
        )
        min_union_size = col("weight") + col("least") - col("n_shared")
        can_match = col("n_shared") >= _min_overlap(min_union_size, layout.threshold)
        probes = labelled.join(store(cell_stats), "cell").filter(
            (col("label") != col("common")) & can_match
        )
        tiles = visiting_tiles(
            labelled, probes.drop("common", "least"), shingles_per_slice
        )
        labels = labels.unionByName(
            map_groups(
                _join_shingle_sets(tiles, layout),
                TILE_KEYS,
                ["visiting"],
                cluster_fn,
                schema,
            )
        )
    return labels.selectExpr("member AS a", "label AS b")


def _build_tile_index(
    tile: Iterator[dict], threshold: Fraction
) -> tuple[list[dict], CountTree]:
    rows = list(tile)
    return rows, CountTree(
        [row["shingles"] for row in rows],
        [row["n_shingles"] for row in rows],
        threshold,
    )


def _cluster_tile(threshold: Fraction, tile: Iterator[dict]) -> Iterator[tuple]:
    """Merge each probe (`visiting`) row with its earlier matches, and give each cluster its first row's label.

    Rows with the same label start in the same cluster. Tree lookups skip rows already in the probe row's cluster.
    """
    rows, tree = _build_tile_index(tile, threshold)
    first_idx_by_label = {}
    cluster_ids = np.array(
        [
            first_idx_by_label.setdefault(row["label"], row_idx)
            for row_idx, row in enumerate(rows)
        ]
    )
    for row_idx in np.flatnonzero([row["visiting"] for row in rows]):
        is_candidate = cluster_ids != cluster_ids[row_idx]
        is_candidate[row_idx:] = False
        for matches, _ in tree.partners(row_idx, is_candidate):
            clusters_to_merge = np.zeros(len(rows), bool)
            clusters_to_merge[cluster_ids[matches]] = clusters_to_merge[
                cluster_ids[row_idx]
            ] = True
            rows_to_merge = clusters_to_merge[cluster_ids]
            cluster_ids[rows_to_merge], is_candidate[rows_to_merge] = (
                clusters_to_merge.argmax(),
                False,
            )
    return (
        (row["cell"], row["member"], rows[cluster_id]["label"])
        for row, cluster_id in zip(rows, cluster_ids)
    )


def _find_tile_edges(threshold: Fraction, tile: Iterator[dict]) -> Iterator[tuple]:
    """Yield the edges between each probe (`visiting`) row and matching build-side rows with a smaller `member` id."""
    rows, tree = _build_tile_index(tile, threshold)
    members, is_probe = (
        np.array([row[name] for row in rows]) for name in ("member", "visiting")
    )
    for row_idx in np.flatnonzero(is_probe):
        for matches, overlaps in tree.partners(
            row_idx, ~is_probe & (members < members[row_idx])
        ):
            for match_idx, overlap in zip(matches, overlaps):
                union_size = (
                    rows[row_idx]["n_shingles"]
                    + rows[match_idx]["n_shingles"]
                    - overlap
                )
                yield members[match_idx], members[row_idx], overlap / union_size
