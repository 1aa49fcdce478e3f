"""Exact top-k search by integer inner product, using a bit-sliced index.

Rows are indexed in blocks, each stored as bitmaps of its quantised attributes, and scored with bitmap arithmetic.
Blocks are small enough to fit in the CPU cache, so they are grouped into bands for the shuffle. A tile loads one index
band, streams one query band against it and keeps the top `k` rows per query. Each block is therefore replicated once
per band of the other side.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from smeltery.llm.bit_slices import (
    pack_bitmaps,
    slice_attributes,
    select_top_k_rows,
    weighted_sums,
)
from smeltery.llm.ragged import parent_indices, concat_ranges, find_runs
from smeltery.llm.steps import store
from smeltery.operators.sizing import get_shuffle_partitions

SCALE = 256
ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
MAX_BLOCKS_PER_BAND = 32

_TILE_KEYS = ("row_band", "query_band")
_TILES_PER_TASK = 4


class _IndexBlock(NamedTuple):
    """One index block: sorted row ids, an upper bound on the vector norms, and the bit slices of each attribute."""

    ids: np.ndarray
    longest: int
    slices: np.ndarray


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantise each component x of `embedding` to floor(scale * x), returning `vec_id` and `vector`.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if the scaled vector has
    a norm of 2^31 or more, since a score could then overflow. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = vectors.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    quantised = valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return quantised.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring rows per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `quantise`. A query never matches the row with its own id, ties go to the smaller id,
    and the shorter of two vectors is zero-padded. The result is empty if either input is empty. Extra input columns
    are ignored.
    """
    rows, n_row_blocks = _assign_blocks(rows, rows_per_block)
    queries, n_query_blocks = _assign_blocks(queries, queries_per_block)
    schema = "block int, ids array<long>, longest long, n_slices int, slices binary"
    index = rows.groupBy("block").applyInArrow(_index_block, schema)
    query_blocks = queries.groupBy("block").agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )

    n_tasks = get_shuffle_partitions(rows)
    n_row_bands, n_query_bands = count_bands(n_row_blocks, n_query_blocks, n_tasks)
    index = _assign_tiles(index, "row_band", n_row_bands, "query_band", n_query_bands)
    query_blocks = _assign_tiles(
        query_blocks, "query_band", n_query_bands, "row_band", n_row_bands
    )
    tiles = index.unionByName(query_blocks, allowMissingColumns=True).repartition(
        n_tasks, *_TILE_KEYS
    )
    tiles = tiles.sortWithinPartitions(*_TILE_KEYS, isnotnull("queries"))

    candidates = tiles.mapInArrow(
        partial(_search_tiles, k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def count_bands(
    n_row_blocks: int, n_query_blocks: int, n_tasks: int
) -> tuple[int, int]:
    """Return the minimum row and query band counts that keep all tasks busy and respect `MAX_BLOCKS_PER_BAND`."""
    n_tiles = _TILES_PER_TASK * n_tasks
    n_row_bands = max(
        ceil(n_row_blocks / MAX_BLOCKS_PER_BAND), min(n_row_blocks, n_tiles)
    )
    n_query_bands = max(
        ceil(n_query_blocks / MAX_BLOCKS_PER_BAND),
        min(n_query_blocks, ceil(n_tiles / n_row_bands)),
    )
    return n_row_bands, n_query_bands


def _assign_tiles(
    blocks: DataFrame, band_col: str, n_bands: int, other_col: str, n_other_bands: int
) -> DataFrame:
    """Assign blocks to bands round-robin, and replicate them for each band of the other side."""
    return blocks.withColumns(
        {
            band_col: col("block") % n_bands,
            other_col: explode(sequence(lit(0), lit(n_other_bands - 1))),
        }
    )


def _assign_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    stored = store(vectors.select("vec_id", "vector"))
    n_blocks = stored.count() // block_size + 1
    return (
        stored.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")),
        n_blocks,
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector or to `width`, whichever is larger."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _longest(matrix: np.ndarray) -> int:
    return isqrt(int((matrix * matrix).sum(axis=1).max())) + 1


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    values = _to_padded_matrix(rows["vector"].combine_chunks(), width=1)
    slices = slice_attributes(values)
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "longest": [_longest(values)],
            "n_slices": pa.array([slices.shape[1]], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each tile in a partition. Within a tile, index blocks must precede query blocks."""
    blocks = (block for batch in batches for block in batch.to_struct_array())
    for _, tile in groupby(
        blocks, lambda block: [block[name].as_py() for name in _TILE_KEYS]
    ):
        band = []
        for block in tile:
            if not block["queries"].is_valid:
                band.append(_read_block(block))
            elif band:
                yield _search_band(k, band, block["queries"].values)


def _read_block(block: pa.StructScalar) -> _IndexBlock:
    ids = np.array(block["ids"].values)
    slices = np.frombuffer(block["slices"].as_py(), "<u8").reshape(
        -1, block["n_slices"].as_py(), ceil(len(ids) / 64)
    )
    return _IndexBlock(ids, block["longest"].as_py(), slices)


def _search_band(
    k: int, band: list[_IndexBlock], queries: pa.StructArray
) -> pa.RecordBatch:
    """Return the top `k` rows per query by merging the top-k candidates from each block."""
    query_ids = queries.field("vec_id").to_numpy()
    weights = _to_padded_matrix(
        queries.field("vector"), max(len(block.slices) for block in band)
    )
    max_query_norm, candidates = _longest(weights), []
    for block in band:
        # Scores are bounded by the product of the two maximum norms, and intermediate overflow is harmless.
        n_slices = (block.longest * max_query_norm).bit_length() + 1
        sums = weighted_sums(block.slices, weights[:, : len(block.slices)], n_slices)
        query_indices, row_indices, scores = select_top_k_rows(
            sums, pack_bitmaps(block.ids != query_ids[:, None]), k
        )
        candidates.append((query_ids[query_indices], block.ids[row_indices], scores))
    hit_query_ids, hit_vec_ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((hit_vec_ids, -scores, hit_query_ids))
    starts, counts = find_runs(hit_query_ids[order])
    top = order[concat_ranges(starts, np.minimum(counts, k))]
    return pa.record_batch(
        [hit_query_ids[top], hit_vec_ids[top], scores[top]],
        names=["query_id", "vec_id", "score"],
    )
