"""Exact and fuzzy line deduplication using a partition-based edit distance join.

Exact duplicates are detected with 128-bit fingerprints. For near-duplicates, each distinct line is split into
`max_edits + 1` segments, and its substrings are matched against the segments of lines of similar length. This step
shuffles only keys. The few lines that share a key are then fetched, indexed per tile, and verified by edit distance.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    length,
    lit,
    ltrim,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from smeltery.llm.cells import (
    TILE_KEYS,
    assign_cells,
    slice_cells,
    visiting_tiles,
    add_pivots,
)
from smeltery.llm.edit_distance import (
    line_keys,
    bigram_sketches,
    passes_sketch_filter,
    is_within_edit_distance,
)
from smeltery.llm.ragged import lengths_to_offsets
from smeltery.llm.shared_keys import find_shared_keys
from smeltery.llm.steps import (
    join_on_row_key,
    row_key,
    filter_by_keys,
    store,
    stored_result,
)
from smeltery.llm.tasks import add_columns, map_groups
from smeltery.llm.words import binary_slices

MAX_EDITS = 3
MIN_FUZZY_CHARS = 20
CHARS_PER_SLICE = 2**20

_LINE_POSITION_SCHEMA = (
    "place struct<row: struct<doc_id: long, text_hash: long>, line_no: int>"
)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    chars_per_slice: int = CHARS_PER_SLICE,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` and `removed_lines` (zero-based line numbers).

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position. A line is removed if it
    equals or is within `max_edits` of an earlier input line in any document. Lines shorter than `min_fuzzy_chars`
    must match exactly, because a few edits can change their meaning. Blank lines are kept, and null text stays null.

    Duplicate rows get the same result, and different texts with the same id are ordered by hash. Lines and texts may
    be any length, and empty input produces empty output. Other columns are preserved unless an output column has the
    same name.
    """
    annotated = join_on_row_key(
        docs,
        _find_lines_to_remove(docs, max_edits, min_fuzzy_chars, chars_per_slice),
        "removed_lines",
    )
    return annotated.withColumns(
        {
            "text": when(col("removed_lines").isNull(), col("text")).otherwise(
                _without_removed_lines()
            ),
            "n_lines": coalesce(array_size(_split_lines()), lit(0)).cast("long"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )


@stored_result
def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_fuzzy_chars: int, chars_per_slice: int
) -> DataFrame:
    lines = docs.select(
        row_key().alias("row"), posexplode(_split_lines()).alias("line_no", "text")
    )
    lines = lines.filter(ltrim("text", lit(string.whitespace)) != "").select(
        struct("row", "line_no").alias("place"),
        xxhash64("text").alias("member"),
        "text",
    )
    fingerprints = store(
        lines.select("place", "member", xxhash64(lit(1), "text").alias("check"))
    )
    fuzzy_lines = lines.filter(length("text") >= min_fuzzy_chars)
    duplicates = _find_exact_duplicates(fingerprints).union(
        _find_near_duplicates(
            fuzzy_lines, fingerprints.count(), max_edits, chars_per_slice
        )
    )
    line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
    return duplicates.select("place.*").groupBy("row").agg(line_numbers)


def _split_lines() -> Column:
    return split("text", "\n")


def _without_removed_lines() -> Column:
    """Rebuild `text` without `removed_lines`. A mask, unlike a search per line, stays linear on very long texts."""
    removed_lines = col("removed_lines")

    def build_mask_segment(line_no: Column, index: Column) -> Column:
        n_kept = line_no - coalesce(get(removed_lines, index - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(False), n_kept), True)

    drop_mask = flatten(transform(removed_lines, build_mask_segment))
    return array_join(
        zip_with(
            _split_lines(),
            drop_mask,
            lambda line, drop: when(drop, None).otherwise(line),
        ),
        "\n",
    )


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    counts = fingerprints.groupBy("member", "check").agg(
        F.min("place").alias("first"), count("*").alias("n_copies")
    )
    return (
        fingerprints.join(store(counts.filter("n_copies > 1")), ["member", "check"])
        .filter("place > first")
        .select("place")
    )


def _find_near_duplicates(
    lines: DataFrame, n_lines: int, max_edits: int, chars_per_slice: int
) -> DataFrame:
    """Return the first position (`place`) of each distinct line that is within `max_edits` of an earlier line."""

    def extract_probe_keys(chunk: pa.RecordBatch) -> tuple:
        _, probes, counts = line_keys(chunk["text"], max_edits)
        return probes, np.repeat(chunk["member"].to_numpy(), counts)

    n_keys = n_lines * ((max_edits + 1) ** 2 // 2 + 1)
    shared_keys = find_shared_keys(
        lines.select("member", "text"), extract_probe_keys, ["member"], n_keys
    )
    cells = assign_cells(store(shared_keys.select("key", "member")))
    texts = (
        filter_by_keys(lines, cells.select("member"))
        .groupBy("member", "text")
        .agg(F.min("place").alias("place"))
    )
    texts = add_columns(
        texts,
        "text",
        partial(_signatures, max_edits),
        "segments binary, probes binary, sketch binary",
    )
    texts = store(texts.withColumn("weight", length("text")))
    members = store(slice_cells(cells.join(texts, "member"), chars_per_slice))

    search_fn = partial(_search_tile, max_edits)
    duplicates = store(
        map_groups(
            add_pivots(members, col("place")),
            ["cell", "slice"],
            ["place"],
            search_fn,
            _LINE_POSITION_SCHEMA,
        )
    )
    multi_slice = members.filter("n_slices > 1")
    if multi_slice.isEmpty():
        return duplicates
    tiles = visiting_tiles(
        multi_slice, multi_slice.join(duplicates, "place", "anti"), chars_per_slice
    )
    return duplicates.union(
        map_groups(
            tiles.filter("NOT visiting OR slice <> host_slice"),
            TILE_KEYS,
            ["place"],
            search_fn,
            _LINE_POSITION_SCHEMA,
        )
    )


def _signatures(max_edits: int, lines: pa.Array) -> list[pa.Array]:
    """Serialize each line's segment keys, probe keys and bigram sketch into binary arrays."""
    segments, probes, n_probes = line_keys(lines, max_edits)
    sketches = bigram_sketches(lines)
    indices = np.arange(len(lines) + 1)
    byte_offsets = [
        indices * segments[0].nbytes,
        lengths_to_offsets(n_probes) * probes.itemsize,
        indices * sketches[0].nbytes,
    ]
    return [
        binary_slices(values.tobytes(), offsets)
        for values, offsets in zip([segments, probes, sketches], byte_offsets)
    ]


def _search_tile(max_edits: int, tile: Iterator[dict]) -> Iterator[tuple]:
    """Scan a tile in order and yield the position of each near-duplicate of an earlier line.

    Rows probe the index if `visiting` is true, are added to it if false, and do both if the field is absent.
    """
    rows = list(tile)
    lengths = np.array([len(row["text"]) for row in rows])
    sketches = np.frombuffer(b"".join(row["sketch"] for row in rows), np.int8).reshape(
        len(rows), -1
    )
    segment_index = defaultdict(bytearray)
    probe_index = defaultdict(bytearray)
    for row_idx, row in enumerate(rows):
        segments, probes = (
            memoryview(row[name]).cast("q") for name in ("segments", "probes")
        )
        # Probe keys match earlier lines that are shorter; segment keys match those that are longer.
        postings = [segment_index.get(key, b"") for key in probes] + [
            probe_index.get(key, b"") for key in segments
        ]
        if row.get("visiting", True) and any(postings):
            shares_key = (
                np.bincount(np.frombuffer(b"".join(postings), "<i4"), minlength=row_idx)
                > 0
            )
            candidates = np.flatnonzero(
                shares_key & (np.abs(lengths[:row_idx] - lengths[row_idx]) <= max_edits)
            )
            candidates = candidates[
                passes_sketch_filter(sketches[row_idx], sketches[candidates], max_edits)
            ]
            candidate_lines = (
                rows[candidate_idx]["text"] for candidate_idx in candidates
            )
            if any(
                line != row["text"]
                and is_within_edit_distance(line, row["text"], max_edits)
                for line in candidate_lines
            ):
                yield (row["place"],)
        if not row.get("visiting", False):
            posting = row_idx.to_bytes(4, "little")
            for index, keys in ((segment_index, segments), (probe_index, probes)):
                for key in keys:
                    index[key] += posting
