"""Remove long passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Text is factored greedily against indexed reference blocks, and long factors become duplicate spans. Parsing all text
against all blocks would be quadratic, so parses that cannot add a span are pruned:

1. Identical windows have the same anchor, the minimum hash of their shorter word n-grams. Only passages whose anchors
   occur in another document are parsed or used as reference text.
2. A passage is parsed against the blocks containing an earlier occurrence of one of its window hashes: one block per
   window, regardless of how many documents repeat it.

Hashes are only used to select candidates. Every span comes from a parse, which compares the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from smeltery.llm.cells import explode_part_indices
from smeltery.llm.ragged import merge_spans, lengths_to_offsets, find_runs
from smeltery.llm.reference_block import ReferenceBlock
from smeltery.llm.shared_keys import find_shared_keys
from smeltery.llm.steps import join_on_row_key, row_key, store, stored_result
from smeltery.llm.tasks import add_columns, map_chunks, map_groups
from smeltery.llm.words import NON_SPACE, Words, rolling_hashes, sliding_minima
from smeltery.operators.sizing import get_shuffle_partitions

MIN_WORDS = 50
WORDS_PER_BLOCK = 50_000
WINDOWS_PER_PASSAGE = 2_000

_BYTES_PER_WORD = 5
# Target ratio of parsed words to block size per task. Blocks above it are replicated and re-indexed in other tasks.
_PARSED_PER_INDEXED = 4


@stored_result
def duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return the word spans `start:end` of each `doc_id` that also occur in a document with a lower id, `source_id`.

    The spans cover every such window of `min_words` words and may overlap. Duplicate rows produce each span once.
    """
    return (
        _spans(docs, min_words, words_per_block)
        .select("row.doc_id", "start", "end", "source_id")
        .distinct()
    )


def dedup_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Remove duplicate spans from `text`, and add `n_words` and `n_removed`.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if it is in a window of
    `min_words` words that also occurs under a lower `doc_id`. Repeats within a document are therefore kept, rows with
    the same id are not deduplicated against each other, and rows with a null id are neither modified nor used as
    sources. Null text stays null and has zero words. Long texts are parsed in full, duplicate rows get the same
    result, and empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    # Temporarily store the spans under an output column name to avoid overwriting any other column.
    marked = join_on_row_key(
        docs,
        _collect_spans_per_row(docs, min_words, words_per_block).toDF(
            "row", "n_removed"
        ),
        "n_removed",
    )
    marked = marked.withColumn("text", struct("text", col("n_removed").alias("spans")))
    return add_columns(
        marked, "text", _remove_spans, "text string, n_words long, n_removed long"
    )


@stored_result
def _collect_spans_per_row(
    docs: DataFrame, min_words: int, words_per_block: int
) -> DataFrame:
    spans = collect_set(array("start", "end")).alias("spans")
    return _spans(docs, min_words, words_per_block).groupBy("row").agg(spans)


def _spans(docs: DataFrame, min_words: int, words_per_block: int) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), row_key().alias("row"), "text"
    )
    passages = _find_shared_passages(texts, min_words)
    n_words = passages.agg(F.sum("n_words")).first()[0] or 0
    candidate_pairs = _find_source_passages(passages, min_words, n_words)

    block = pmod(
        xxhash64("source"),
        lit(max(get_shuffle_partitions(docs), n_words // words_per_block + 1)),
    ).alias("block")
    to_index = (
        candidate_pairs.select(block, col("source").alias("passage"))
        .distinct()
        .join(passages, "passage")
    )
    to_parse = (
        candidate_pairs.select(block, "passage").distinct().join(passages, "passage")
    )
    n_replicas = ceil(F.sum("n_words") / (_PARSED_PER_INDEXED * words_per_block))
    replica_counts = store(to_parse.groupBy("block").agg(n_replicas.alias("n_copies")))
    to_index = to_index.join(replica_counts, "block").withColumns(
        {"copy": explode_part_indices("n_copies"), "parse": lit(False)}
    )
    salt = pmod(xxhash64("block", "passage"), col("n_copies"))
    to_parse = to_parse.join(replica_counts, "block").withColumns(
        {"copy": salt, "parse": lit(True)}
    )
    schema = "row struct<doc_id: long, text_hash: long>, start long, end long, source_id long"
    parse_fn = partial(_parse_against_block, min_words)
    return map_groups(
        to_index.unionByName(to_parse),
        ["block", "copy"],
        ["parse", "doc_id"],
        parse_fn,
        schema,
    )


def _compute_anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and the window count per text."""
    anchor_words = (min_words + 1) // 2
    starts, counts = words.windows(min_words)
    return (
        sliding_minima(
            rolling_hashes(words.hashes(), anchor_words), min_words - anchor_words + 1
        )[starts],
        counts,
    )


def _find_shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Find runs of windows whose anchors occur in another document, and assign each a `passage` id."""

    def extract_anchors(chunk: pa.RecordBatch) -> tuple:
        anchors, counts = _compute_anchors(
            Words.of(chunk["text"], NON_SPACE), min_words
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        run_starts, _ = find_runs(anchors, doc_ids)
        return anchors[run_starts], doc_ids[run_starts]

    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_anchors = 4 * n_bytes // (_BYTES_PER_WORD * min_words)
    shared_anchors = find_shared_keys(
        texts.select("doc_id", "text"), extract_anchors, ["doc_id"], n_anchors
    )
    marked = texts.join(
        store(
            shared_anchors.groupBy("doc_id").agg(collect_set("key").alias("anchors"))
        ),
        "doc_id",
    )
    schema = "doc_id long, row struct<doc_id: long, text_hash: long>, first_word long, n_words long, text binary"
    passages = map_chunks(marked, partial(_extract_passages, min_words), schema)
    return store(passages.withColumn("passage", monotonically_increasing_id()))


def _extract_passages(min_words: int, chunk: pa.RecordBatch) -> tuple:
    words = Words.of(chunk["text"], NON_SPACE)
    anchors, counts = _compute_anchors(words, min_words)
    passage_ranges = []
    for row_idx, row_anchors in enumerate(
        np.split(anchors, lengths_to_offsets(counts)[1:-1])
    ):
        windows = np.flatnonzero(
            np.isin(row_anchors, chunk["anchors"][row_idx].values.to_numpy())
        )
        for start, end in zip(*merge_spans(windows, windows + 1)):
            for first_word in range(start, end, WINDOWS_PER_PASSAGE):
                passage_ranges.append(
                    (
                        row_idx,
                        first_word,
                        min(end - first_word, WINDOWS_PER_PASSAGE) + min_words - 1,
                    )
                )
    row_indices, first_words, lengths = (
        np.array(passage_ranges, np.int64).reshape(-1, 3).T
    )
    offsets = words.offsets[row_indices] + first_words
    passages = [
        words.data[start:end]
        for start, end in zip(words.starts[offsets], words.ends[offsets + lengths - 1])
    ]
    return (
        chunk["doc_id"].take(row_indices),
        chunk["row"].take(row_indices),
        first_words,
        lengths,
        passages,
    )


def _find_source_passages(
    passages: DataFrame, min_words: int, n_words: int
) -> DataFrame:
    """For each window of a `passage` that occurs in an earlier document, find a `source` passage containing it."""

    def extract_window_hashes(chunk: pa.RecordBatch) -> tuple:
        words = Words.of(chunk["text"], NON_SPACE)
        starts, counts = words.windows(min_words)
        id_columns = [
            np.repeat(chunk[name].to_numpy(), counts) for name in ("doc_id", "passage")
        ]
        return rolling_hashes(words.hashes(), min_words)[starts], *id_columns

    shared_windows = find_shared_keys(
        passages.select("doc_id", "passage", "text"),
        extract_window_hashes,
        ["doc_id", "passage"],
        n_words,
    )
    return store(
        shared_windows.filter("first_doc_id < doc_id")
        .selectExpr("passage", "first_passage AS source")
        .distinct()
    )


def _parse_against_block(min_words: int, passages: Iterator[dict]) -> Iterator[tuple]:
    block = ReferenceBlock()
    for passage in passages:
        words = passage["text"].split()
        first_word = passage["first_word"]
        if passage["parse"]:
            for start, end, source_id in block.duplicate_spans(
                words, passage["doc_id"], min_words
            ):
                yield passage["row"], first_word + start, first_word + end, source_id
        else:
            block.add(passage["doc_id"], words)


def _remove_spans(marked: pa.StructArray) -> tuple:
    texts = marked.field("text")
    spans = marked.field("spans")
    words = Words.of(texts, NON_SPACE)
    deduped = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row_idx in np.flatnonzero(spans.is_valid()):
        starts, ends = merge_spans(
            *spans[row_idx].values.flatten().to_numpy().reshape(-1, 2).T
        )
        n_removed[row_idx] = (ends - starts).sum()
        text, byte_offsets = (
            deduped[row_idx],
            words.starts[words.offsets[row_idx] : words.offsets[row_idx + 1]],
        )
        byte_offsets = np.append(
            byte_offsets - byte_offsets[0] + len(text) - len(text.lstrip()), len(text)
        )
        deduped[row_idx] = b"".join(
            text[a:b]
            for a, b in zip(
                [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
            )
        )
    return deduped, words.counts, n_removed
