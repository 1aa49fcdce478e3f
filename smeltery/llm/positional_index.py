"""A materialized positional inverted index over a corpus, with phrase search.

The index is document-partitioned: each segment covers a few megabytes of text and has one row per term with that
term's positions. Building it therefore needs no shuffle, and even the most frequent term's posting list is spread
across all segments. Words are runs of a-z, digits and non-ASCII characters, after lowercasing A-Z.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from smeltery.llm.postings import Postings, pack_positions, unpack_positions
from smeltery.llm.ragged import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from smeltery.llm.steps import store
from smeltery.llm.tasks import arrow_schema, iter_chunks
from smeltery.llm.words import LOWER_ALPHANUMERIC, Words
from smeltery.operators.relational import union_by_name

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 2 * 2**20

# Sentinel term that starts every document and never equals a word. Its row also lists the segment's documents.
_DOCUMENT_START = ""
_SCHEMA = (
    "segment long, term string, frequency long, positions binary, "
    "documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
)
_MATCHES_SCHEMA = (
    "segment long, slot long, item long, start long, end long, exact boolean"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index whose `postings` can be saved and reloaded to run other queries on the same corpus."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of the documents and materialize the postings to shared storage."""
        texts = docs.select(
            col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
        )
        index_fn = partial(_index_segments, segment_bytes, arrow_schema(_SCHEMA))
        return cls(store(texts.mapInArrow(index_fn, _SCHEMA)))

    def documents(self) -> DataFrame:
        """Return the `segment`, `slot`, `doc_id`, `text_hash` and `n_words` of each indexed row."""
        exploded = self.postings.select(
            "segment", posexplode("documents").alias("slot", "document")
        )
        return exploded.select("segment", col("slot").cast("long"), "document.*")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search the corpus for every `window`-word n-gram of each item's `text`, or the whole text if shorter.

        Returns `segment`, `slot`, `item_id`, the document's word span `start:end`, and `exact`, which is false for
        matches with intervening words (at most `slop`). Overlapping or adjacent matches with the same item and
        `exact` flag are merged. Items are broadcast in blocks of about `block_bytes`, and each block reads the
        postings for its own terms.
        """
        items = items.select("item_id", "text").distinct()
        items = store(items.withColumn("item", monotonically_increasing_id()))
        n_blocks = (
            items.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // block_bytes + 1
        block = pmod(xxhash64("item"), lit(n_blocks))
        matches = [
            self._search_block(items.filter(block == block_id), window, slop)
            for block_id in range(n_blocks)
        ]
        return union_by_name(matches)

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        spark = items.sparkSession
        vocabulary, phrases = _extract_phrases(
            items.select("item", "text").toArrow(), window
        )
        terms = spark.createDataFrame(
            pa.table({"term": vocabulary, "term_no": np.arange(len(vocabulary))})
        )
        posting_lists = self.postings.join(broadcast(terms), "term").select(
            "segment", "term_no", "frequency", "positions"
        )
        phrases_bc = spark.sparkContext.broadcast(phrases)
        n_terms = len(vocabulary)
        matches = posting_lists.groupBy("segment").applyInArrow(
            lambda group: _search_segment(group, n_terms, phrases_bc, slop),
            _MATCHES_SCHEMA,
        )
        result = store(
            matches.join(broadcast(items.select("item", "item_id")), "item").drop(
                "item"
            )
        )
        phrases_bc.destroy()
        return result


def _encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the concatenated term ids with a 0 before each text, and the word count per text."""
    words = Words.of(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    vocabulary = pa.concat_arrays(
        [pa.array([_DOCUMENT_START]), encoded.dictionary.cast(pa.string())]
    )
    return (
        vocabulary,
        np.insert(encoded.indices.to_numpy() + 1, words.offsets[:-1], 0),
        words.counts,
    )


def _index_segments(
    size: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment, chunk in enumerate(
        iter_chunks(batches, "text", size), start=TaskContext.get().partitionId() << 32
    ):
        vocabulary, term_ids, n_words = _encode_terms(chunk["text"])
        counts = np.bincount(term_ids)
        positions = (
            np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
            & 0xFFFFFFFF
        )
        doc_metadata = (
            chunk.drop_columns("text")
            .append_column("n_words", pa.array(n_words))
            .to_struct_array()
        )
        documents = pa.ListArray.from_arrays(
            np.append(0, np.full(len(counts), len(chunk))), doc_metadata
        )
        columns = [
            np.full(len(counts), segment),
            vocabulary,
            counts,
            pack_positions(positions, counts),
            documents,
        ]
        yield pa.record_batch(columns, schema=schema)


def _extract_phrases(
    items: pa.Table, window: int
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the items' vocabulary and, per phrase length, each phrase's `item` and a matrix of term ids."""
    vocabulary, term_ids, n_words = _encode_terms(items["text"].combine_chunks())
    starts = lengths_to_offsets(n_words + 1)[:-1] + 1
    widths = np.minimum(n_words, window)
    phrases = []
    for width in np.unique(widths[widths > 0]):
        counts = np.where(widths == width, n_words - width + 1, 0)
        terms = term_ids[concat_ranges(starts, counts)[:, None] + np.arange(width)]
        distinct = np.unique(
            np.column_stack([items["item"].to_numpy()[parent_indices(counts)], terms]),
            axis=0,
        )
        phrases.append((distinct[:, 0].copy(), distinct[:, 1:].astype(np.int32)))
    return vocabulary, phrases


def _search_segment(
    posting_lists: pa.Table, n_terms: int, phrases: Broadcast, slop: int
) -> pa.Table:
    posting_lists = posting_lists.sort_by("term_no")
    counts = np.zeros(n_terms, np.int64)
    counts[posting_lists["term_no"].to_numpy()] = posting_lists["frequency"].to_numpy()
    postings = Postings(
        unpack_positions(posting_lists["positions"].combine_chunks(), counts), counts
    )
    doc_starts = postings.of(0)

    matches = [np.empty((0, 4), np.int64)]
    for items, terms in phrases.value:
        for rows, starts, ends in postings.matches(terms, slop):
            within_doc = np.searchsorted(doc_starts, starts) == np.searchsorted(
                doc_starts, ends
            )
            spans = np.column_stack(
                [items[rows], ends - starts == terms.shape[1], starts, ends]
            )
            matches.append(_merged(spans[within_doc]))
    items, exact, starts, ends = _merged(np.concatenate(matches)).T
    slots = np.searchsorted(doc_starts, starts) - 1
    first_word = doc_starts[slots] + 1
    segment = np.full(len(slots), posting_lists["segment"][0].as_py())
    columns = [
        segment,
        slots,
        items,
        starts - first_word,
        ends - first_word,
        exact.astype(bool),
    ]
    return pa.table(columns, names=["segment", "slot", "item", "start", "end", "exact"])


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (item, exact, start, end) rows within each (item, exact) group."""
    groups, group_ids = np.unique(spans[:, :2], axis=0, return_inverse=True)
    starts, ends = merge_spans(
        group_ids << 32 | spans[:, 2], group_ids << 32 | spans[:, 3]
    )
    return np.column_stack(
        [groups[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
    )
