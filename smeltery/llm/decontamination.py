"""Detect benchmark contamination in training documents using a positional index of the corpus.

A benchmark has `item_id` and `text` columns. A window is an n-gram of `window` consecutive words from an item, or the
entire item if it is shorter. Items without words have no windows, and rows with the same `item_id` count as one item.
Items with a null id count towards matched words but are not listed in `item_ids`.

Null or empty documents have no words, long documents are indexed without truncation, duplicate rows are reported
separately, and an empty corpus gives an empty result. Other columns are ignored, regardless of their names.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from smeltery.llm.positional_index import PositionalIndex
from smeltery.llm.steps import stored_result, exclude_by_text_hash

WINDOW = 10


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Return matching spans: `doc_id`, `item_id`, the document's word range `start:end`, and an `exact` match flag.

    `slop` allows up to that many extra words between the words of a window.
    """
    matches = index.search(benchmark, window, slop).join(
        index.documents(), ["segment", "slot"]
    )
    return matches.select("doc_id", "item_id", "start", "end", "exact")


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_hit` (matched word count) and sorted `item_ids` per indexed row."""
    preceding_rows = (
        Window.partitionBy("segment", "slot")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        lit(0), col("end") - greatest("start", F.max("end").over(preceding_rows))
    )
    hits = (
        index.search(benchmark, window, slop)
        .withColumn("newly_hit", new_hit_count)
        .groupBy("segment", "slot")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_cols = [
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    ]
    return (
        index.documents()
        .join(hits, ["segment", "slot"], "left")
        .select("doc_id", "text_hash", "n_words", *hit_cols)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    return exclude_by_text_hash(
        docs, _find_contaminated_hashes(docs, benchmark, window, slop)
    )


@stored_result
def _find_contaminated_hashes(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    return (
        measure_contamination(PositionalIndex.build(docs), benchmark, window, slop)
        .filter("n_hit > 0")
        .select("text_hash")
    )
