"""Jobs that run each operator with its production settings on a folder of Parquet tables.

The folder contains `documents`, `benchmark`, `labels` and `embeddings`. Where an operator returns full texts or
lists, the job reports their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from smeltery.llm.bpe import BpeCodec, encode_and_check
from smeltery.llm.decontamination import measure_contamination
from smeltery.llm.jaccard_join import jaccard_components
from smeltery.llm.language_id import identify_languages, train_language_profiles
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import dedup_lines
from smeltery.llm.positional_index import PositionalIndex
from smeltery.llm.substring_dedup import dedup_substrings
from smeltery.llm.top_k import quantise, top_k
from smeltery.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed."""
    deduped = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language. A quarter are `held_out` from training to measure accuracy."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "lang", "text"
    )
    profiles = train_language_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), profiles).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses, their locations, and any differences from the standard license text."""
    return scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top-k neighbours by inner product for embeddings whose id is divisible by `QUERY_SAMPLE_INTERVAL`."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return top_k(
        vectors,
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages found in earlier documents; report the removed word count and a digest of the remaining text."""
    deduped = dedup_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized = regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = encode_and_check(
        read_table(spark, folder, "documents").select("doc_id", "text"), BpeCodec(spark)
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return jaccard_components(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A third are `held_out` from training to measure accuracy."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "text"
    )
    return score_toxicity(docs, toxicity_model(spark, folder)).drop("text")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, excluding held-out documents."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(3, 1))
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
