"""Filter and tokenize a training corpus: remove toxicity, duplicate lines, near duplicates and benchmark contamination.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark`
tables. All stages except the last preserve the columns of `docs`. Each stage's operator defines how null, empty and
very long texts and null ids are handled, and other columns may have any name. Duplicate rows are removed in the
near-duplicate stage, ties are broken by the smallest id, and empty input produces empty output.

As a script, this takes the input directory and an output root for the stage tables. Rerun it to resume a stopped run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from smeltery.llm.bpe import BpeCodec, encode_and_check
from smeltery.llm.decontamination import decontaminate
from smeltery.llm.jaccard_join import drop_near_duplicates
from smeltery.llm.line_dedup import dedup_lines
from smeltery.llm.queries import read_table, toxicity_model
from smeltery.llm.steps import step_settings
from smeltery.llm.toxicity import drop_toxic
from smeltery.session import build_session
from smeltery.storage.scratch import new_scratch_path, scratch_scope
from smeltery.storage.table import Table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    If the `n_chars` column exists, it is recomputed for modified documents.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("doc"))
    )
    is_modified = size("removed_lines") > 0
    columns = {name: col("doc")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.select([column.alias(name) for name, column in columns.items()])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (true if the ids decode to the original text)."""
    encoded_df = encode_and_check(docs, BpeCodec(spark))
    checked_df = encoded_df.withColumn(
        "round_trips", col("decoded_text") == coalesce("text", lit(""))
    )
    return checked_df.drop("text", "decoded_text", "ids_sha256")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("tokenization", tokenize),
]


def get_stage_tables(spark: SparkSession, output_root: str) -> dict[str, Table]:
    """Return the output table of each stage, keyed by stage name."""
    return {name: Table(spark, f"{output_root}/{name}") for name, _ in STAGES}


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage writes a Parquet table that the next one reads.

    Output goes under `output_root`, which defaults to a new scratch directory. A stage's intermediate tables are
    deleted when it ends. A run resumes from the first incomplete stage, so use a new root for different input.
    """
    tables = get_stage_tables(spark, output_root or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in STAGES:
        is_complete = is_complete and tables[name].exists()
        if not is_complete:
            with scratch_scope():
                output_df = stage(spark, docs, sf_dir)
                with step_settings(spark):
                    tables[name].replace(output_df)
        docs = tables[name].read()
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_root",
        help="gets a table per stage; those that are finished are not run again",
    )
    options = parser.parse_args()
    spark = build_session()
    run(spark, options.folder, options.output_root)
    for name, table in get_stage_tables(spark, options.output_root).items():
        print(
            f"{name}: {table.read().count()} documents in {table.live_writes()[-1].folder}"
        )


if __name__ == "__main__":
    main()
