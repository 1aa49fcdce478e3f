"""Test jobs against their equivalent SQL, and operators and the pipeline on empty tables and column name conflicts."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from smeltery.equivalent_sql import equivalent_sql
from smeltery.llm import queries
from smeltery.llm.bpe import BpeCodec, decode_documents
from smeltery.llm.language_id import identify_languages, train_language_profiles
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import dedup_lines
from smeltery.llm.substring_dedup import dedup_substrings
from tests.llm.support import EDGE_CASE_TEXTS, row_multiset, documents, random_words
from tests.support.faults import stopping_at

TABLES = ("documents", "benchmark", "labels", "embeddings")
JOBS_WITH_SQL = (
    "benchmark_contamination",
    "nearest_vectors",
    "repeated_passages",
    "near_duplicate_groups",
)
JOBS_WITHOUT_SQL = (
    "repeated_lines",
    "document_languages",
    "document_licenses",
    "token_round_trip",
    "document_toxicity",
)
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "member",
    "copy",
    "text_hash",
    "dense",
    "lang",
    "_0",
    "a.b",
)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory, sample_folder):
    folder = tmp_path_factory.mktemp("no_rows")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def cluttered(spark):
    return documents(spark, list(enumerate(EDGE_CASE_TEXTS))).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, sample_folder, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
    expected = connection.sql(equivalent_sql(name))
    result = getattr(queries, name)(spark, sample_folder)
    assert result.columns == expected.columns and row_multiset(result) == Counter(
        expected.fetchall()
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL + JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(spark, no_rows, name):
    assert getattr(queries, name)(spark, no_rows).collect() == []


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (dedup_lines, "removed_lines"),
        (dedup_substrings, "n_removed"),
        (scan_licenses, "licenses"),
        (lambda docs: identify_languages(docs, train_language_profiles(docs)), "score"),
    ],
)
def test_operator_overwrites_output_column_and_preserves_others(
    cluttered, operator, added
):
    result = operator(cluttered.withColumn(added, lit("old")))
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and result.columns.count(added) == 1
    assert all(
        row[added] != "old" and all(row[name] == name for name in CONFLICTING_COLUMNS)
        for row in rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_edge_case_rows_and_columns(spark, no_rows, cluttered, stage):
    docs = cluttered.withColumns(
        {name: lit(name) for name in ("score", "removed_lines", "n_lines")}
    )
    result = stage(spark, docs, no_rows)
    assert result.columns == docs.columns and row_multiset(result) == row_multiset(docs)


def test_pipeline_returns_no_rows_for_empty_tables(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).collect() == []


@pytest.fixture
def planted_corpus(tmp_path):
    """Write a corpus that exercises every pipeline stage, and return its folder and the expected output rows."""
    # All texts are synthetic; "zorg" is a placeholder for a toxic word.
    rng = random.Random(16)
    clean_texts = [" ".join(random_words(rng, 60)) for _ in range(200)]
    question = " ".join(random_words(rng, 12))
    unique_line = " ".join(random_words(rng, 9))
    toxic_texts = [" ".join([*random_words(rng, 60), "zorg"]) for _ in range(60)]
    dirty_texts = [
        f"{clean_texts[0]}!\n{unique_line}",
        clean_texts[1],
        f"{clean_texts[2]} with further words",
        f"it asks {question}",
    ]
    texts = clean_texts + toxic_texts + dirty_texts
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": [len(text) for text in texts],
        },
        "labels": {"doc_id": range(260), "toxic": [0] * 200 + [1] * 60},
        "benchmark": {"item_id": [0], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    expected_docs = [*enumerate(clean_texts), (260, unique_line)]
    return str(tmp_path), Counter(
        (doc_id, text, len(text), True) for doc_id, text in expected_docs
    )


def decode_to_multiset(encoded_df):
    return row_multiset(
        decode_documents(encoded_df, BpeCodec(encoded_df.sparkSession)),
        "doc_id",
        "text",
        "n_chars",
        "round_trips",
    )


def test_pipeline_applies_every_stage(spark, planted_corpus):
    folder, expected = planted_corpus
    assert decode_to_multiset(corpus_pipeline.run(spark, folder)) == expected


def test_pipeline_resumes_from_interrupted_stage_and_cleans_up_scratch(
    spark, planted_corpus
):
    folder, expected = planted_corpus
    output_root = f"{folder}/output"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with stopping_at("near_duplicates"):
        corpus_pipeline.run(spark, folder, output_root)
    tables = corpus_pipeline.get_stage_tables(spark, output_root).values()
    assert [table.exists() for table in tables] == [True, True, False, False, False]

    assert (
        decode_to_multiset(corpus_pipeline.run(spark, folder, output_root)) == expected
    )
    assert [table.version() for table in tables][:2] == [1, 1]
    assert set(checkpoint_dir.iterdir()) == paths_before
